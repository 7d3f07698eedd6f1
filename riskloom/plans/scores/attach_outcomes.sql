SELECT s.id, s.balance, s.probability, c.in_default
FROM risk_scores s
LEFT JOIN contacts c USING (id)
