SELECT
    (row_number() OVER (ORDER BY probability DESC, id))::INT AS place,
    id, probability, age, job, c.balance, housing, loan, in_default
FROM risk_scores
JOIN contacts c USING (id)
WHERE probability BETWEEN 0 AND 1
QUALIFY place <= 100
