SELECT balance, count(*) AS n, avg(probability) AS mean_probability
FROM risk_scores
WHERE probability BETWEEN 0 AND 1 AND balance IS NOT NULL
GROUP BY balance
