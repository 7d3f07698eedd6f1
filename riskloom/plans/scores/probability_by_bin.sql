SELECT (edge - 100)::INT AS lo, edge::INT AS hi, count(id) AS n, coalesce(avg(probability), 0) AS mean_probability
FROM generate_series(-1600, 500, 100) bins (edge)
LEFT JOIN risk_scores ON balance > edge - 100 AND balance <= edge AND probability BETWEEN 0 AND 1
GROUP BY edge
