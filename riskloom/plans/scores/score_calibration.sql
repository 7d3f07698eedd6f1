SELECT
    least(floor(20 * probability), 19)::INT AS probability_cell,
    count(*) AS n,
    count(*) FILTER (in_default = 1) AS defaults,
    100 * avg(in_default) AS default_pct,
    100 * avg(probability) AS predicted_pct,
    default_pct - predicted_pct AS gap
FROM risk_scores
JOIN contacts USING (id)
WHERE probability BETWEEN 0 AND 1
GROUP BY probability_cell
