SELECT
    (100 * floor(balance / 100))::BIGINT AS balance_lo,
    if(probability = 1, 19, floor(20 * probability))::INT AS probability_cell,
    count(*) AS n
FROM risk_scores
WHERE probability BETWEEN 0 AND 1 AND balance IS NOT NULL
GROUP BY ALL
