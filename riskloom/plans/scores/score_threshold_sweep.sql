WITH ties AS (
    SELECT probability AS threshold, count(*) AS n, count(*) FILTER (in_default = 1) AS defaults
    FROM risk_scores
    JOIN contacts USING (id)
    WHERE probability BETWEEN 0 AND 1
    GROUP BY probability
)
SELECT
    *,
    (sum(n) OVER falling)::BIGINT AS flagged,
    (sum(defaults) OVER falling)::BIGINT AS found,
    found / flagged AS precision_score,
    found / nullif(sum(defaults) OVER (), 0) AS recall_score,
    if(found = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
    (flagged - found) / nullif(sum(n - defaults) OVER (), 0) AS false_alarm_rate
FROM ties
WINDOW falling AS (ORDER BY threshold DESC)
