WITH judged AS (
    SELECT in_default AS truth, (probability > 0.5)::INT AS predicted
    FROM risk_scores
    JOIN contacts USING (id)
    WHERE probability BETWEEN 0 AND 1
), classes AS (
    SELECT
        'class_' || label AS entry,
        coalesce(avg((truth = label)::INT) FILTER (predicted = label), 0) AS precision_score,
        coalesce(avg((predicted = label)::INT) FILTER (truth = label), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
        count(*) FILTER (truth = label) AS support
    FROM (VALUES (0), (1)) labels (label)
    LEFT JOIN judged ON true
    GROUP BY label
), entries AS (
    FROM classes
    UNION ALL
    SELECT 'macro', avg(COLUMNS('_score')), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted', coalesce(sum(COLUMNS('_score') * support) / nullif(sum(support), 0), 0), sum(support)::BIGINT
    FROM classes
)
SELECT *, (SELECT coalesce(avg((truth = predicted)::INT), 0) FROM judged) AS accuracy
FROM entries
