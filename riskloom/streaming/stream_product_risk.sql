WITH segments (segment_no, segment, housing, loan) AS (
    VALUES (1, 'neither', 0, 0), (2, 'loan_only', 0, 1), (3, 'mortgage_only', 1, 0), (4, 'both', 1, 1)
), newest AS (
    SELECT * REPLACE (
        coalesce(lower(in_default) = 'yes', false)::TINYINT AS in_default,
        coalesce(lower(housing) = 'yes', false)::TINYINT AS housing,
        coalesce(lower(loan) = 'yes', false)::TINYINT AS loan,
        coalesce(lower(deposit) = 'yes', false)::TINYINT AS deposit
    )
    FROM contact_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT
    segment_no, segment,
    count(*) AS n,
    avg(balance) AS mean_balance,
    count(*) FILTER (in_default = 1) AS defaults,
    100 * avg(in_default) AS default_pct
FROM newest
JOIN segments USING (housing, loan)
GROUP BY segment_no, segment
