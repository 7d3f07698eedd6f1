WITH swept AS (
    SELECT DISTINCT
        balance AS cutoff,
        count(*) OVER (ORDER BY balance) AS flagged,
        (sum(in_default) OVER (ORDER BY balance))::BIGINT AS caught,
        count(*) OVER () AS n,
        sum(in_default) OVER () AS defaults
    FROM contacts
    WHERE balance IS NOT NULL
)
SELECT
    cutoff, flagged, caught,
    100 * caught / flagged AS flagged_default_pct,
    100 * caught / nullif(defaults, 0) AS caught_pct,
    100 * (defaults - caught) / nullif(n - flagged, 0) AS rest_default_pct
FROM swept
