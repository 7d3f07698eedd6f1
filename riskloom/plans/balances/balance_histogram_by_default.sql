WITH shape AS (
    SELECT
        count(balance) AS n,
        min(balance)::DOUBLE AS lowest,
        max(balance) - lowest AS span,
        quantile_cont(balance::DOUBLE, 0.75) - quantile_cont(balance::DOUBLE, 0.25) AS iqr
    FROM contacts
    HAVING count(balance) > 0
), grid AS (
    SELECT
        if(span = 0, lowest - 0.5, lowest) AS origin,
        greatest(span, 1)::HUGEINT AS extent,
        if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / nullif(2 * iqr, 0))))::BIGINT AS n_bins
    FROM shape
), binned AS (
    SELECT *, least(floor(balance - origin)::HUGEINT * n_bins // extent + 1, n_bins)::BIGINT AS bin_no
    FROM contacts, grid
    WHERE balance IS NOT NULL
)
SELECT
    bin_no,
    origin + extent * (bin_no - 1) / n_bins AS lo,
    origin + extent * bin_no / n_bins AS hi,
    count(*) FILTER (in_default = 1) AS defaults,
    count(*) FILTER (in_default = 0) AS others
FROM binned
GROUP BY ALL
