WITH quartiles AS (
    SELECT quantile_cont(balance::DOUBLE, 0.25) AS low, quantile_cont(balance::DOUBLE, 0.75) AS high FROM contacts
), outliers AS (
    SELECT balance FROM contacts, quartiles
    WHERE balance NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
), summary AS (
    SELECT
        count(*) AS n_outliers,
        avg(balance) AS mean,
        stddev_samp(balance) AS std,
        min(balance) AS lowest,
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        max(balance) AS highest
    FROM outliers
    HAVING count(*) > 0
), grid AS (
    SELECT
        highest::DOUBLE - lowest AS span,
        if(span = 0, lowest - 0.5, lowest)::DOUBLE AS origin,
        greatest(span, 1)::HUGEINT AS extent,
        greatest(log2(n_outliers) + 1, span * cbrt(n_outliers) / nullif(2 * (q3 - q1), 0)) AS wanted_bins,
        if(span = 0, 1, ceil(wanted_bins))::BIGINT AS n_bins
    FROM summary
), bins AS (
    SELECT least(floor(balance - origin)::HUGEINT * n_bins // extent + 1, n_bins)::BIGINT AS bin_no, count(*) AS n
    FROM outliers, grid
    GROUP BY ALL
)
SELECT bin_no, origin + extent * (bin_no - 1) / n_bins AS lo, origin + extent * bin_no / n_bins AS hi, n, summary.*
FROM bins, grid, summary
