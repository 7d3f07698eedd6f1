WITH logged AS (
    SELECT *, ln(balance + abs(min(balance::DOUBLE) OVER ()) + 1) AS balance_log
    FROM contacts
    WHERE balance IS NOT NULL
), measured AS (
    SELECT 'balance' AS measure, 15 AS n_bins, balance::DOUBLE AS value, in_default FROM logged
    UNION ALL
    SELECT 'log', 10, balance_log, in_default FROM logged
), limits AS (
    SELECT measure, n_bins, min(value) AS lowest, max(value) AS highest, highest - lowest AS span
    FROM measured
    GROUP BY measure, n_bins
    HAVING span > 0
), bins AS (
    SELECT
        measure,
        bin_no::INT AS bin_no,
        lowest + if(bin_no = 1, -span / 1000, span * (bin_no - 1) / n_bins) AS lo,
        if(bin_no = n_bins, highest, lowest + span * bin_no / n_bins) AS hi
    FROM limits, generate_series(1, 15) numbers (bin_no)
    WHERE bin_no <= n_bins
)
SELECT bins.*, count(value) AS n, 100 * avg(in_default) AS default_pct
FROM bins
LEFT JOIN measured ON measured.measure = bins.measure AND value > lo AND value <= hi
GROUP BY ALL
