WITH limits AS (
    SELECT
        min(balance)::DOUBLE - if(min(balance) = max(balance), 0.5, 0) AS lowest,
        greatest(max(balance)::DOUBLE - min(balance), 1) AS span
    FROM contacts
    HAVING count(balance) > 0
), bins AS (
    SELECT
        n_bins,
        bin_no::INT AS bin_no,
        lowest + span * (bin_no - 1) / n_bins AS lo,
        lowest + span * bin_no / n_bins AS hi
    FROM limits, (VALUES (40), (200)) sizes (n_bins), generate_series(1, 200) numbers (bin_no)
    WHERE bin_no <= n_bins
)
SELECT bins.*, count(balance) AS n
FROM bins
LEFT JOIN contacts ON balance >= lo AND balance < if(bin_no = n_bins, hi + 1, hi)
GROUP BY ALL
