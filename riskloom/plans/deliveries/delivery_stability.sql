WITH cuts AS (
    SELECT quantile_cont(balance::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM contacts
), both_tables AS (
    SELECT NULL AS message_id, NULL AS delivered_on, balance FROM contacts
    UNION ALL
    SELECT DISTINCT message_id, delivered_on, balance FROM contact_feed
), banded AS (
    SELECT *, CASE WHEN balance < q[1] THEN 1 WHEN balance < q[2] THEN 2 WHEN balance < q[3] THEN 3 ELSE 4 END AS own
    FROM both_tables, cuts
    WHERE balance IS NOT NULL AND q IS NOT NULL
), shares AS (
    SELECT delivered_on, band_no, count(*) FILTER (own = band_no) AS n, (n + 0.5) / (count(*) + 2) AS share
    FROM banded, range(1, 5) bands(band_no)
    GROUP BY delivered_on, band_no
)
SELECT
    d.delivered_on,
    max(d.n) FILTER (band_no = 1) AS n_low,
    max(d.n) FILTER (band_no = 2) AS n_mid_low,
    max(d.n) FILTER (band_no = 3) AS n_mid_high,
    max(d.n) FILTER (band_no = 4) AS n_high,
    sum((d.share - usual.share) * ln(d.share / usual.share)) AS stability_index
FROM shares d
JOIN shares usual USING (band_no)
WHERE d.delivered_on IS NOT NULL AND usual.delivered_on IS NULL
GROUP BY d.delivered_on
