WITH segments (segment_no, segment, housing, loan) AS (
    VALUES (1, 'neither', 0, 0), (2, 'loan_only', 0, 1), (3, 'mortgage_only', 1, 0), (4, 'both', 1, 1)
), members AS (
    SELECT split_by, level, balance
    FROM (
        SELECT balance, segment, COLUMNS(['in_default', 'housing', 'loan'])::VARCHAR
        FROM contacts
        JOIN segments USING (housing, loan)
        WHERE balance IS NOT NULL
    )
    UNPIVOT (level FOR split_by IN (in_default, housing, loan, segment))
), curves AS (
    SELECT
        split_by, level,
        stddev_samp(balance) * pow(count(*), -0.2) AS h,
        min(balance) - 3 * h AS first_x,
        max(balance) + 3 * h AS last_x
    FROM members
    GROUP BY split_by, level
    HAVING min(balance) < max(balance)
), points AS (
    SELECT split_by, level, h, point_no::INT AS point_no, first_x + (last_x - first_x) * (point_no - 1) / 199 AS x
    FROM curves, generate_series(1, 200) numbers (point_no)
), summed AS (
    SELECT split_by, level, point_no, x, avg(exp(-pow((x - balance) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points
    JOIN members USING (split_by, level)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-30, 0, density) AS density)
FROM summed
