WITH channels AS (
    SELECT
        lower(trim(contact, ' ')) AS channel,
        count(*) AS n,
        count(*) FILTER (deposit = 1) AS deposits,
        100 * avg(deposit) AS conversion_pct
    FROM contacts
    WHERE contact IS NOT NULL
    GROUP BY channel
)
SELECT c.*, 100 * (c.conversion_pct - control.conversion_pct) / nullif(control.conversion_pct, 0) AS change_pct
FROM channels c
LEFT JOIN channels control ON control.channel = 'cellular'
