SELECT
    coalesce(isodow(calendar_day), 0)::INT AS weekday_no,
    count(*) AS n,
    count(*) FILTER (deposit = 1) AS deposits,
    100 * avg(deposit) AS conversion_pct
FROM contacts
LEFT JOIN generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) calendar (calendar_day)
    ON day(calendar_day) = contact_day AND lower(strftime(calendar_day, '%b')) = lower(trim(contact_month, ' '))
GROUP BY weekday_no
