WITH cells AS (
    SELECT column_name, value, unnest(['all', if(in_default = 1, 'defaulters', 'others')]) AS population
    FROM contacts
    UNPIVOT (value FOR column_name IN (age, balance, contact_day, duration, campaign, pdays, previous))
), listed AS (
    FROM unnest(['age', 'balance', 'contact_day', 'duration', 'campaign', 'pdays', 'previous']) m (column_name),
        unnest(['all', 'defaulters', 'others']) p (population)
)
SELECT
    column_name, population,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS lowest,
    quantile_cont(value::DOUBLE, 0.25) AS q1,
    quantile_cont(value::DOUBLE, 0.5) AS q2,
    quantile_cont(value::DOUBLE, 0.75) AS q3,
    max(value) AS highest
FROM listed
LEFT JOIN cells USING (column_name, population)
GROUP BY column_name, population
