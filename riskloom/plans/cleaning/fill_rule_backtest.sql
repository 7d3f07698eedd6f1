WITH split AS (
    SELECT *, coalesce(('0x' || md5('42:' || id)[:8])::BIGINT < 0.3 * 2 ** 32, false) AS held_out
    FROM contacts_raw
), cases AS (
    SELECT held_out, unnest([
        {rule: 'age_median', stored: age::VARCHAR, peers: [job, marital]},
        {rule: 'age_mean', stored: age::VARCHAR, peers: [job, marital]},
        {rule: 'marital_mode', stored: marital, peers: [job]},
        {rule: 'education_mode', stored: education, peers: [job, marital]},
        {rule: 'housing_mode', stored: housing,
         peers: [lower(trim(x, ' ')) FOR x IN [age::VARCHAR, job, education, marital]]},
        {rule: 'in_default_mode', stored: in_default,
         peers: [lower(trim(x, ' ')) FOR x IN [job, marital, housing, loan]]}
    ], max_depth := 2)
    FROM split
), donors AS (
    SELECT *, count(*) OVER (PARTITION BY rule, peers, stored) AS votes
    FROM cases
    WHERE NOT held_out AND stored IS NOT NULL AND list_count(peers) = len(peers)
), proposals AS (
    SELECT rule, peers, CASE rule
        WHEN 'age_median' THEN floor(median(try_cast(stored AS BIGINT)))::BIGINT::VARCHAR
        WHEN 'age_mean' THEN round(avg(try_cast(stored AS BIGINT)))::BIGINT::VARCHAR
        ELSE first(stored ORDER BY votes DESC, stored)
    END AS proposed
    FROM donors
    GROUP BY rule, peers
), tried AS (
    SELECT rule, stored, proposed
    FROM cases LEFT JOIN proposals USING (rule, peers)
    WHERE held_out AND stored IS NOT NULL
)
SELECT
    rule,
    count(stored) AS n_known,
    count(proposed) AS n_proposed,
    count(*) FILTER (proposed = stored) AS n_right,
    avg(abs(try_cast(proposed AS BIGINT) - try_cast(stored AS BIGINT))) FILTER (rule LIKE 'age%') AS mean_error
FROM unnest(['age_median', 'age_mean', 'marital_mode', 'education_mode', 'housing_mode', 'in_default_mode']) rules(rule)
LEFT JOIN tried USING (rule)
GROUP BY rule
