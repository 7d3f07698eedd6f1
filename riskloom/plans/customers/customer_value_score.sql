WITH age_groups (age_group, age_from, age_to) AS (
    VALUES ('18-30', 18, 30), ('31-40', 30, 40), ('41-50', 40, 50), ('51-60', 50, 60), ('60+', 60, 100)
), cuts AS (
    SELECT
        quantile_cont(balance::DOUBLE, 0.25) AS q1,
        quantile_cont(balance::DOUBLE, 0.5) AS q2,
        quantile_cont(balance::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence,
        q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM contacts
    WHERE balance >= 0
), kept AS (
    SELECT contacts.* FROM contacts, cuts WHERE balance >= 0 AND balance BETWEEN lower_fence AND upper_fence
), ranked AS (
    SELECT *, rank() OVER (ORDER BY balance) - 1 AS n_lower, count(*) OVER () - 1 AS steps FROM kept
), scored AS (
    -- A balance is at most the p quantile exactly if at most p * (n - 1) balances are lower.
    SELECT
        id, balance, age_group,
        (housing + loan + deposit)::INT AS product_score,
        CASE WHEN 100 * n_lower <= 33 * steps THEN 1 WHEN 100 * n_lower <= 66 * steps THEN 2 ELSE 3 END AS tier,
        product_score + tier AS total_score
    FROM ranked
    LEFT JOIN age_groups ON age >= age_from AND age < age_to
)
SELECT id, balance, product_score, tier, ['low', 'medium', 'high'][tier] AS tier_name, total_score, age_group
FROM scored
