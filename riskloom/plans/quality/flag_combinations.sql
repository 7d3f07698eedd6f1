SELECT
    in_default, housing, loan, deposit,
    count(*) AS n,
    coalesce(
        lower(in_default) IN ('yes', 'no') AND lower(housing) IN ('yes', 'no')
            AND lower(loan) IN ('yes', 'no') AND lower(deposit) IN ('yes', 'no'),
        false
    ) AS regular
FROM contacts_raw
GROUP BY in_default, housing, loan, deposit
