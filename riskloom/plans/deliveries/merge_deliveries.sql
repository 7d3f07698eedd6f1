WITH newest AS (
    SELECT * REPLACE (
        coalesce(lower(in_default) = 'yes', false)::TINYINT AS in_default,
        coalesce(lower(housing) = 'yes', false)::TINYINT AS housing,
        coalesce(lower(loan) = 'yes', false)::TINYINT AS loan,
        coalesce(lower(deposit) = 'yes', false)::TINYINT AS deposit
    )
    FROM contact_feed
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, message_id DESC) = 1
)
SELECT *, 'kept' AS action, NULL::BIGINT AS message_id
FROM contacts
ANTI JOIN newest USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (delivered_on, changed_at), if(id IN (SELECT id FROM contacts), 'updated', 'inserted') AS action
FROM newest
