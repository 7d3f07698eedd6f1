WITH messages AS (
    SELECT DISTINCT * REPLACE (
        coalesce(lower(in_default) = 'yes', false)::TINYINT AS in_default,
        coalesce(lower(housing) = 'yes', false)::TINYINT AS housing,
        coalesce(lower(loan) = 'yes', false)::TINYINT AS loan,
        coalesce(lower(deposit) = 'yes', false)::TINYINT AS deposit
    )
    FROM contact_feed
), arrived AS (
    SELECT message_id, id, struct_pack(*COLUMNS(* EXCLUDE (message_id, delivered_on, changed_at, id))) AS details
    FROM messages
), known AS (
    SELECT id, struct_pack(*COLUMNS(* EXCLUDE id)) AS details FROM contacts
), sets AS (
    SELECT details, count(*) AS n_matches, min(id) AS known_id FROM known GROUP BY details
)
SELECT a.message_id, a.id, n_matches, known_id, k.id IS NOT NULL AS same_id
FROM arrived a
JOIN sets s ON s.details IS NOT DISTINCT FROM a.details
LEFT JOIN known k ON k.id = a.id AND k.details IS NOT DISTINCT FROM a.details
