SELECT
    id, probability,
    row_number() OVER falling AS place,
    (sum(in_default) OVER falling)::BIGINT AS found,
    place / count(*) OVER () AS seen_share,
    found / nullif(sum(in_default) OVER (), 0) AS gain,
    gain / seen_share AS lift
FROM risk_scores
JOIN contacts USING (id)
WHERE probability BETWEEN 0 AND 1
WINDOW falling AS (ORDER BY probability DESC, id)
