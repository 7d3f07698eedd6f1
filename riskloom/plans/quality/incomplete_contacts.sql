SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN id IS NULL THEN 'id' END,
        CASE WHEN age IS NULL THEN 'age' END,
        CASE WHEN job IS NULL OR job = '' THEN 'job' END,
        CASE WHEN marital IS NULL OR marital = '' THEN 'marital' END,
        CASE WHEN education IS NULL OR education = '' THEN 'education' END,
        CASE WHEN in_default IS NULL OR in_default = '' THEN 'in_default' END,
        CASE WHEN balance IS NULL THEN 'balance' END,
        CASE WHEN housing IS NULL OR housing = '' THEN 'housing' END,
        CASE WHEN loan IS NULL OR loan = '' THEN 'loan' END,
        CASE WHEN contact IS NULL OR contact = '' THEN 'contact' END,
        CASE WHEN contact_day IS NULL THEN 'contact_day' END,
        CASE WHEN contact_month IS NULL OR contact_month = '' THEN 'contact_month' END,
        CASE WHEN duration IS NULL THEN 'duration' END,
        CASE WHEN campaign IS NULL THEN 'campaign' END,
        CASE WHEN pdays IS NULL THEN 'pdays' END,
        CASE WHEN previous IS NULL THEN 'previous' END,
        CASE WHEN poutcome IS NULL OR poutcome = '' THEN 'poutcome' END,
        CASE WHEN deposit IS NULL OR deposit = '' THEN 'deposit' END
    ) AS missing_columns
FROM contacts_raw
WHERE missing_columns != ''
