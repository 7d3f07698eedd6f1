SELECT
    id, job, marital, education,
    concat_ws(
        ',',
        if(job <> trim(job, ' '), 'job', NULL),
        if(marital <> trim(marital, ' '), 'marital', NULL),
        if(education <> trim(education, ' '), 'education', NULL),
        if(in_default <> trim(in_default, ' '), 'in_default', NULL),
        if(housing <> trim(housing, ' '), 'housing', NULL),
        if(loan <> trim(loan, ' '), 'loan', NULL),
        if(contact <> trim(contact, ' '), 'contact', NULL),
        if(contact_month <> trim(contact_month, ' '), 'contact_month', NULL),
        if(poutcome <> trim(poutcome, ' '), 'poutcome', NULL),
        if(deposit <> trim(deposit, ' '), 'deposit', NULL)
    ) AS padded_columns
FROM contacts_raw
WHERE padded_columns <> ''
