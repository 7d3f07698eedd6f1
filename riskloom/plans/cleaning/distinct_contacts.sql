SELECT *
FROM contacts_raw
QUALIFY 1 = row_number() OVER (
    PARTITION BY age, job, marital, education, in_default, balance, housing, loan, contact, contact_day,
        contact_month, duration, campaign, pdays, previous, poutcome, deposit
    ORDER BY id NULLS LAST
)
