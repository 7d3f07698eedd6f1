SELECT id, row_number() OVER copies AS copy_no, first_value(id) OVER copies AS kept_id
FROM contacts_raw
WINDOW copies AS (
    PARTITION BY age, job, marital, education, in_default, balance, housing, loan, contact, contact_day,
        contact_month, duration, campaign, pdays, previous, poutcome, deposit
    ORDER BY id NULLS LAST
)
QUALIFY copy_no > 1
