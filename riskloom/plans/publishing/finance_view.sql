SELECT
    id, age, job, marital, education,
    if(in_default = 1, 'yes', 'no') AS credit_default,
    balance, housing, loan, deposit
FROM contacts
