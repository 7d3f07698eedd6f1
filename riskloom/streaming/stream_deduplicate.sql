SELECT min(message_id) AS first_message_id, min(id) AS kept_id, count(DISTINCT message_id) AS n_messages
FROM contact_feed
GROUP BY age, job, marital, education, in_default, balance, housing, loan, contact, contact_day,
    contact_month, duration, campaign, pdays, previous, poutcome, deposit
