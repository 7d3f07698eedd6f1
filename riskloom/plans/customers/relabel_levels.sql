SELECT
    id,
    coalesce(j.display_label, job) AS job_label,
    coalesce(m.display_label, marital) AS marital_label,
    coalesce(e.display_label, education) AS education_label,
    e.display_rank AS education_rank,
    row_number() OVER (ORDER BY e.display_rank NULLS LAST, id) AS place
FROM contacts
LEFT JOIN level_labels j ON j.field_name = 'job' AND j.raw_value = job
LEFT JOIN level_labels m ON m.field_name = 'marital' AND m.raw_value = marital
LEFT JOIN level_labels e ON e.field_name = 'education' AND e.raw_value = education
