SELECT *,
    CASE
        WHEN NOT regexp_full_match(coalesce(patient_external_id, ''), 'HOSP-[0-9]{6,}')
            THEN 'invalid patient_external_id'
        WHEN NOT regexp_full_match(coalesce(admission_date, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN 'invalid admission_date'
        WHEN replace(coalesce(department, ''), ' ', '') = '' THEN 'missing department'
        WHEN coalesce(status, '') NOT IN ('admitted', 'discharged', 'transferred') THEN 'invalid status'
    END AS rejection_reason
FROM admission_rows
