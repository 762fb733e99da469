WITH rejects AS (FROM ${quarantine_rejects}),
counts (dimension, valid, rejected) AS (
    SELECT 'patients', count(*), (SELECT count(*) FROM rejects WHERE source_file = 'patients.csv')
    FROM ${clean_patients}
    UNION ALL
    SELECT 'admissions', count(*), (SELECT count(*) FROM rejects WHERE source_file = 'admissions.csv')
    FROM ${accepted_admissions}
)
SELECT dimension, valid + rejected AS total, valid, rejected, rejected / greatest(total, 1) AS rejection_rate
FROM counts
