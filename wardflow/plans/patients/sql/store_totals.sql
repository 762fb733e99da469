SELECT count(*) AS patients_total,
    coalesce(sum(len(admissions)), 0)::BIGINT AS admissions_total,
    coalesce(sum(len(radiographies)), 0)::BIGINT AS radiographies_total
FROM patient_docs
