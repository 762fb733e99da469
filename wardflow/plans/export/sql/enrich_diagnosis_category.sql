SELECT patient_external_id, admission_date, diagnosis_code, ${diagnosis_category} AS diagnosis_category
FROM ${passing_admissions}
