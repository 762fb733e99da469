SELECT external_id, birth_date, gender, position::INT AS position, admission.admission_date, admission.discharge_date,
    admission.department, admission.diagnosis_code, admission.status
FROM (SELECT *, unnest(admissions) AS admission, generate_subscripts(admissions, 1) AS position FROM patient_docs)
