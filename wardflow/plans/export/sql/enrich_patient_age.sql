SELECT DISTINCT external_id, birth_date, ${age_on_reporting_day} AS age
FROM ${passing_patients}
