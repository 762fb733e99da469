"""Synthetic test data: small CSV exports and a walk-in triage form."""

from datetime import datetime

from wardflow.schemas import ADMISSION_COLUMNS

PATIENTS_CSV = """\
\ufeffname,external_id,desk,birth_date,gender,blood_type\r
" Ana ""A"", Test ",HOSP-000001,3,1980-05-12,F,A+\r
" Ana ""A"", Test ",HOSP-000001,4,1980-05-12,F,A+\r
Ben Test,HOSP-000002,3,2001-02-30,M,O-\r
Cy Test,HOSP-000003,3,12/05/1980\r
"""
ADMISSIONS_CSV = f"""\
{",".join(ADMISSION_COLUMNS)}
HOSP-000001,2025-03-10,,  UCI ,U07.1,,admitted
HOSP-000001,2025-03-10,,UCI,U07.1,,admitted
HOSP-000003,2025-03-11,,UCI,J18.9,,admitted
HOSP-000001,2025-03-12,,UCI,,,gone
"""

RECEIVED_AT = datetime(2025, 2, 28, 10)
NORMAL_VITALS = {
    "temperature_celsius": 36.5,
    "oxygen_saturation": 98,
    "heart_rate": 70,
    "respiratory_rate": 14,
    "systolic_bp": 120,
}


def make_triage_form(request_id, **overrides):
    """Build a triage form for a healthy adult, with optional field or vital sign overrides."""
    vitals = {name: overrides.pop(name, value) for name, value in NORMAL_VITALS.items()}
    defaults = {
        "received_at": RECEIVED_AT,
        "name": "Ana Test",
        "gender": "F",
        "age": 40,
        "vital_signs": vitals,
    }
    return {"request_id": request_id, **defaults, **overrides}
