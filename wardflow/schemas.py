"""Schemas for all input and stored data. All timestamps are timezone-naive UTC."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PATIENTS_FILE = "patients.csv"
ADMISSIONS_FILE = "admissions.csv"

PERSONAL_COLUMNS = ("name", "birth_date", "gender", "blood_type")
PATIENT_COLUMNS = ("external_id", *PERSONAL_COLUMNS)
ADMISSION_COLUMNS = (
    "patient_external_id",
    "admission_date",
    "discharge_date",
    "department",
    "diagnosis_code",
    "diagnosis_description",
    "status",
)
ADMISSION_KEY = ("patient_external_id", "admission_date", "department")

# Required columns and data quality reporting dimension for each of the two export files.
REQUIRED_COLUMNS = {PATIENTS_FILE: PATIENT_COLUMNS, ADMISSIONS_FILE: ADMISSION_COLUMNS}
DIMENSIONS = {PATIENTS_FILE: "patients", ADMISSIONS_FILE: "admissions"}

PATIENT_ROW = build_struct(**dict.fromkeys(PATIENT_COLUMNS, TEXT))
ADMISSION_ROW = build_struct(**dict.fromkeys(ADMISSION_COLUMNS, TEXT))
INBOX_FILE = build_struct(drop_id=LONG, file_name=TEXT, arrived_at=TIME, content=TEXT)
IMAGE_FILE = build_struct(path=TEXT, modified_at=TIME, content=BYTES)
DATASET_FILE = build_struct(path=TEXT, content=BYTES)

VITAL_SIGNS = build_struct(
    temperature_celsius=DOUBLE,
    oxygen_saturation=INT,
    heart_rate=INT,
    respiratory_rate=INT,
    systolic_bp=INT,
)
TRIAGE_REQUEST = build_struct(
    request_id=LONG,
    received_at=TIME,
    name=TEXT,
    gender=TEXT,
    birth_date=TEXT,
    age=INT,
    blood_type=TEXT,
    vital_signs=VITAL_SIGNS,
    symptoms=ArrayType(TEXT),
    risk_factors=ArrayType(TEXT),
)

ADMISSION = build_struct(
    **dict.fromkeys(ADMISSION_COLUMNS, TEXT), diagnosis_category=TEXT
)
CLASSIFICATION = build_struct(
    predicted_class=TEXT,
    p_normal=DOUBLE,
    p_pneumonia=DOUBLE,
    p_covid=DOUBLE,
    predicted_at=TIME,
    model_version=TEXT,
    decision_rule=TEXT,
)
RADIOGRAPH = build_struct(
    object_key=TEXT,
    original_filename=TEXT,
    file_size_bytes=LONG,
    ingested_at=TEXT,
    classification=CLASSIFICATION,
)
TRIAGE = build_struct(
    level=TEXT,
    score=INT,
    reasons=ArrayType(TEXT),
    vital_signs=VITAL_SIGNS,
    symptoms=ArrayType(TEXT),
    risk_factors=ArrayType(TEXT),
    triaged_at=TIME,
    source=TEXT,
    rules_version=TEXT,
    request_id=LONG,
)
DELIVERY_STATS = build_struct(n_loads=LONG, last_ready_at=TIME, last_drop_id=LONG)

# Legacy documents lack some of these fields, which are read as null.
PATIENT_DOCUMENT = build_struct(
    **dict.fromkeys(PATIENT_COLUMNS, TEXT),
    age=INT,
    admissions=ArrayType(ADMISSION),
    radiographies=ArrayType(RADIOGRAPH),
    triage=TRIAGE,
    deliveries=DELIVERY_STATS,
    created_at=TIME,
    updated_at=TIME,
)

RUN_METRIC_FIELDS = {
    "records_processed": LONG,
    "records_rejected": LONG,
    "images_processed": LONG,
    "error_message": TEXT,
}
RUN = build_struct(
    run_id=TEXT,
    trigger_type=TEXT,
    started_at=TIME,
    finished_at=TIME,
    status=TEXT,
    **RUN_METRIC_FIELDS,
)
RUN_FINISH = build_struct(
    call_id=LONG, run_id=TEXT, finished_at=TIME, status=TEXT, **RUN_METRIC_FIELDS
)
QUALITY_SNAPSHOT = build_struct(
    snapshot_id=LONG,
    run_id=TEXT,
    dimension=TEXT,
    total=LONG,
    valid=LONG,
    rejected=LONG,
    rejection_rate=DOUBLE,
    recorded_at=TIME,
)
REJECT = build_struct(
    run_id=TEXT, source_file=TEXT, rejection_reason=TEXT, raw_data=TEXT, created_at=TIME
)
NOTICE = build_struct(job=TEXT, item=TEXT, reason=TEXT, noted_at=TIME)
CATALOG_ENTRY = build_struct(
    object_key=TEXT,
    patient_external_id=TEXT,
    original_filename=TEXT,
    file_size_bytes=LONG,
    sha256=TEXT,
    ingested_at=TIME,
    stored_as=TEXT,
)
SCORE = build_struct(
    score_id=LONG,
    object_key=TEXT,
    model_version=TEXT,
    predicted_at=TIME,
    p_normal=DOUBLE,
    p_pneumonia=DOUBLE,
    p_covid=DOUBLE,
    split=TEXT,
    true_class=TEXT,
)
