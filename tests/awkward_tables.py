"""Small test tables with many ties, nulls and boundary values.

All names, records and malformed texts are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import encode_png
from wardflow.schemas import ADMISSION_COLUMNS, PATIENT_COLUMNS
from wardflow.sources.tables import TABLE_SCHEMAS, table_path

IDS = [f"HOSP-{number:06d}" for number in range(40)] + ["HOSP-0000001", "HOSP-1234567"]
INVALID_IDS = [
    None,
    "",
    "HOSP-12345",
    "hosp-000001",
    "HOSP-000001\n",
    " HOSP-000002",
    "HOSP-٠٠٠٠٠١",
]
NAMES = [
    "Ana Test",
    "  Padded Name ",
    "\t",
    "\u00a0",
    'Quote "Q" Test',
    "Comma, Test",
    "测试",
    "😀",
    "Back\\slash",
]
DATES = ["2025-01-10", "2025-01-11", "2025-02-28", "2026-02-27", "2026-02-28"]
BIRTH_DATES = [
    "1950-06-01",
    "2004-02-29",
    "1956-02-28",
    "1956-03-01",
    "2026-03-01",
    "2028-02-29",
    "0001-01-01",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "0000-01-01",
    "2025-13-01",
    "2025-1-5",
    "10/01/2025",
    "2025-01-10\n",
    "9999-12-31",
]
DEPARTMENTS = [
    "Emergency",
    " Emergency  ",
    "EMERGENCY",
    "\tEmergency\r",
    "Ear, Nose",
    "Pabellón",
    "Ａ",
    "😀",
    "a|b",
]
DIAGNOSIS_CODES = [
    "U07.1",
    "U07",
    "J12",
    "J18.9",
    "J19",
    "J11.1",
    "j18.1",
    " U07.1",
    "J1",
    "",
    None,
]
CLASSES = ["Normal", "Pneumonia", "COVID-19"]
TIMESTAMPS = [
    datetime(2025, 1, 10, 6, 59, 59, 999999),
    datetime(2025, 1, 10, 7),
    datetime(2025, 2, 28, 15),
    datetime(2025, 3, 9, 2, 30),
    datetime(2026, 2, 27, 23, 59, 59, 999999),
    datetime(2026, 2, 28),
    datetime(2026, 2, 28, 22, 59, 59, 600000),
    datetime(2026, 3, 1),
]
ISO_TIMES = [
    "2025-03-09T02:30:00",
    "2025-01-10T00:10:00.123456+02:00",
    "2025-01-10T23:50:00.5-00:30",
    "2025-01-10T10:00:00Z",
    "2025-01-10 10:00:00",
    "2025-02-30T10:00:00",
    "2025-01-10T24:00:00",
    "2025-01-10",
    "unknown",
    None,
]
RUN_IDS = [f"run-{number:02d}" for number in range(60)]


def write_table_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to `folder` as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            table_path(folder, name),
        )
    return str(folder)


class EdgeCaseTableGenerator(random.Random):
    """Generates rows from small value pools to produce duplicate keys and tied timestamps."""

    def tables(self) -> dict[str, list[dict]]:
        triage_suffixes = [
            "20260228-9990",
            "20260228-0007",
            "20250110-0003",
            "20250110-00500",
            "20250228-12",
        ]
        stored_ids = (
            IDS[:25]
            + [f"TRIAGE-{suffix}" for suffix in triage_suffixes]
            + [f"HOSP-DEMO-{n}" for n in range(90)]
            + ["😀", "Ａ"]
        )
        return {
            "patient_rows": [self.patient() for _ in range(90)],
            "admission_rows": [self.admission() for _ in range(900)],
            "inbox_files": [
                file for drop_id in range(40) for file in self.drop(drop_id)
            ],
            "patient_docs": [self.document(external_id) for external_id in stored_ids],
            "image_files": [
                self.image(path)
                for path in sorted({self.image_path() for _ in range(150)})
            ],
            "dataset_files": [self.dataset_file(file_id) for file_id in range(120)],
            "triage_requests": self.with_copies(
                [self.request(request_id) for request_id in range(400)]
            ),
            "etl_runs": [self.run(run_id) for run_id in RUN_IDS[:50]],
            "run_finishes": self.with_copies(
                [self.finish(call_id) for call_id in range(90)]
            ),
            "quality_snapshots": [
                self.snapshot(snapshot_id) for snapshot_id in range(200)
            ],
            "rejected_records": [self.reject() for _ in range(500)],
            "xray_scores": self.with_copies(
                [self.score(score_id) for score_id in range(1500)]
            ),
        }

    def mostly(
        self, common_values: list, rare_values: list, rare_rate: float = 0.1
    ) -> object:
        return self.choice(rare_values if self.random() < rare_rate else common_values)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def patient_id(self) -> str:
        return self.mostly(IDS, IDS[:1], 1 / 3)

    def patient(self) -> dict:
        return {
            "external_id": self.mostly([self.patient_id()], INVALID_IDS),
            "name": self.mostly(NAMES, [None, "", "   "]),
            "birth_date": self.mostly(BIRTH_DATES, EDGE_CASE_DATES, 0.2),
            "gender": self.mostly(["M", "F", "Other"], [None, "m", "F "]),
            "blood_type": self.mostly(["A+", "AB-", "O+"], [None, "0+", "AB"]),
        }

    def admission(self) -> dict:
        return {
            "patient_external_id": self.mostly([self.patient_id()], INVALID_IDS),
            "admission_date": self.mostly(DATES, EDGE_CASE_DATES, 0.2),
            "discharge_date": self.mostly(DATES, EDGE_CASE_DATES, 0.3),
            "department": self.mostly(DEPARTMENTS, [None, "", "  "]),
            "diagnosis_code": self.choice(DIAGNOSIS_CODES),
            "diagnosis_description": self.choice(
                [None, "made-up, with comma", 'made-up "quoted"', "x" * 300]
            ),
            "status": self.mostly(
                ["admitted", "discharged", "transferred"], [None, "Admitted"]
            ),
        }

    def drop(self, drop_id: int) -> list[dict]:
        files = {
            "patients.csv": self.csv(
                PATIENT_COLUMNS,
                [self.patient() for _ in range(self.choice([0, 3, 12]))],
            ),
            "admissions.csv": self.csv(
                ADMISSION_COLUMNS,
                [self.admission() for _ in range(self.choice([0, 5, 40]))],
            ),
            "Patients.CSV": "stray",
        }
        return [
            {
                "drop_id": drop_id,
                "file_name": name,
                "arrived_at": self.choice(TIMESTAMPS),
                "content": content,
            }
            for name, content in files.items()
            if self.random() < 0.85
        ]

    def csv(self, columns: tuple[str, ...], rows: list[dict]) -> str:
        def format_row(values: list) -> str:
            fields = [(value or "").strip("\r\n") for value in values]
            must_quote = [
                any(char in text for char in ',"') or self.random() < 0.1
                for text in fields
            ]
            return ",".join(
                '"' + text.replace('"', '""') + '"' if q else text
                for text, q in zip(fields, must_quote)
            )

        header = [
            *columns,
            *self.mostly([[], ["desk"], ["", "desk", "desk"]], [[columns[0]]], 0.05),
        ]
        self.shuffle(header)
        header[0] = self.mostly([header[0]], [header[0].upper(), f" {header[0]}"], 0.05)
        lines = [self.choice(["", "  "]), format_row(header)]
        for row in rows:
            values = [row.get(name, "other") for name in header]
            lines.append(
                self.mostly(
                    [format_row(values)],
                    [
                        format_row(values[:-2]),
                        format_row([*values, "surplus"]),
                        " ",
                        ",",
                        "\t",
                    ],
                )
            )
        text = self.choice(["", "\ufeff"]) + self.choice(["\n", "\r\n"]).join(
            lines[self.randrange(2) :]
        )
        return self.mostly([text, text + "\n"], ["", "\ufeff", " \n"], 0.05)

    def probabilities(self, favoured_class: int = 0) -> dict:
        weights = [
            self.randrange(8) + 4 * (index == favoured_class) for index in range(3)
        ]
        probs = [weight / sum(weights) for weight in weights]
        edge_cases = [
            [0.4, 0.25, 0.35],
            [0.35, 0.35, 0.3],
            [None, 0.5, 0.5],
            [math.nan, 0.0, None],
            [50.0, 20.0, 30.0],
        ]
        return dict(
            zip(
                ["p_normal", "p_pneumonia", "p_covid"],
                self.mostly([probs], edge_cases, 0.2),
            )
        )

    def object_key(self) -> str:
        patient_id = self.patient_id()
        return f"{self.mostly([patient_id], ['legacy', 'HOSP-PRES-1', 'HOSP-DEMO-1'])}/{patient_id}_{self.randrange(4)}.png"

    def radiograph(self) -> dict:
        classification = {
            "predicted_class": self.mostly(CLASSES, [None, "normal"]),
            **self.probabilities(),
            "predicted_at": self.mostly(TIMESTAMPS, [None]),
            "model_version": self.mostly(["a", "b"], [None]),
            "decision_rule": self.choice(
                [None, "legacy_argmax", "covid_threshold_0.35"]
            ),
        }
        return {
            "object_key": self.mostly(
                [self.object_key()], [None, "", "HOSP-000003_1.png"]
            ),
            "original_filename": "made-up.png",
            "file_size_bytes": self.choice([None, 1023, 1024, 5000]),
            "ingested_at": self.choice(ISO_TIMES),
            "classification": self.mostly([classification], [None, {}], 0.3),
        }

    def document(self, external_id: str) -> dict:
        def generate_array(factory) -> list | None:
            length = 30 if external_id == IDS[0] else self.choice([None, 0, 1, 4])
            return (
                None
                if length is None
                else [self.mostly([factory()], [None], 0.03) for _ in range(length)]
            )

        triage = {
            "level": self.choice(["grave", "grave", "medio", "leve", "GRAVE", None]),
            "reasons": self.choice(
                [None, [], ["sbp_lt_90"], ["spo2_lt_92", None, "[new_rule]"]]
            ),
            "triaged_at": self.mostly([*TIMESTAMPS, datetime(2024, 5, 5)], [None]),
        }
        return {
            **self.patient(),
            "external_id": external_id,
            "admissions": generate_array(self.admission),
            "radiographies": generate_array(self.radiograph),
            "triage": self.choice([None, {}, triage, triage]),
            "created_at": self.choice(TIMESTAMPS),
            "updated_at": self.choice(TIMESTAMPS),
        }

    def image_path(self) -> str:
        patient_id = self.patient_id()
        edge_cases = [
            f"sub/{patient_id}_1.png",
            f"{patient_id}_tórax 1.PNG",
            f"{patient_id}_1.jpg",
            f"{patient_id}.png",
            "HOSP-1_1.png",
        ]
        return self.mostly(
            [f"{patient_id}_{self.randrange(6)}.png"],
            [*edge_cases, f"{patient_id}_a_[b]:%20.png"],
            0.3,
        )

    def picture(self, intensity: int = 128) -> bytes:
        noise = np.random.default_rng(self.randrange(1000)).integers(0, 40, (33, 32))
        valid_png = encode_png(
            noise + intensity * (np.arange(32) % 8 < intensity // 32)
        )
        edge_cases = [
            b"",
            b"not a picture",
            valid_png[:60],
            valid_png[:-12],
            encode_png(noise[:31]),
            encode_png(noise * 0),
        ]
        return self.mostly([valid_png], edge_cases, 0.2)

    def image(self, path: str) -> dict:
        return {
            "path": path,
            "modified_at": self.choice(TIMESTAMPS),
            "content": self.picture(),
        }

    def dataset_file(self, file_id: int) -> dict:
        folder, intensity = self.choice(
            [
                ("Normal", 40),
                ("COVID", 100),
                ("Viral Pneumonia", 200),
                ("Lung_Opacity", 10),
            ]
        )
        path = f"{folder}/images/{file_id}.png"
        edge_cases = [
            path.upper(),
            f"{folder}/masks/{file_id}.png",
            f"{folder}/images/x/{file_id}.png",
            f"{file_id}.png",
        ]
        return {
            "path": self.mostly([path], edge_cases),
            "content": self.picture(intensity),
        }

    def request(self, request_id: int) -> dict:
        vitals = {
            "temperature_celsius": self.mostly(
                [30.0, 36.5, 37.9, 38.0, 38.9, 39.0], [None, math.nan, 45.1], 0.04
            ),
            "oxygen_saturation": self.mostly(
                [100, 98, 98, 95], [94, 92, 91, 0, None, 101], 0.2
            ),
            "heart_rate": self.mostly([70, 109], [110, 130, 131, 300, 301], 0.2),
            "respiratory_rate": self.mostly([14, 21], [22, 30, 31, 100, -1], 0.2),
            "systolic_bp": self.mostly([120, 90], [89, None], 0.1),
        }
        symptoms = [
            "tos",
            "Tos",
            None,
            "disnea",
            "mareo",
            "dolor_toracico_fuerte",
            "alteracion_conciencia",
        ]
        return {
            "request_id": request_id,
            "received_at": self.choice(TIMESTAMPS),
            "name": self.mostly(
                NAMES[:2], [None, "", "\t\n", "\u00a0\u3000", "\u200b"], 0.05
            ),
            "gender": self.mostly(["M", "F", "Other"], [None, "f"], 0.04),
            "birth_date": self.mostly(
                [None, *BIRTH_DATES[:4]], [*EDGE_CASE_DATES, "2026-02-28"]
            ),
            "age": self.mostly([None, None, 0, 69, 70, 130], [-1, 131], 0.04),
            "blood_type": self.choice([None, "?"]),
            "vital_signs": self.mostly([vitals], [None, {}], 0.04),
            "symptoms": self.mostly(
                [self.choices(symptoms, k=self.choice([0, 0, 1, 3]))], [None]
            ),
            "risk_factors": self.choice([None, ["epoc"]]),
        }

    def error(self) -> str | None:
        return self.choice([None, "", "  ", "MadeUpError: first line\nsecond line"])

    def run(self, run_id: str) -> dict:
        return {
            "run_id": run_id,
            "trigger_type": self.choice(["manual", "watcher", "e2e-test", "E2E-TEST"]),
            "started_at": self.mostly(
                TIMESTAMPS, [datetime(2024, 6, day) for day in range(1, 9)]
            ),
            "finished_at": self.choice([None, *TIMESTAMPS]),
            "status": self.choice(
                ["success", "failed", "failed", "running", "", "FAILED"]
            ),
            "records_processed": self.randrange(100),
            "records_rejected": self.randrange(9),
            "images_processed": 1,
            "error_message": self.error(),
        }

    def finish(self, call_id: int) -> dict:
        metric_columns = ("records_processed", "records_rejected", "images_processed")
        return {
            "call_id": call_id,
            "run_id": self.choice(RUN_IDS[30:]),
            "finished_at": self.choice(TIMESTAMPS[:3]),
            "status": self.choice(["success", "failed"]),
            **{name: self.choice([None, 0, call_id]) for name in metric_columns},
            "error_message": self.error(),
        }

    def snapshot(self, snapshot_id: int) -> dict:
        return {
            "snapshot_id": snapshot_id,
            "run_id": self.choice(RUN_IDS),
            "dimension": self.choice(
                ["patients", "patients", "admissions", "admissions", "Patients"]
            ),
            "total": self.choice([0, 100, 101, 5000]),
            "valid": self.randrange(100),
            "rejected": self.randrange(6),
            "rejection_rate": self.choice([0.0, 0.1, 0.1000001, 0.3125, 1.0, math.nan]),
            "recorded_at": self.mostly(
                TIMESTAMPS, [datetime(2024, 7, day) for day in range(1, 9)], 0.05
            ),
        }

    def reject(self) -> dict:
        row = self.admission()
        payload = json.dumps(row)
        malformed = [
            payload[:-1],
            payload[:120],
            payload + " x",
            payload + payload,
            f"[{payload}]",
            "",
            "null",
        ]
        type_mismatches = [
            json.dumps({**row, "department": value})
            for value in (7, True, ["Emergency"], {"a": "b"})
        ]
        return {
            "run_id": self.choice(RUN_IDS),
            "source_file": self.mostly(
                ["patients.csv", "admissions.csv"], ["patients", "a.csv.csv"]
            ),
            "rejection_reason": self.mostly(
                ["orphan patient_external_id"], ["missing name"], 0.3
            ),
            "raw_data": self.mostly(
                [payload, f" {payload}\n"], malformed + type_mismatches, 0.3
            ),
            "created_at": self.choice(TIMESTAMPS),
        }

    def score(self, score_id: int) -> dict:
        label_index = self.randrange(3)
        split = self.choice(["val", "val", "test", "test", None, "train"])
        rare_version = {"val": "only validated", "test": "../only tested *"}.get(
            split, "a"
        )
        return {
            "score_id": score_id,
            "object_key": (
                f"held-out/{self.randrange(150)}" if split else self.object_key()
            ),
            "model_version": self.mostly(["a", "b", "c"], [rare_version], 0.01),
            "predicted_at": TIMESTAMPS[0] + timedelta(days=self.randrange(2)),
            **self.probabilities(label_index),
            "split": split,
            "true_class": self.mostly([CLASSES[label_index]], [None, "Lung_Opacity"]),
        }
