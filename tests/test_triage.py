"""Tests for triage rules and intake. All forms are synthetic."""

import json
from datetime import datetime

from tests.samples import RECEIVED_AT, make_triage_form
from tests.support import collect_by_key
from wardflow.plans.triage.assessment import assess_requests
from wardflow.plans.triage.intake import register_walk_ins
from wardflow.schemas import PATIENT_DOCUMENT, TRIAGE_REQUEST


def assess_forms(frame, form_overrides, *columns):
    forms_df = frame(
        [
            make_triage_form(i, **overrides)
            for i, overrides in enumerate(form_overrides)
        ],
        TRIAGE_REQUEST,
    )
    return assess_requests(forms_df).orderBy("request_id").select(*columns).collect()


def test_triage_rules_at_boundary_values(frame):
    cases = [
        ({}, "leve", []),
        ({"oxygen_saturation": 91}, "grave", ["spo2_lt_92"]),
        ({"oxygen_saturation": 92}, "medio", ["spo2_92_94"]),
        ({"oxygen_saturation": 94}, "medio", ["spo2_92_94"]),
        ({"oxygen_saturation": 95}, "leve", []),
        ({"systolic_bp": 89}, "grave", ["sbp_lt_90"]),
        ({"systolic_bp": 90}, "leve", []),
        ({"respiratory_rate": 30}, "medio", ["fr_22_30"]),
        ({"respiratory_rate": 31}, "grave", ["fr_gt_30"]),
        ({"heart_rate": 130}, "medio", ["fc_110_130"]),
        ({"heart_rate": 131, "temperature_celsius": 40.0}, "grave", ["fc_gt_130"]),
        ({"temperature_celsius": 38.9}, "leve", []),
        (
            {"temperature_celsius": 39.0, "age": 70},
            "medio",
            ["temp_ge_39", "anciano_riesgo_respiratorio"],
        ),
        ({"age": 69, "symptoms": ["tos"]}, "leve", []),
        (
            {"age": 70, "symptoms": [None, "disnea"]},
            "medio",
            ["anciano_riesgo_respiratorio"],
        ),
        ({"age": 70, "symptoms": [None, "Tos"]}, "leve", []),
        (
            {
                "symptoms": [
                    "dolor_toracico_fuerte",
                    "alteracion_conciencia",
                    "alteracion_conciencia",
                ]
            },
            "grave",
            ["alteracion_conciencia", "dolor_toracico_fuerte"],
        ),
    ]
    assessments = assess_forms(
        frame, [overrides for overrides, _, _ in cases], "level", "reasons", "score"
    )
    assert assessments == [
        (level, reasons, len(reasons)) for _, level, reasons in cases
    ]


def test_validation_reports_all_invalid_fields(frame):
    cases = [
        (
            {"name": "\u00a0\t", "gender": "f", "heart_rate": 301},
            ["name", "gender", "heart_rate"],
        ),
        ({"birth_date": "2025-03-01", "age": 131}, ["birth_date", "age"]),
        ({"birth_date": "2025-02-28", "age": None}, []),
        (
            {"temperature_celsius": float("nan"), "systolic_bp": None},
            ["temperature_celsius", "systolic_bp"],
        ),
        ({"vital_signs": None, "age": None}, ["vital_signs"]),
        ({"age": None}, ["birth_date_or_age"]),
    ]
    assert assess_forms(
        frame, [overrides for overrides, _ in cases], "failed_fields"
    ) == [(fields,) for _, fields in cases]


def test_explicit_age_takes_precedence_and_leap_birthday_rolls_to_march_first(frame):
    leap_birthday = {"birth_date": "2004-02-29", "age": None}
    overrides = [
        leap_birthday,
        {**leap_birthday, "received_at": datetime(2025, 3, 1)},
        {**leap_birthday, "age": 0},
    ]
    assert assess_forms(frame, overrides, "age") == [(20,), (21,), (0,)]


def test_intake_continues_sequence_from_max_stored_id_until_daily_limit(
    warehouse, frame
):
    existing = [
        {"external_id": f"TRIAGE-20250228-{suffix}", "created_at": RECEIVED_AT}
        for suffix in ("0002", "9997", "99999")
    ]
    warehouse.patients.upsert(frame(existing, PATIENT_DOCUMENT))
    before = collect_by_key(warehouse.patients.read(), "external_id")
    early_form = make_triage_form(
        4,
        received_at=RECEIVED_AT.replace(hour=9),
        name=" Ben Test\t",
        heart_rate=140,
        risk_factors=["epoc"],
    )
    forms = [
        make_triage_form(1, gender=None),
        make_triage_form(2),
        make_triage_form(2),
        make_triage_form(3),
        early_form,
        make_triage_form(5, received_at=datetime(2025, 3, 1)),
    ]

    outcomes_df = register_walk_ins(warehouse, frame(forms, TRIAGE_REQUEST)).orderBy(
        "request_id"
    )

    assert outcomes_df.select("outcome", "external_id", "level").collect() == [
        ("invalid", None, None),
        ("created", "TRIAGE-20250228-9999", "leve"),
        ("day full", None, "leve"),
        ("created", "TRIAGE-20250228-9998", "grave"),
        ("created", "TRIAGE-20250301-0001", "leve"),
    ]
    after = collect_by_key(warehouse.patients.read(), "external_id")
    assert len(after) == 6 and all(
        after[key] == document for key, document in before.items()
    )
    ben = after["TRIAGE-20250228-9998"]
    assert (ben["name"], ben["admissions"], ben["radiographies"]) == (
        "Ben Test",
        [],
        [],
    )
    assert ben["triage"] == {
        "level": "grave",
        "score": 1,
        "reasons": ["fc_gt_130"],
        "vital_signs": early_form["vital_signs"],
        "symptoms": [],
        "risk_factors": ["epoc"],
        "triaged_at": early_form["received_at"],
        "source": "manual_triage",
        "rules_version": "1.0",
        "request_id": 4,
    }
    rejects = warehouse.rejects.read().collect()
    rejection_reasons = {
        json.loads(row.raw_data)["request_id"]: row.rejection_reason for row in rejects
    }
    assert rejection_reasons == {1: "invalid gender", 3: "day full"}


def test_redelivered_request_keeps_its_external_id(warehouse, frame):
    register_walk_ins(warehouse, frame([make_triage_form(2)], TRIAGE_REQUEST))
    outcomes_df = register_walk_ins(
        warehouse, frame([make_triage_form(1), make_triage_form(2)], TRIAGE_REQUEST)
    )
    ids = dict(outcomes_df.select("request_id", "external_id").collect())
    assert ids == {2: "TRIAGE-20250228-0001", 1: "TRIAGE-20250228-0002"}
    assert warehouse.patients.read().count() == 2


def test_forms_without_id_or_timestamp_get_defaults_and_are_not_dropped(
    warehouse, frame
):
    forms = [make_triage_form(None, received_at=None, systolic_bp=70)] * 3 + [
        make_triage_form(None, received_at=None, gender=None)
    ] * 2
    outcomes = register_walk_ins(warehouse, frame(forms, TRIAGE_REQUEST)).collect()

    assert sorted(row.outcome for row in outcomes) == ["created"] * 3 + ["invalid"] * 2
    assert sorted(
        warehouse.patients.read()
        .select("external_id", "triage.level", "triage.triaged_at")
        .collect()
    ) == [
        (f"TRIAGE-20260421-000{number}", "grave", warehouse.clock())
        for number in (1, 2, 3)
    ]
    assert [row.rejection_reason for row in warehouse.rejects.read().collect()] == [
        "invalid gender"
    ] * 2
