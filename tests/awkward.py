"""Edge cases to add to the sample tables. All rows and texts are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from scorewarden.features import FEATURES

TRAIN_ONLY, VALIDATION_ONLY, CONSTANT, INVERTED, ONE_CLASS, DRIFTED = range(1, 7)

_DEFAULT_FEATURES = dict(zip(FEATURES, (0.5, 40, 0, 0.3, 5000.0, 5, 0, 1, 0, 1)))
_MICROSECOND = timedelta(microseconds=1)
_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)

_VALID_FEATURE_FIELDS = "0.5,40,0,0.3,5000,5,0,1,0,1"
CSV_LINE_CASES = {
    f"1,0,{_VALID_FEATURE_FIELDS}": True,
    f' "1" , " 1 " ,{_VALID_FEATURE_FIELDS} \r': True,
    '999999999999999999,1,+1,.5,3.,2E-3,NA,"NA","", ,-0,1e-999': True,
    f"1000000000000000000,1,{_VALID_FEATURE_FIELDS}": False,
    f"-1,1,{_VALID_FEATURE_FIELDS}": False,
    f"1,1.0,{_VALID_FEATURE_FIELDS}": False,
    f"1,NA,{_VALID_FEATURE_FIELDS}": False,
    f"1,0,{_VALID_FEATURE_FIELDS},": False,
    f"1,0,{_VALID_FEATURE_FIELDS}\r\r": False,
    f"1,0,{_VALID_FEATURE_FIELDS}\n": False,
    f"1,0,{_VALID_FEATURE_FIELDS}e999": False,
    f"1,0,{_VALID_FEATURE_FIELDS}d": False,
    f'1,0,{_VALID_FEATURE_FIELDS}"': False,
    f"1,0,{_VALID_FEATURE_FIELDS} 2": False,
    f"1,0,\t{_VALID_FEATURE_FIELDS}": False,
    '1,0,"0,5",0,0.3,5000,5,0,1,0,1': False,
    "1,0,NaN,40,0,0.3,5000,5,0,1,0,1": False,
    "1,0,na,40,0,0.3,5000,5,0,1,0,1": False,
    "1,0,.,٤٠,0,0.3,5000,5,0,1,0,1": False,
    "," * 30_000: False,
    "": False,
}

EDGE_CASE_NOTES = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        '"',
        '""',
        '","',
        "\\",
        '\\"',
        "a\\",
        "#1",
        "\t",
        "\x00",
    ),
    *("\r", "\n", "\r\n", "a\rb", "a\r", "\na", " a ", "﻿a", "é é 📞", "x" * 70_000),
]


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables with the edge cases added and the rows shuffled."""
    borrowers = pq.read_table(source / "borrowers.parquet").to_pylist()
    centre = pq.read_table(source / "segment_centres.parquet").to_pylist()[0]
    edge_cases = {
        "borrowers": _make_borrowers(),
        "borrower_files": _make_borrower_files(),
        "backtest_scores": _make_backtest_scores(borrowers),
        "applications": _make_applications(),
        "score_log": _make_score_log(),
        "outcome_reports": _make_outcome_reports(),
        "credit_decisions": _make_credit_decisions(),
        "model_inventory": _make_model_inventory(),
        "model_reviews": _make_model_reviews(),
        "feature_specs": [],
        "segment_centres": [{**centre, "segment_id": 99}],
        "boosted_trees": [
            {"tree_id": 999, "nodes": [{"leaf_value": 0.01, "cover": 10}]}
        ],
    }
    for name, rows in edge_cases.items():
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist() + rows
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _make_borrowers() -> list[dict]:
    overrides = [
        {"portfolio": "solo", "income": nan, "dependents": None},
        {"portfolio": "Card_Classic ", "income": -50.0, "age": 29, "defaulted": 1},
        {"portfolio": "Card_Classic ", "income": 3e9, "age": 30, "utilization": -0.0},
        {"portfolio": "no_applicants", "age": 60, "late_90": 98, "branch_id": 1},
    ]
    return [
        {"borrower_id": i, "defaulted": 0, **_DEFAULT_FEATURES, **override}
        for i, override in enumerate(overrides)
    ]


def _make_borrower_files() -> list[dict]:
    lines = [
        {"file_name": name, "labelled": labelled, "line_no": line_no, "raw_line": line}
        for name, labelled in (("odd.csv", True), ("ODD.csv", False))
        for line_no, line in enumerate(CSV_LINE_CASES, start=2)
    ]
    lines.append({**lines[0], "file_name": "header_only.csv", "line_no": 1})
    return [{"line_id": -i, **line} for i, line in enumerate(lines, start=1)]


def _make_backtest_scores(borrowers: list[dict]) -> list[dict]:
    rows = []
    for i, borrower in enumerate(borrowers):
        alternating_split = ("train", "validation")[i % 2]
        scores = {
            TRAIN_ONLY: ("train", 0.2),
            VALIDATION_ONLY: ("validation", i % 11 / 10),
            CONSTANT: (alternating_split, 0.5),
            INVERTED: (
                alternating_split,
                0.9 - 0.5 * borrower["defaulted"] - i % 3 / 100,
            ),
            ONE_CLASS: (alternating_split, nan if borrower["defaulted"] else 1e-9 * i),
            DRIFTED: ("train" if borrower["age"] < 45 else "validation", 1 - i / 1e12),
        }
        rows += [
            {
                "borrower_id": borrower["borrower_id"],
                "model_id": model_id,
                "split": split,
                "score": score,
            }
            for model_id, (split, score) in scores.items()
        ]
    return rows + [rows[1]] * 2000


def _make_applications() -> list[dict]:
    overrides = [
        {"applied_at": _CUTOFF - _MICROSECOND},
        {"applied_at": _CUTOFF},
        {
            "applied_at": datetime(1969, 12, 31, 23, tzinfo=UTC),
            **dict.fromkeys(FEATURES),
        },
        {
            "applied_at": datetime(2022, 5, 1, tzinfo=UTC),
            "income": 1e12,
            "dependents": 40,
        },
        {"applied_at": _CUTOFF, "portfolio": "solo", "utilization": nan},
        {"applied_at": _CUTOFF, "portfolio": "Card_Classic ", "age": 70},
    ]
    rows = [
        {"application_id": i, "portfolio": "new", **_DEFAULT_FEATURES, **override}
        for i, override in enumerate(overrides)
    ]
    for i, row in enumerate(rows):
        row["received_at"] = (
            row["applied_at"] + timedelta(hours=24) + i % 2 * _MICROSECOND
        )
    return rows + [rows[0]] * 500


def _make_score_log() -> list[dict]:
    rows = [
        {
            "application_id": application_id,
            "model_id": model_id,
            "scored_at": scored_at,
            "received_at": scored_at
            + timedelta(hours=24)
            + application_id * _MICROSECOND,
            "score": score,
        }
        for application_id, scored_at in enumerate(
            [_CUTOFF - _MICROSECOND, _CUTOFF, _CUTOFF - timedelta(200)]
        )
        for model_id, score in (
            (CONSTANT, 0.5),
            (VALIDATION_ONLY, 0.0),
            (INVERTED, 1.0),
            (DRIFTED, nan),
        )
    ]
    return rows + [rows[0]] * 1500


def _make_outcome_reports() -> list[dict]:
    reports = [(0, 5, 0), (0, 5, 1), (0, 4, 0), (1, 5, 1), (2, 5, 1), (2, 6, None)]
    return [
        {
            "report_id": i,
            "application_id": application_id,
            "reported_at": _CUTOFF + timedelta(days),
            "received_at": _CUTOFF + timedelta(7 + 100 * i),
            "defaulted": label,
        }
        for i, (application_id, days, label) in enumerate(reports)
    ]


def _make_credit_decisions() -> list[dict]:
    final_decisions = ["approve", " DECLINE ", "\tapprove", "approved", None]
    return [
        {
            "decision_id": i,
            "application_id": 0,
            "model_id": CONSTANT,
            "decided_at": _CUTOFF - i % 2 * _MICROSECOND + timedelta(70 * (i % 3)),
            "model_decision": "Approve",
            "final_decision": final_decisions[i % len(final_decisions)],
            "note": note,
        }
        for i, note in enumerate(EDGE_CASE_NOTES)
    ]


def _make_model_inventory() -> list[dict]:
    model_triples = [
        (DRIFTED, CONSTANT, INVERTED),
        (TRAIN_ONLY, ONE_CLASS, 404),
        (CONSTANT, 404, CONSTANT),
    ]
    return [
        {
            "model_id": model_id,
            "model_name": "odd",
            "model_role": "champion",
            "baseline_id": baseline_id,
            "blind_id": blind_id,
        }
        for model_id, baseline_id, blind_id in model_triples
    ]


def _make_model_reviews() -> list[dict]:
    findings = [
        None,
        {"severity": " hIGH "},
        {"category": "Data", "severity": "\tLow"},
        {},
    ]
    risk_points = {
        "materiality": 30,
        "regulatory": 30,
        "operational": 10,
        "complexity": 10,
    }
    review = {"model_id": DRIFTED, "reviewed_at": _CUTOFF, **risk_points}
    return [
        {**review, "review_id": -3, "complexity": 9},
        {**review, "review_id": -2},
        {**review, "review_id": -1, "operational": 11, "findings": findings},
    ]
