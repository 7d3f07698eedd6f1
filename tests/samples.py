"""Small test datasets. All contacts, notes and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import CONTACTS_RAW_SCHEMA, FLAG_COLUMNS, TABLE_SCHEMAS

FIRST_DELIVERY = date(2025, 1, 13)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_CONTACT_DEFAULTS = {
    "age": 40,
    "job": "management",
    "marital": "married",
    "education": "secondary",
    "balance": 100,
    "contact": "cellular",
    "contact_day": 5,
    "contact_month": "may",
    "duration": 200,
    "campaign": 1,
    "pdays": -1,
    "previous": 0,
    "poutcome": "unknown",
}
_NOTES = ['a "b", c', "two\r\nlines\\", "x" * 4000]
_EDGE_TEXT = [
    None,
    None,
    "",
    " ",
    "NULL",
    "TÉCNICO",
    "técnico",
    "店員",
    "😀",
    "～",
    *_NOTES,
]
_EDGE_FLAGS = [None, None, None, "", "YES", "No", " yes", "yes ", "y", "1", "yes\t"]
_EDGE_NUMBERS = [None, None, 0, -1, 17, 18, 30, 31, 60, 100, 104]
_TYPICAL_VALUES = {
    "age": [25, 30, 31, 47, 60],
    "job": ["management", "management", "admin.", "retired", "Retired", " retired"],
    "marital": ["married", "single", "divorced"],
    "education": ["primary", "secondary", "tertiary"],
    "contact": ["cellular", "telephone", " Cellular"],
    "contact_day": [1, 29, 30, 31],
    "contact_month": ["feb", "apr", " MAY ", "sept", "05"],
    "duration": [0, 60, 200, 900],
}
_EDGE_BALANCES = [
    None,
    0,
    0,
    0,
    0,
    -1,
    -100,
    -1600,
    -1700,
    100,
    500,
    501,
    900,
    90_000,
    -7000,
]
_PROBABILITIES = [
    None,
    float("nan"),
    -0.1,
    1.5,
    0.0,
    -0.0,
    0.0,
    0.01,
    0.01,
    0.05,
    0.15,
    0.5,
    0.51,
    1.0,
]


def contact(key: int | None, **values) -> dict:
    """Build a cleaned contact row, with ``values`` overriding the defaults."""
    return {"id": key, **_CONTACT_DEFAULTS, **dict.fromkeys(FLAG_COLUMNS, 0), **values}


def raw_contact(key: int | None, **values) -> dict:
    """Build a raw contact row, with ``values`` overriding the defaults."""
    return contact(key, **{**dict.fromkeys(FLAG_COLUMNS, "no"), **values})


def make_message(message_no: int, key: int | None, week: int = 0, **values) -> dict:
    """Build a feed message whose ``changed_at`` defaults to two days before its delivery date."""
    delivered_on = FIRST_DELIVERY + timedelta(weeks=week)
    changed_at = datetime(
        delivered_on.year, delivered_on.month, delivered_on.day
    ) - timedelta(days=2)
    return {
        "message_id": message_no,
        "delivered_on": delivered_on,
        "changed_at": changed_at,
        **raw_contact(key, **values),
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the declared schema of the table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])), path
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write every declared table to ``directory`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def edge_case_rows(seed: int = 1, size: int = 400) -> dict[str, list[dict]]:
    """Generate tables with frequent nulls, blanks, ties, duplicates, hot keys and boundary values."""
    rng = random.Random(seed)

    def generate_raw_values() -> dict:
        values = {}
        for name, default in _CONTACT_DEFAULTS.items():
            edge_values = _EDGE_TEXT if isinstance(default, str) else _EDGE_NUMBERS
            values[name] = rng.choice(
                edge_values
                if rng.random() < 0.25
                else _TYPICAL_VALUES.get(name, [default])
            )
        for flag in FLAG_COLUMNS:
            values[flag] = rng.choice(
                _EDGE_FLAGS if rng.random() < 0.3 else ["yes", "no", "no"]
            )
        for name in ("age", "marital", "education", "housing"):
            values[name] = None if rng.random() < 0.1 else values[name]
        values["balance"] = (
            rng.choice(_EDGE_BALANCES)
            if rng.random() < 0.5
            else rng.randint(-1800, 2500)
        )
        return values

    def encode_flags(values: dict) -> dict:
        return {
            **values,
            **{
                flag: int((values[flag] or "").lower() == "yes")
                for flag in FLAG_COLUMNS
            },
        }

    def sample_profile() -> dict:
        return rng.choice(profiles[:3] if rng.random() < 0.1 else profiles)

    def sample_raw_id() -> int | None:
        return rng.choice(
            [None, 0, rng.choice(ids), rng.randrange(size), rng.randrange(2**40)]
        )

    profiles = [generate_raw_values() for _ in range(size * 2)]
    ids = [-5, 2**63 - 1, *rng.sample(range(2**32, 2**32 + size * 9), size - 2)]
    feed = [
        make_message(message_id, sample_raw_id(), rng.randrange(4), **sample_profile())
        for message_id in range(size)
    ]
    for message in feed:
        message["changed_at"] -= timedelta(
            days=rng.choice([0, 0, 4, 5, 6, 30]), seconds=rng.choice([0, 1])
        )
        message["changed_at"] = None if rng.random() < 0.1 else message["changed_at"]
    lines = [",".join(CONTACTS_RAW_SCHEMA.names), None, ""] + [
        ",".join(
            "" if row[name] is None else str(row[name])
            for name in CONTACTS_RAW_SCHEMA.names
        )
        for row in [
            raw_contact(sample_raw_id(), **sample_profile()) for _ in range(size)
        ]
    ]
    return {
        "contacts": [contact(key, **encode_flags(sample_profile())) for key in ids],
        "contacts_raw": [
            raw_contact(sample_raw_id(), **sample_profile()) for _ in range(size)
        ],
        "contact_feed": feed + rng.choices(feed, k=size // 4),
        "contact_lines": [
            {
                "line_id": line_id,
                "file_name": f"desk_{line_id % 2}.csv",
                "line_no": line_id // 2 + 1,
                "line_text": text,
            }
            for line_id, text in enumerate(lines)
        ],
        "risk_scores": [
            {
                "id": key,
                "balance": sample_profile()["balance"],
                "probability": rng.choice([*_PROBABILITIES, rng.random()]),
            }
            for key in [*ids[: size * 3 // 4], *range(size // 10)]
        ],
        "level_labels": [
            dict(zip(TABLE_SCHEMAS["level_labels"].names, row, strict=True))
            for row in [
                ("job", "retired", "management", 2),
                ("job", "management", "Leads a team", 1),
                ("job", "", "Left blank", 3),
                ("marital", "single", "Not wed", 1),
                ("marital", "divorced", "Not wed", 1),
                ("education", "tertiary", "Stage 3", 3),
                ("education", "primary", "Stage 1", 1),
            ]
        ],
    }


def uniform_rows() -> dict[str, list[dict]]:
    """Generate zero-variance tables: constant contact balance and score, no defaulters and an empty control group."""
    overrides = {"housing": 1, "contact": "telephone"}
    return {
        "contacts": [contact(key, **overrides) for key in range(12)],
        "contacts_raw": [raw_contact(1, age=None, education=None)],
        "contact_feed": [make_message(1, None, changed_at=None, balance=None)],
        "risk_scores": [
            {"id": key, "balance": key * 20, "probability": 0.1} for key in range(23)
        ],
    }


def extreme_rows() -> dict[str, list[dict]]:
    """Generate edge-case tables with some values at the 32-bit integer limits."""
    tables = edge_case_rows(seed=2, size=101)
    for name in ("contacts", "contacts_raw", "risk_scores"):
        for row, limit in zip(
            tables[name], [INT_MIN, INT_MAX, INT_MAX, INT_MIN + 1], strict=False
        ):
            row.update(
                {
                    column: limit
                    for column in ("age", "balance", "duration", "contact_day")
                    if column in row
                }
            )
    return tables
