"""Generate a small test dataset in which nearly every row is an edge case.

All IDs, people and corrupted values are synthetic.
"""

import csv
import datetime as dt
import io
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from claimrisk.functions.values import MISSING_MARKERS
from claimrisk.schemas import BENEFICIARY_SCHEMA, CLAIM_SCHEMAS, FEATURE_NAMES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

# The last two sort differently by code point than by UTF-16 code unit.
_PROVIDERS = [
    *(f"P{index}" for index in range(24)),
    "p1",
    "P1 ",
    " ",
    "na",
    "P,\"'\\",
    "Pé",
    "P\uff5e",
    "P\U0001f600",
]
_PATIENTS = [
    *(f"B{index}" for index in range(30)),
    "b1",
    " B1",
    "Null",
    "B\uff5e",
    "B\U0001f600",
]
_INVALID_DATES = [
    *(
        "2023-02-30",
        "03/15/2023",
        "20230315",
        "2023-03",
        "2023-03-15 08:30:00",
        "9999-12-31",
        "unknown",
        "2023-3-5",
    ),
    *(
        " 2023-03-15",
        "2023-03-15\n",
        "2023-03-1T",
        "2023-03-1 ",
        "1677-12-31",
        "2262-01-01",
        "２０２３-03-15",
    ),
]
_AMOUNTS = [
    0.0,
    -0.0,
    10.0,
    10.0,
    49.5,
    50.0,
    1000.0,
    2500.0,
    -1.0,
    -1050.25,
    123456789012.0,
    2.0**-12,
    None,
    math.nan,
]
_RENAL_CODES = ["Y", "0", "1", "y", "Y ", "007", "999999999", "1" * 10]
_FREE_TEXT = [
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    " padded ",
    '"',
    "ünï",
]


def write_table(path: Path, schema: Schema, rows: list[dict]) -> None:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_tables(folder: Path, seed: int = 15) -> None:
    """Write every supported table to ``folder``. With the default seed, the model flags providers in both years."""
    rng = random.Random(seed)
    labels = ["Yes", "Yes", "No", "No", "No", "yes", "No ", "NA", None]
    providers = [
        {"Provider": name, "PotentialFraud": rng.choice(labels)}
        for name in [*_PROVIDERS, "idle"]
    ]
    write_table(
        folder / "providers.parquet",
        {"Provider": "string", "PotentialFraud": "string"},
        providers,
    )
    write_table(folder / "scoring_providers.parquet", {"Provider": "string"}, providers)
    for prefix in ("", "scoring_"):
        for name, schema in CLAIM_SCHEMAS.items():
            write_table(
                folder / f"{prefix}{name}.parquet",
                schema,
                _with_duplicates(rng, _generate_claims(rng, schema, 400)),
            )
        beneficiaries = _with_duplicates(
            rng, [_generate_beneficiary(rng) for _ in range(45)]
        )
        write_table(
            folder / f"{prefix}beneficiaries.parquet", BENEFICIARY_SCHEMA, beneficiaries
        )
    files_schema = {
        "file_name": "string",
        "claim_type": "string",
        "received_at": "timestamp",
        "csv_text": "string",
    }
    write_table(
        folder / "claim_files.parquet", files_schema, _generate_claim_files(rng)
    )
    _write_model(folder, rng)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 4)


def _maybe_missing(
    rng: random.Random, value: str, missing_rate: float = 0.08
) -> str | None:
    return (
        rng.choice([None, *MISSING_MARKERS]) if rng.random() < missing_rate else value
    )


def _skewed_choice(rng: random.Random, values: list[str]) -> str | None:
    return _maybe_missing(
        rng, values[0] if rng.random() < 1 / 3 else rng.choice(values)
    )


def _format_date_or_missing(rng: random.Random, date: dt.date) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([*_INVALID_DATES, "1678-01-01", "2261-12-31"])
    return _maybe_missing(rng, date.isoformat(), 0.04)


def _generate_claims(rng: random.Random, schema: Schema, num_rows: int) -> list[dict]:
    rows = []
    for _ in range(num_rows):
        start = dt.date(2023, rng.choice([1, 3, 4, 12]), rng.choice([1, 2, 3, 28]))
        row = {
            name: _maybe_missing(
                rng, rng.choice(["0389", "389", "V58", "na", " "]), 0.5
            )
            for name in schema
        }
        row |= {
            name: rng.choice(_AMOUNTS)
            for name, dtype in schema.items()
            if dtype == "double"
        }
        row |= {
            name: _format_date_or_missing(rng, start)
            for name in ("ClaimStartDt", "AdmissionDt")
        }
        row |= {
            name: _format_date_or_missing(rng, start + dt.timedelta(rng.randint(-1, 9)))
            for name in ("ClaimEndDt", "DischargeDt")
        }
        row["Provider"] = _skewed_choice(rng, [*_PROVIDERS, "unlisted"])
        row["BeneID"] = _skewed_choice(rng, [*_PATIENTS, "stranger"])
        row["ClaimID"] = _maybe_missing(rng, f"C{rng.randrange(300)}")
        row["AttendingPhysician"] = _maybe_missing(rng, f"D{rng.randrange(600)}", 0.8)
        row["OtherPhysician"] = _maybe_missing(rng, rng.choice(_FREE_TEXT), 0.5)
        rows.append({name: row[name] for name in schema})
    return rows


def _generate_beneficiary(rng: random.Random) -> dict:
    values_by_type = {
        "int": [1, 1, 2, 2, 0, 9, -1, None],
        "double": _AMOUNTS,
        "string": ["1", "2", "NA", None],
    }
    beneficiary = {
        name: rng.choice(values_by_type[dtype])
        for name, dtype in BENEFICIARY_SCHEMA.items()
    }
    return beneficiary | {
        "BeneID": _skewed_choice(rng, _PATIENTS),
        "DOD": _maybe_missing(
            rng, _format_date_or_missing(rng, dt.date(2023, rng.choice([1, 3]), 2)), 0.5
        ),
        "RenalDiseaseIndicator": _maybe_missing(rng, rng.choice(_RENAL_CODES)),
        "NoOfMonths_PartACov": rng.choice([12, 12, 0, 99, -(2**31), 2**31 - 1, None]),
    }


def _generate_claim_files(rng: random.Random) -> list[dict]:
    files = [
        ("inpatient", text)
        for text in (
            "",
            "\ufeff",
            "\r\n\n",
            "ClaimID,Provider",
            "\nClaimID,Provider\n,\n \n",
        )
    ]
    files.append(("outpatient", "ClaimID,DeductibleAmtPaid\nC0,0\nC0,-0.00\n"))
    for _ in range(30):
        claim_type = rng.choice(list(CLAIM_SCHEMAS))
        files.append((claim_type, _generate_csv_text(rng, CLAIM_SCHEMAS[claim_type])))
    return [
        {
            "file_name": f"{claim_type}_{index}.csv",
            "claim_type": claim_type,
            "received_at": dt.datetime(2025, rng.randint(1, 3), rng.choice([1, 28])),
            "csv_text": text,
        }
        for index, (claim_type, text) in enumerate(files + files[-3:])
    ]


def _generate_csv_text(rng: random.Random, schema: Schema) -> str:
    header = [
        name if rng.random() < 0.95 else name.lower()
        for name in schema
        if rng.random() < 0.95
    ] + ["Note, 1"]
    rng.shuffle(header)
    buffer = io.StringIO(newline="")
    buffer.write(rng.choice(["", "\ufeff"]))
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    )
    writer.writerow(header)
    for row in _generate_claims(rng, schema, rng.randint(1, 14)):
        row["DeductibleAmtPaid"] = rng.choice(
            ["5", "-0.50", "pending", "1,250", "1e3", " 7", "7.", ".5", "+1"]
        )
        writer.writerow(
            [row.get(name, "x") for name in header][: rng.choice([None, None, None, 4])]
        )
        buffer.write(rng.choice(["", "", line_ending]))
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending]))


def _write_model(folder: Path, rng: random.Random) -> None:
    """Write a model with unbalanced trees that split repeatedly on the same feature, plus one single-leaf tree."""

    def build_subtree(nodes: list[dict], depth: int) -> dict:
        node = {"node": len(nodes)}
        nodes.append(node)
        if depth == 0 or (node["node"] and rng.random() < 0.25):
            node |= {
                "leaf_value": rng.randint(-(2**19), 2**19) / 2**20,
                "cover": rng.randint(1, 5000),
            }
            return node
        left = build_subtree(nodes, depth - 1)
        right = build_subtree(nodes, depth - 1)
        node |= {
            "feature": rng.choice(FEATURE_NAMES[::3]),
            "threshold": rng.choice([0.0, 1.0, 5.0, 9.5, 12.0]),
        }
        node |= {
            "left_node": left["node"],
            "right_node": right["node"],
            "cover": left["cover"] + right["cover"],
        }
        return node

    trees = []
    for tree_id, depth in enumerate([0, 1, 3, 5, 5, 5, 5, 5]):
        nodes: list[dict] = []
        build_subtree(nodes, depth)
        trees.append({"tree_id": 10 * tree_id, "nodes": nodes[::-1]})
    id_fields = dict.fromkeys(("node", "left_node", "right_node"), pa.int32())
    value_fields = {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "leaf_value": pa.float64(),
        "cover": pa.int64(),
    }
    schema = pa.schema(
        {"tree_id": pa.int64(), "nodes": pa.list_(pa.struct(id_fields | value_fields))}
    )
    pq.write_table(pa.Table.from_pylist(trees, schema), folder / "model_trees.parquet")
    features = [
        {"feature": name, "feature_pos": position}
        for position, name in enumerate(FEATURE_NAMES, 1)
    ]
    write_table(
        folder / "model_features.parquet",
        {"feature": "string", "feature_pos": "int"},
        features[::-1],
    )
