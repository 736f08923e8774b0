"""Test strict CSV ingestion against Python's csv module. All file contents are synthetic, many deliberately malformed."""

import csv
import io
import random

import pytest

from claimrisk import cli
from claimrisk.functions.sql import create_small_dataframe
from claimrisk.operators import intake
from claimrisk.plans import deliveries
from claimrisk.plans.datasets import load_delivered_files
from claimrisk.schemas import INPATIENT_SCHEMA
from claimrisk.sources.tables import read_table
from tests.helpers import collect_sorted_tuples

FILES = {
    "returns only.csv": '﻿ClaimID,OtherPhysician\rC1,"two\rlines"\r\rC2\r',
    "long+header.csv": 'ClaimID,"a\r\nb"\r\nC3,x\r\nC3,x',
    "open.csv": 'ClaimID,OtherPhysician\nC4,a\nC5,"b\nC6,c',
    "wide.csv": 'ClaimID\nC7\nC8,\nC9,"',
    "header alone.csv": "ClaimID\n",
    "nothing.csv": "",
}


def reference_intake(text, row_limit=None):
    """(record_no, status, ClaimID, OtherPhysician) of one file. A last line of its own shows whether quotes closed."""
    rows = [
        row
        for row in csv.reader(io.StringIO(text.removeprefix("﻿") + "\nEND", newline=""))
        if row
    ]
    has_unclosed_quote = rows[-1] != ["END"]
    unclosed_record_no = len(rows) - 1 if has_unclosed_quote else None
    rows = (rows if has_unclosed_quote else rows[:-1])[
        : None if row_limit is None else row_limit + 1
    ]
    for record_no, row in enumerate(rows):
        if record_no == unclosed_record_no or len(row) > len(rows[0]):
            return [
                (
                    record_no,
                    (
                        "unclosed_quote"
                        if record_no == unclosed_record_no
                        else "too_many_fields"
                    ),
                    None,
                    None,
                )
            ]
    records = [dict(zip(rows[0], row)) for row in rows[1:]]
    values = [
        [record.get(name) or None for name in ("ClaimID", "OtherPhysician")]
        for record in records
    ]
    return [
        (record_no, "loaded", *fields) for record_no, fields in enumerate(values, 1)
    ] or [(0, "empty", None, None)]


def collect_intake_rows(result_df):
    rows = result_df.select(
        "file_name", "record_no", "status", "ClaimID", "OtherPhysician"
    ).collect()
    return sorted(map(tuple, rows), key=lambda row: row[:2])


def build_expected_intake_rows(files, row_limit=None):
    return [
        (name, *row)
        for name, text in sorted(files.items())
        for row in reference_intake(text, row_limit)
    ]


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "claim_files").mkdir()
    for name, text in FILES.items():
        (tmp_path / "claim_files" / name).write_bytes(text.encode())
    return tmp_path


@pytest.mark.parametrize("row_limit", [None, 2])
def test_ingestion_matches_reference_on_random_text(spark, row_limit):
    rng = random.Random(5)
    headers = [
        "ClaimID,OtherPhysician\n",
        '﻿\r\n"OtherPhysician",ClaimID,"x\ny"\r',
        "ClaimID,",
        "",
    ]
    tokens = [*'",\n\r\\ aé ', '""', '"a"', "\r\n", "\n", "b"]
    files = {
        f"{n:04d}": rng.choice(headers) + "".join(rng.choices(tokens, k=n % 16))
        for n in range(3000)
    }
    files_df = create_small_dataframe(
        spark, list(files.items()), "file_name string, csv_text string"
    )
    actual = collect_intake_rows(
        deliveries.ingest_files(
            files_df
            if row_limit is None
            else intake.truncate_files(files_df, row_limit)
        )
    )
    assert actual == build_expected_intake_rows(files, row_limit)
    assert {row[2] for row in actual} == {
        "loaded",
        "empty",
        "unclosed_quote",
        "too_many_fields",
    }


def test_each_landing_file_is_loaded_or_quarantined(spark, landing, report):
    result_df = deliveries.take_in_claim_files(spark, str(landing), f"{landing}/out")
    assert collect_intake_rows(result_df) == build_expected_intake_rows(FILES)
    claims_df = read_table(spark, f"{landing}/out/claims", {})
    assert set(INPATIENT_SCHEMA) < set(claims_df.columns)
    assert collect_sorted_tuples(claims_df.select("ClaimID")) == [
        ("C1",),
        ("C2",),
        ("C3",),
        ("C3",),
    ]
    quarantine_df = spark.read.parquet(f"{landing}/out/quarantine/data").select(
        "file_name", "csv_text", "status"
    )
    reasons = {
        "header alone": "empty",
        "nothing": "empty",
        "open": "unclosed_quote",
        "wide": "too_many_fields",
    }
    assert collect_sorted_tuples(quarantine_df) == [
        (f"{name}.csv", FILES[f"{name}.csv"], reason)
        for name, reason in reasons.items()
    ]
    assert (
        "1 delivered files are quarantined as unclosed_quote, among them open.csv"
        in report.text
    )


def test_fail_on_malformed_raises_before_writing_output(spark, landing):
    with pytest.raises(
        ValueError,
        match=r"2 delivered files are malformed, among them open.csv \(unclosed_quote",
    ):
        cli.main(
            [
                "take_in_claim_files",
                f"--data-dir={landing}",
                f"--output-dir={landing}/out",
                "--fail-on-malformed",
            ]
        )
    assert not (landing / "out").exists()


def test_row_limit_avoids_reading_entire_files(spark, settings, landing):
    large_csv = "ClaimID,OtherPhysician\r" + 'C,"a\rb"\r' * 100_000 + '"never closed'
    (landing / "claim_files" / "large.csv").write_bytes(large_csv.encode())
    settings({"spark.sql.sources.binaryFile.maxLength": "1000"})
    assert (
        max(
            len(row.csv_text)
            for row in load_delivered_files(
                spark, str(landing), records_needed=2
            ).collect()
        )
        < 50
    )
    actual = collect_intake_rows(
        deliveries.take_in_claim_files(spark, str(landing), row_limit=2)
    )
    assert actual == build_expected_intake_rows(
        FILES | {"large.csv": large_csv[:100]}, row_limit=2
    )
