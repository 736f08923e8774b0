"""Test parsing of delivered CSV files against Python's csv module. All file contents are synthetic."""

import csv
import io
import random

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.operators.claim_files import parse_records
from claimrisk.plans import deliveries
from tests.helpers import collect_sorted_tuples


def create_claim_files_df(spark, csv_texts):
    rows = [
        (f"{file_index:04d}", "outpatient", csv_text)
        for file_index, csv_text in enumerate(csv_texts)
    ]
    return create_small_dataframe(
        spark, rows, "file_name string, claim_type string, csv_text string"
    )


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(3)
    tokens = [*'",\n\r\\ a0é\ufeff\u2028\U0001f600\0', '""', '","', "\r\n"]
    columns = ["ClaimID", "BeneID", "OtherPhysician"]
    csv_texts, expected = [], []
    for file_index in range(400):
        buffer = io.StringIO(newline="")
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.DictWriter(
            buffer, rng.sample(columns, 3), lineterminator=line_end, quoting=quoting
        )
        writer.writeheader()
        for record_no in range(1, rng.randint(1, 5)):
            record = {
                name: "".join(rng.choices(tokens, k=rng.randint(0, 3)))
                for name in columns
            }
            writer.writerow(record)
            expected.append(
                (
                    f"{file_index:04d}",
                    record_no,
                    *(value or None for value in record.values()),
                )
            )
        csv_texts.append(rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue())
    records_df = parse_records(create_claim_files_df(spark, csv_texts)).select(
        "file_name", "record_no", *columns
    )
    assert [
        tuple(row) for row in records_df.orderBy("file_name", "record_no").collect()
    ] == expected


def test_long_field_is_not_truncated(spark):
    value = 'a "quote", a\nbreak. ' * 50_000
    csv_text = 'OtherPhysician,ClaimID\n"' + value.replace('"', '""') + '",C1'
    assert collect_sorted_tuples(
        parse_records(create_claim_files_df(spark, [csv_text])).select(
            "OtherPhysician", "ClaimID"
        )
    ) == [(value, "C1")]


def test_landing_files_are_parsed_independently(spark, tmp_path, report):
    landing_dir = tmp_path / "claim_files"
    landing_dir.mkdir()
    (landing_dir / "hospital 1.csv").write_text(
        "\ufeffClaimID,Provider,AdmissionDt\r\nC1,P1,soon\r\n", encoding="utf-8"
    )
    (landing_dir / "Outpatient_2.csv").write_text("Provider,claimid\nP2,C2")
    (landing_dir / "outpatient_3.csv").write_text("")

    records_df = deliveries.prepare_claim_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        records_df.select("file_name", "claim_type", "ClaimID", "Provider")
    ) == [
        ("hospital 1.csv", "inpatient", "C1", "P1"),
        ("Outpatient_2.csv", "outpatient", None, "P2"),
    ]
    assert "2 delivered files lack the expected column ClaimID" in report.text
    assert "1 unreadable dates in AdmissionDt" in report.text
    assert collect_sorted_tuples(
        deliveries.check_claim_files(spark, str(tmp_path))
    ) == [
        ("Outpatient_2.csv", 2, 1, True),
        ("hospital 1.csv", 3, 1, True),
        ("outpatient_3.csv", 0, 0, False),
    ]
