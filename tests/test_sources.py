"""Test that reads are independent of line endings, size and directory layout. All file contents are synthetic."""

import csv
import io
import random
import shutil

import pyarrow.parquet as pq
import pytest

from claimrisk.cli import discover_jobs
from claimrisk.sources.tables import read_table, stream_table
from claimrisk.streaming.sinks import append_to_table
from tests.helpers import assert_matches_reference_sql, collect_sorted_tuples


def generate_mixed_format_csv(rows, rng):
    """Return CSV text with a random line ending and quoting style per record, interspersed with blank lines."""
    buffer = io.StringIO(newline="")
    for row in rows:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(row)
        buffer.write(rng.choice(["", "", "\n", "\r\n"]))
    return buffer.getvalue()


@pytest.fixture
def notes(tmp_path):
    rng = random.Random(1)
    tokens = [*'",\n\r\\ aé', '""', "\r\n", "\n\n"]
    rows = [
        (
            row_id,
            *("".join(rng.choices(tokens, k=rng.randint(0, 4))) or None for _ in "ab"),
        )
        for row_id in range(600)
    ]
    rows[100] = (100, "a line\n" * 400, "ends in a return\r")
    (tmp_path / "notes").mkdir()
    for name, file_rows in (("one", rows[:500]), ("other", rows[500:])):
        (tmp_path / "notes" / f"{name}.csv").write_bytes(
            (
                "\ufeff"
                + generate_mixed_format_csv([("id", "a", "b"), *file_rows], rng)
            ).encode()
        )
    return str(tmp_path / "notes"), rows


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [("128m", "10000"), ("701", "10000"), ("4k", "7")]
)
def test_csv_read_is_independent_of_split_boundaries(
    spark, settings, notes, split_bytes, batch_rows
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
    )
    path, rows = notes
    assert sorted(read_table(spark, path, {"id": "int"}).collect()) == rows


def test_streaming_csv_read_returns_source_rows(spark, notes, tmp_path):
    path, rows = notes
    assert (
        sorted(
            append_to_table(
                stream_table(spark, path, {"id": "int"}), f"{tmp_path}/out"
            ).collect()
        )
        == rows
    )


def test_csv_treats_mid_field_quote_as_literal_and_pads_short_records_with_nulls(
    spark, tmp_path
):
    (tmp_path / "sizes.csv").write_bytes(b'id,size\n1,5" wide\r\n2\r\n3,x')
    df = read_table(spark, f"{tmp_path}/sizes.csv", {})
    assert sorted(df.collect()) == [("1", '5" wide'), ("2", None), ("3", "x")]


def test_rejects_mismatched_headers_and_unsupported_formats(spark, tmp_path):
    for name, text in {
        "a.csv": "x,y\n1,2",
        "b.csv": "y,x\n2,1",
        "c.json": '{"x": 1}',
    }.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match="header .* differs"):
        read_table(spark, f"{tmp_path}/*.csv", {})
    with pytest.raises(ValueError, match="neither Parquet nor CSV"):
        read_table(spark, f"{tmp_path}/c.json", {})


@pytest.fixture(scope="module")
def partitioned_dir(awkward_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("partitioned") / "data"
    shutil.copytree(
        awkward_dir,
        data_dir,
        ignore=shutil.ignore_patterns("outpatient.*", "claim_files.*"),
    )
    for name, partition_cols in {
        "outpatient": ["m"],
        "claim_files": ["claim_type", "m"],
    }.items():
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        pq.write_to_dataset(
            table.append_column("m", [[i % 2 for i in range(len(table))]]),
            data_dir / name,
            partition_cols,
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "outpatient_features",
        "read_claim_files",
        "stream_monthly_billing",
        "stream_claim_ingest",
    ],
)
def test_partitioned_parquet_matches_unpartitioned_results(
    spark, awkward_dir, partitioned_dir, job
):
    assert_matches_reference_sql(
        discover_jobs()[job](spark, partitioned_dir), job, awkward_dir
    )


def test_read_does_not_modify_session_config(spark, small_dir):
    collect_sorted_tuples(read_table(spark, f"{small_dir}/providers.parquet", {}))
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None
