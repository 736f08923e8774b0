"""Test that streaming and merge jobs match a full batch run, regardless of arrival order or interruptions."""

import shutil
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from claimrisk.cli import discover_jobs
from claimrisk.plans import streams, updates
from claimrisk.sources import filesystem
from claimrisk.sources.tables import read_table
from claimrisk.sources.versions import StoredTable
from tests.helpers import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_tuples,
)

NUM_BATCHES = 3
INCREMENTAL_TABLES_BY_JOB = {
    "stream_claim_ingest": ["claim_files"],
    "stream_flagged_claims": ["claim_files"],
    "stream_monthly_billing": ["outpatient"],
    "stream_outpatient_features": ["outpatient"],
    "stream_provider_scores": ["scoring_inpatient", "scoring_outpatient"],
    "upsert_claim_corrections": ["claim_files"],
    "refresh_scoring_table": ["claim_files"],
}


class LandingZone:
    """A copy of a data directory in which selected tables are delivered in batches."""

    def __init__(self, source: str, landing_dir: Path, incremental_tables: list[str]):
        self.source = source
        self.folder = landing_dir
        self.arriving = incremental_tables
        shutil.copytree(
            source,
            landing_dir,
            ignore=shutil.ignore_patterns(
                *(f"{name}.parquet" for name in incremental_tables)
            ),
        )

    def deliver(self, *batch_ids: int) -> None:
        for name in self.arriving:
            table = pq.read_table(f"{self.source}/{name}.parquet")
            (self.folder / f"{name}.parquet").mkdir(exist_ok=True)
            for batch_id in batch_ids:
                batch = table.take(list(range(batch_id, len(table), NUM_BATCHES)))
                pq.write_table(
                    batch, self.folder / f"{name}.parquet" / f"part-{batch_id}.parquet"
                )


@contextmanager
def stopped_before_commit():
    """Simulate a failure after the job writes the files for its next load to ``table`` but before it commits them."""
    create_marker = filesystem.create_marker

    def fail_on_table_commit(spark, path):
        if "/table/" in path:
            raise RuntimeError("stopped")
        create_marker(spark, path)

    with mock.patch.object(
        filesystem, "create_marker", fail_on_table_commit
    ), pytest.raises(Exception, match="stopped"):
        yield


@pytest.mark.parametrize("job", INCREMENTAL_TABLES_BY_JOB)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, tmp_path, job
):
    landing = LandingZone(
        awkward_dir, tmp_path / "data", INCREMENTAL_TABLES_BY_JOB[job]
    )
    output_dir = tmp_path / "out"
    batch_options = {"files_per_batch": 1} if job.startswith("stream") else {}

    def run_job():
        return discover_jobs()[job](
            spark, str(landing.folder), str(output_dir), **batch_options
        )

    landing.deliver(2)
    assert_matches_reference_sql(run_job(), job, str(landing.folder))

    landing.deliver(0, 1)
    if job.startswith("stream"):
        # Simulate a failure after the first micro-batch is written but before it is committed to the checkpoint.
        for name in ("0", ".0.crc"):
            (output_dir / "checkpoint" / "commits" / name).unlink()
    if (output_dir / "table" / "_committed").exists():
        with stopped_before_commit():
            run_job()
    assert_matches_reference_sql(run_job(), job, awkward_dir)

    written_files = sorted(output_dir.rglob("*.parquet"))
    result_df = run_job()
    rows = assert_matches_reference_sql(result_df, job, awkward_dir)
    assert sorted(output_dir.rglob("*.parquet")) == written_files
    assert_same_rows(
        read_table(spark, str(output_dir), {}).select(*result_df.columns).collect(),
        rows,
    )


@pytest.mark.parametrize("job", ["refresh_scoring_table", "stream_provider_scores"])
def test_incremental_run_does_not_reread_claims_or_keep_ids_in_state(
    spark, awkward_dir, tmp_path, job
):
    landing = LandingZone(
        awkward_dir, tmp_path / "data", INCREMENTAL_TABLES_BY_JOB[job]
    )
    output_dir = tmp_path / "out"
    landing.deliver(0, 1)
    discover_jobs()[job](spark, str(landing.folder), str(output_dir))
    # Deliberately corrupt the row data of processed claims, leaving the Parquet footers and their schemas intact.
    for path in landing.folder.rglob("*.parquet"):
        if path.is_file() and "patient" in str(path.relative_to(landing.folder)):
            content = path.read_bytes()
            footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
            path.write_bytes(
                content[:4].ljust(len(content) - len(footer), b"\xff") + footer
            )

    landing.deliver(2)
    assert_matches_reference_sql(
        discover_jobs()[job](spark, str(landing.folder), str(output_dir)),
        job,
        awkward_dir,
    )
    state_files = [
        path for path in output_dir.rglob("*.parquet") if "delivered" not in path.parts
    ]
    assert {"id", "ClaimID", "BeneID"}.isdisjoint(
        name for path in state_files for name in pq.read_schema(path).names
    )


def test_ingest_reports_files_without_records(spark, awkward_dir, report):
    streams.stream_claim_ingest(spark, awkward_dir)
    assert "4 delivered files hold no records" in report.text


def test_ingest_reports_each_empty_landing_file_once(spark, tmp_path, report):
    (tmp_path / "claim_files").mkdir()
    for name, text in {
        "full.csv": "ClaimID\nC1",
        "header.csv": "ClaimID\n",
        "zero.csv": "",
    }.items():
        (tmp_path / "claim_files" / name).write_text(text)
    for _ in range(2):
        assert (
            streams.stream_claim_ingest(
                spark, str(tmp_path), f"{tmp_path}/out", files_per_batch=1
            ).count()
            == 1
        )
    assert (
        report.text.count("among them header.csv")
        == report.text.count("among them zero.csv")
        == 1
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/out/empty_files", {})
    ) == [("header.csv",), ("zero.csv",)]


def test_beneficiary_upsert_is_idempotent_and_quarantines_null_ids(
    spark, awkward_dir, tmp_path
):
    with stopped_before_commit():
        updates.upsert_beneficiaries(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = updates.upsert_beneficiaries(spark, awkward_dir, str(tmp_path))
        assert_matches_reference_sql(merged_df, "upsert_beneficiaries", awkward_dir)
    assert {
        row.BeneID
        for row in StoredTable(spark, f"{tmp_path}/set_aside").read().collect()
    } == {None}


def test_records_without_claim_id_are_quarantined(spark, awkward_dir, tmp_path):
    updates.upsert_claim_corrections(spark, awkward_dir, str(tmp_path))
    expected_count = (
        discover_jobs()["read_claim_files"](spark, awkward_dir)
        .filter("ClaimID IS NULL")
        .count()
    )
    assert (
        StoredTable(spark, f"{tmp_path}/set_aside").read().count() == expected_count > 0
    )
