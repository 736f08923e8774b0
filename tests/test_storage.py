"""Test that output writes are atomic and intermediate results are staged in the shared folder."""

import itertools
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from claimrisk.functions.sql import create_small_dataframe
from claimrisk.operators import merges
from claimrisk.plans.preparation import export_claims_csv
from claimrisk.schemas import OUTPATIENT_SCHEMA
from claimrisk.session import temporary_defaults
from claimrisk.sources import filesystem, workspace
from claimrisk.sources.outputs import write_parquet
from claimrisk.sources.tables import read_table
from claimrisk.sources.versions import StoredTable
from tests.helpers import assert_matches_reference_sql, collect_sorted_tuples


def create_failing_df(spark):
    return spark.range(10).selectExpr("if(id = 7, raise_error('stopped'), id) AS id")


def test_failed_write_preserves_previous_output(spark, tmp_path):
    write_parquet(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_parquet(create_failing_df(spark), str(tmp_path))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path), {})) == [(0,), (1,)]


@pytest.mark.parametrize("next_step", ["read", "write"])
@pytest.mark.parametrize(
    ("move_no", "files_copied"), [(0, 0), (0, 3), (1, 0), (1, 3), (1, 99)]
)
def test_next_job_completes_interrupted_swap(
    spark, tmp_path, move_no, files_copied, next_step
):
    write_parquet(spark.range(2), str(tmp_path))
    original_move = filesystem.move
    move_counter = itertools.count()

    def simulate_non_atomic_move(session, source, target):
        if next(move_counter) != move_no:
            return original_move(session, source, target)
        for file in sorted(Path(source).glob("[!.]*"))[:files_copied]:
            original_move(session, str(file), f"{target}/{file.name}")
        raise OSError("stopped")

    with mock.patch.object(filesystem, "move", simulate_non_atomic_move), pytest.raises(
        OSError, match="stopped"
    ):
        write_parquet(spark.range(10, 20, numPartitions=5), str(tmp_path))
    expected = range(10, 20) if next_step == "read" else range(30, 33)
    if next_step == "write":
        write_parquet(spark.range(30, 33), str(tmp_path))
    assert collect_sorted_tuples(read_table(spark, str(tmp_path), {})) == [
        (row_id,) for row_id in expected
    ]
    assert spark.read.parquet(f"{tmp_path}/data").count() == len(expected)


def test_csv_export_is_idempotent_and_preserves_unrelated_files(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        export_claims_csv(spark, awkward_dir, str(tmp_path))
    rows = assert_matches_reference_sql(
        read_table(spark, str(tmp_path), OUTPATIENT_SCHEMA),
        "export_claims_csv",
        awkward_dir,
    )
    read_csv = partial(
        spark.read.csv,
        header=True,
        escape='"',
        multiLine=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )
    assert (
        read_csv(f"{tmp_path}/data").count()
        == read_csv(str(tmp_path)).count()
        == len(rows)
    )
    assert (tmp_path / "notes.txt").exists()


def test_refuses_to_overwrite_externally_created_data_folder(spark, tmp_path):
    (tmp_path / "data").mkdir()
    with pytest.raises(FileExistsError, match="not written by this library"):
        write_parquet(spark.range(2), str(tmp_path))


def test_loads_are_idempotent_and_atomic(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.apply("first", spark.range(1))
    table.apply("first", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        table.apply("second", create_failing_df(spark))
    assert (table.loads(), collect_sorted_tuples(table.read())) == (["first"], [(0,)])
    table.apply("second", spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(0,), (5,)]


def test_compaction_preserves_rows_for_all_readers(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), merges.MergeRule(merges.latest_row, ["key"]), max_loads=2
    )
    for load in range(5):
        rows = [("shared", load), (f"own {load}", load)]
        table.apply(
            f"load-{load}", create_small_dataframe(spark, rows, "key string, value int")
        )
        assert collect_sorted_tuples(
            read_table(spark, str(tmp_path), {})
        ) == collect_sorted_tuples(table.read())
    assert collect_sorted_tuples(table.read()) == [
        *((f"own {load}", load) for load in range(5)),
        ("shared", 4),
    ]
    assert not any("load-0" in path for path in table.read().inputFiles())
    assert len(table.loads()) == 5


def test_staging_uses_configured_shared_folder(spark, tmp_path):
    session = mock.Mock(wraps=spark)
    session.conf.get.return_value = f"{tmp_path}/"
    assert workspace.get_shared_folder(session) == str(tmp_path)
    assert (
        workspace.get_shared_folder(spark).removeprefix("file:")
        in workspace.stage(spark.range(1)).inputFiles()[0]
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with workspace.temporary_tables(spark) as write_temp_table:
        file_path = write_temp_table(spark.range(1)).inputFiles()[0]
        assert filesystem.exists(spark, file_path)
    assert not filesystem.exists(spark, file_path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(session)


def test_session_config_takes_precedence_over_temporary_defaults(spark, settings):
    configured_key = "spark.sql.files.maxRecordsPerFile"
    unset_key = "spark.sql.pivotMaxValues"
    settings({configured_key: "5"})
    with temporary_defaults(spark, {configured_key: "6", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "5",
        None,
    )
