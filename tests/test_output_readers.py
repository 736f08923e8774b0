"""Test reading an output table while another job is overwriting it."""

import itertools
import uuid

import pytest

from claimrisk.sources import filesystem
from claimrisk.sources.outputs import REPLACED, write_parquet
from claimrisk.sources.tables import read_table
from tests.helpers import collect_sorted_tuples


@pytest.mark.parametrize("step", ["written", "cleared"])
def test_concurrent_read_after_marker_preserves_new_table(
    spark, tmp_path, monkeypatch, step
):
    output_dir = str(tmp_path)
    original_create_marker = filesystem.create_marker
    read_results = []
    write_parquet(spark.range(1), output_dir)

    def create_marker_then_read(session, path):
        original_create_marker(session, path)
        if path.endswith(step):
            read_results.append(
                collect_sorted_tuples(read_table(spark, output_dir, {}))
            )

    monkeypatch.setattr(filesystem, "create_marker", create_marker_then_read)
    path = write_parquet(spark.range(5, 7), output_dir)
    assert (
        read_results
        == [[(5,), (6,)]]
        == [collect_sorted_tuples(spark.read.parquet(path))]
    )
    assert len(filesystem.list_names(spark, f"{output_dir}/{REPLACED}")) == 1


@pytest.mark.parametrize("move_no", [0, 1])
def test_write_succeeds_with_concurrent_read_before_move(
    spark, tmp_path, monkeypatch, move_no
):
    output_dir = str(tmp_path)
    original_move = filesystem.move
    move_counter = itertools.count()
    read_results = []
    write_parquet(spark.range(1), output_dir)

    def read_then_move(session, source, target):
        if next(move_counter) == move_no:
            read_results.append(
                collect_sorted_tuples(read_table(spark, output_dir, {}))
            )
        original_move(session, source, target)

    monkeypatch.setattr(filesystem, "move", read_then_move)
    path = write_parquet(spark.range(5, 7), output_dir)
    assert (
        read_results
        == [[(5,), (6,)]]
        == [collect_sorted_tuples(spark.read.parquet(path))]
    )
    assert len(filesystem.list_names(spark, f"{output_dir}/{REPLACED}")) == 1


def test_interrupted_swap_is_recovered_after_concurrent_write(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    original_create_marker = filesystem.create_marker
    marker_counter = itertools.count()
    id_counter = itertools.count()
    # With increasing UUIDs, the slow writer's entries would sort before the fast writer's for the same sequence number.
    monkeypatch.setattr(uuid, "uuid4", lambda: uuid.UUID(int=next(id_counter) << 96))
    concurrent_writes = []

    def inject_concurrent_write_and_failure(session, path):
        if next(marker_counter) == 0:
            concurrent_writes.append(write_parquet(spark.range(1), output_dir))
        if concurrent_writes and path.endswith("cleared"):
            raise OSError("stopped")
        original_create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_marker", inject_concurrent_write_and_failure)
        write_parquet(spark.range(5, 7), output_dir)
    assert collect_sorted_tuples(read_table(spark, output_dir, {})) == [(5,), (6,)]
