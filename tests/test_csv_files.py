"""Test that CSV reads never drop rows silently and that row limits avoid a full scan. All file contents are synthetic."""

import csv
import gzip
import random
import re

import pytest

from claimrisk import cli
from claimrisk.plans.preparation import load_providers
from claimrisk.sources.csv_files import LINE_BREAKS_SETTING, read_csv
from claimrisk.sources.tables import read_table, stream_table
from claimrisk.streaming.sinks import append_to_table
from tests.helpers import get_executed_plan, collect_sorted_tuples


def write_csv_text(directory, text, file_name="input.csv"):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(text.encode())
    return str(directory / file_name)


def make_provider_csv_lines(count):
    return ["Provider,PotentialFraud", *(f"P{index:06d},No" for index in range(count))]


@pytest.mark.parametrize("quoted_line_breaks", [None, True, False])
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ('"P1,No', "an unclosed quote"),
        ('P1,"No', "an unclosed quote"),
        ('P1,"N"o', "text after a closing one"),
        ("P1,No,", "too many fields"),
        ('P1,"No",,', "too many fields"),
    ],
)
def test_malformed_record_raises_with_file_name(
    spark, tmp_path, record, fault, quoted_line_breaks
):
    lines = make_provider_csv_lines(1000)
    lines[2] = record
    df = read_csv(
        spark,
        write_csv_text(tmp_path, "\n".join(lines), "list.csv"),
        quoted_line_breaks=quoted_line_breaks,
    )
    with pytest.raises(Exception, match=f"list.csv has .*{fault}"):
        df.filter("Provider = 'P000500'").count()


def test_job_fails_on_unclosed_quote_in_any_part_file_or_header(spark, tmp_path):
    write_csv_text(
        tmp_path / "providers", "\n".join(make_provider_csv_lines(9)), "sound.csv"
    )
    write_csv_text(
        tmp_path / "providers", 'Provider,PotentialFraud\nA,"No\nB,No', "broken.csv"
    )
    with pytest.raises(Exception, match="broken.csv has an unclosed quote"):
        load_providers(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match="input.csv has an unclosed quote in its header"
    ):
        load_providers(
            spark,
            path=write_csv_text(
                tmp_path, 'Provider,"PotentialFraud\n' + "A,No\n" * 50_000
            ),
        )


@pytest.mark.parametrize("split_bytes", ["128m", "997"])
def test_mixed_line_endings_parse_at_any_split_size_without_python_udfs(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(2)
    lines = ["id,note", *(f'{index},"a ""b"", {index}"' for index in range(500))]
    df = read_csv(
        spark,
        write_csv_text(
            tmp_path, "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        ),
    )
    assert collect_sorted_tuples(df) == sorted(
        (str(index), f'a "b", {index}') for index in range(500)
    )
    assert (df.rdd.getNumPartitions() > 5) == (split_bytes == "997")
    plan = get_executed_plan(df.select("id"))
    assert (
        "FileScan csv" in plan
        and "_1:string" not in plan
        and not re.search("Python|Arrow|Exchange", plan)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_preserves_quoted_line_breaks_in_header_and_records(spark, tmp_path, line_end):
    rows = [
        ["id", "long\nname"],
        *(
            [str(n), note]
            for n, note in enumerate(["a\rb", "a\nb", "\r\n", "a\r", '"\r"'])
        ),
    ]
    (tmp_path / "parts").mkdir()
    with gzip.open(tmp_path / "parts" / "one.csv.gz", "wt", newline="") as file:
        file.write(f"﻿{line_end}")
        csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(rows)
    write_csv_text(tmp_path / "parts", "", "empty.csv")
    df = read_csv(spark, str(tmp_path / "parts"))
    assert [df.columns, *map(list, df.collect())] == rows


def test_row_limit_reads_only_first_records(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "256k"})
    path = write_csv_text(
        tmp_path, "\n".join([*make_provider_csv_lines(400_000), '"never closed'])
    )
    storage_stats = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    for quoted_line_breaks in (None, False):
        read_csv(spark, path, row_limit=1, quoted_line_breaks=quoted_line_breaks)
        bytes_before = storage_stats.get("file").getLong("bytesRead")
        df = read_csv(spark, path, row_limit=10, quoted_line_breaks=quoted_line_breaks)
        assert [row.Provider for row in df.collect()] == [
            f"P{index:06d}" for index in range(10)
        ]
        assert (
            0
            < storage_stats.get("file").getLong("bytesRead") - bytes_before
            < 256 * 1024
        )


def test_row_limit_spans_multiple_files_and_validates_headers(spark, tmp_path):
    write_csv_text(tmp_path, "a,b\n1,2\n3,4\n5,6", "larger.csv")
    write_csv_text(tmp_path, "b,a\n8,7", "smaller.csv")
    with pytest.raises(ValueError, match="header .* differs"):
        read_csv(spark, str(tmp_path), row_limit=4)
    write_csv_text(tmp_path, '"a",b\r\n7,8', "smaller.csv")
    assert collect_sorted_tuples(read_csv(spark, str(tmp_path), row_limit=9)) == [
        ("1", "2"),
        ("3", "4"),
        ("5", "6"),
        ("7", "8"),
    ]


def test_multiline_record_raises_when_quoted_line_breaks_disabled(
    spark, settings, tmp_path
):
    path = write_csv_text(tmp_path, 'Provider,PotentialFraud\n"two\nlines",No')
    with pytest.raises(Exception, match="input.csv has an unclosed quote"):
        cli.main(["load_providers", f"--path={path}", "--quoted-line-breaks=false"])
    settings({LINE_BREAKS_SETTING: "true"})
    assert collect_sorted_tuples(read_csv(spark, path)) == [("two\nlines", "No")]


def test_case_insensitive_duplicate_column_names_get_numeric_suffixes(spark, tmp_path):
    path = write_csv_text(tmp_path / "input", "ID,id,id,code,code,code_3\n1,2,3,a,b,c")
    schema = {"id": "int", "code_2": "string"}
    expected = [
        {"ID_3": "1", "id": 2, "id_2": "3", "code": "a", "code_4": "b", "code_3": "c"}
    ]
    streamed_df = append_to_table(
        stream_table(spark, path, schema), str(tmp_path / "output")
    )
    for df in (
        read_table(spark, path, schema),
        read_table(spark, path, schema, row_limit=1),
        streamed_df,
    ):
        assert [row.asDict() for row in df.collect()] == expected
