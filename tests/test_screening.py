"""Test that each CSV record goes to either the valid or the malformed table. All data is synthetic, some corrupted."""

import csv
import io
import random

import pytest

from claimrisk import cli
from claimrisk.plans.preparation import load_providers
from claimrisk.plans.screening import screen_csv_inputs
from claimrisk.sources.csv_files import read_csv_with_quarantine
from claimrisk.sources.tables import read_table
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.test_csv_files import make_provider_csv_lines, write_csv_text


def parse_csv_line_strict(line, n_columns):
    """Parse a line with Python's strict CSV reader and pad it with nulls. Return None if it is malformed."""
    try:
        (fields,) = csv.reader(io.StringIO(line), strict=True)
    except csv.Error:
        return None
    return (
        [field or None for field in fields + [""] * (n_columns - len(fields))]
        if len(fields) <= n_columns
        else None
    )


@pytest.mark.parametrize("split_bytes", ["128m", "4001"])
def test_random_lines_match_strict_parser_at_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    rng = random.Random(4)
    lines = [
        f"{number}," + "".join(rng.choices('aé \\,,""', k=rng.randint(0, 7)))
        for number in range(2000)
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n", "\r"]) for line in ["file,fault,text", *lines]
    )
    valid_df, malformed_df = read_csv_with_quarantine(
        spark, write_csv_text(tmp_path, text), quoted_line_breaks=False
    )

    assert valid_df.columns == ["file", "fault", "text"]
    assert_same_rows(
        valid_df.collect(),
        filter(None, (parse_csv_line_strict(line, 3) for line in lines)),
    )
    assert collect_sorted_tuples(malformed_df.select("text")) == sorted(
        (line,) for line in lines if not parse_csv_line_strict(line, 3)
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_fields_and_quarantines_malformed_records(
    spark, tmp_path, line_end
):
    lines = ["id,note", '1,"two\nlines"', "2,a,b", "3,a,b,c", "4", "5,last", ""]
    valid_df, malformed_df = read_csv_with_quarantine(
        spark, write_csv_text(tmp_path, line_end.join(lines))
    )
    assert_same_rows(
        valid_df.collect(), [("1", "two\nlines"), ("4", None), ("5", "last")]
    )
    assert collect_sorted_tuples(malformed_df.drop("file")) == [
        ("too many fields", "2,a,b"),
        ("too many fields", "3,a,b,c"),
    ]


def test_records_after_unclosed_quote_are_quarantined_and_counted_as_malformed(
    spark, tmp_path
):
    lines = make_provider_csv_lines(5000)
    lines[2000] = 'P1,"No'
    write_csv_text(tmp_path / "raw", "\n".join(lines), "providers.csv")
    with pytest.raises(
        ValueError,
        match="1999 sound records, and 3001 lines .*providers.csv has an unclosed quote",
    ):
        screen_csv_inputs(spark, f"{tmp_path}/raw", f"{tmp_path}/clean")
    assert not (tmp_path / "clean").exists()
    (row,) = screen_csv_inputs(
        spark, f"{tmp_path}/raw", max_malformed_share=1
    ).collect()
    assert (row.table_name, row.text) == ("providers", "\n".join(lines[2000:]))


def test_cli_output_is_readable_as_data_dir(spark, tmp_path):
    write_csv_text(
        tmp_path / "raw",
        "\n".join([*make_provider_csv_lines(300), 'A,"Yes', "B,Yes"]),
        "providers.csv",
    )
    write_csv_text(tmp_path / "raw" / "scoring_providers", "Provider\nS1\n")
    dir_args = [f"--data-dir={tmp_path}/raw", f"--output-dir={tmp_path}/clean"]
    cli.main(["screen_csv_inputs", *dir_args, "--quoted-line-breaks=false"])
    assert collect_sorted_tuples(
        load_providers(spark, f"{tmp_path}/clean").groupBy("label").count()
    ) == [(0, 300), (1, 1)]
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/clean/scoring_providers", {})
    ) == [("S1",)]
    malformed_df = read_table(spark, f"{tmp_path}/clean/malformed", {}).drop("file")
    assert collect_sorted_tuples(malformed_df) == [
        ("providers", "an unclosed quote", 'A,"Yes')
    ]


def test_screening_requires_csv_inputs_and_separate_output_dir(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no input as CSV"):
        screen_csv_inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="folder of their own"):
        screen_csv_inputs(spark, str(tmp_path), f"{tmp_path}/")
