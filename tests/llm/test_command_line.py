"""Test the command-line interface for the text jobs."""

import pytest

from claimrisk.llm.__main__ import main
from tests.llm.texts import create_documents_df, collect_sorted_rows, generate_text


def test_job_writes_output_to_result_dir(spark, tmp_path):
    create_documents_df(spark, [generate_text(1, 60), None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "judge_documents",
            "--data-dir",
            str(tmp_path),
            "--result-dir",
            f"{tmp_path}/out",
        ]
    )
    assert [
        row.kept
        for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/data"))
    ] == [True, False]


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "find_near_duplicates" in help_text and "load_tokenizer" not in help_text
