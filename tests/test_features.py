"""Test the feature table against hand-computed values for a small dataset."""

import csv
import re

import pytest

from claimrisk import cli
from claimrisk.operators.features import align_to_features
from claimrisk.plans import feature_tables, preparation
from claimrisk.plans.datasets import training_table
from claimrisk.schemas import CONDITIONS, FEATURE_NAMES, LABEL, SCORING_TABLE_SCHEMA
from claimrisk.sources.tables import read_table
from tests.helpers import collect_sorted_tuples

# Synthetic data with tied modes, a duplicate claim ID and code, an invalid date, a negative duration, missing columns,
# a patient in both claim tables (B1), an unknown patient (B9), an unlisted provider (P9) and one without claims (P3).
_CODE_COLUMNS = "ClmDiagnosisCode_1,ClmDiagnosisCode_2,ClmProcedureCode_1"
_CLAIM_COLUMNS = "ClaimID,BeneID,Provider,ClaimStartDt,ClaimEndDt,InscClaimAmtReimbursed,DeductibleAmtPaid"
_COVERAGE_MONTH_COLUMNS = "NoOfMonths_PartACov,NoOfMonths_PartBCov"
_ANNUAL_AMOUNT_COLUMNS = "IPAnnualReimbursementAmt,IPAnnualDeductibleAmt,OPAnnualReimbursementAmt,OPAnnualDeductibleAmt"
INPUT_CSVS = {
    "providers": "PotentialFraud,Provider\nYes,P1\nNo,P2\nNA,P3\n",
    "inpatient": f"""AdmissionDt,DischargeDt,{_CLAIM_COLUMNS},{_CODE_COLUMNS},Ward
2009-01-01,2009-01-06,C1,B1,P1,2009-01-01,2009-01-06,1000,100,4019,4019,NA,east
2009-02-01,2009-02-03,C2,B2,P1,2009-02-01,2009-02-04,3000,NA,V58,NA,3722,west
junk,2009-02-03,C2,B2,P1,2009-02-01,2009-02-06,2000,200,0389,V58,3722,west
2009-03-01,2009-03-02,C3,B1,P9,2009-03-01,2009-03-02,500,50,NA,NA,NA,east
""",
    "outpatient": f"""{_CLAIM_COLUMNS},{_CODE_COLUMNS}
C4,B1,P1,2009-04-01,2009-04-01,40,0,4019,NA,NA
C5,B3,P1,2009-04-10,2009-04-08,60,10,NA,NA,NA
C6,B9,P2,2009-05-01,2009-05-03,80,NA,V58,0389,NA
""",
    "beneficiaries": f"""BeneID,RenalDiseaseIndicator,{_COVERAGE_MONTH_COLUMNS},{_ANNUAL_AMOUNT_COLUMNS},{",".join(CONDITIONS)}
B1,Y,12,12,3000,300,100,10{",2" * 11}
B2,0,12.0,6,6000,0,200,20{",1" * 11}
B3,0,0,0,0,0,300,NA{",2.0" * 11}
""",
}
EXPECTED_FEATURES = {
    "P1": (
        2,
        2,
        2000,
        150,
        2,
        5,
        2,
        1,
        2,
        2,
        50,
        5,
        -2,
        0,
        0,
        3,
        1,
        *[2] * 11,
        12,
        0,
        3000,
        100,
        200,
        15,
    ),
    "P2": (*[0] * 8, 1, 1, 80, 0, 2, 2, 0, 1, *[0] * 18),
    "P3": (0,) * 34,
}


@pytest.fixture
def csv_dir(tmp_path):
    for name, text in INPUT_CSVS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


def build_expected_rows(*labels):
    return [
        (provider, label, *values)
        for (provider, values), label in zip(EXPECTED_FEATURES.items(), labels)
    ]


def test_training_table_from_csv_files(spark, csv_dir, report):
    output_dir = str(csv_dir / "new" / "folder")
    df = feature_tables.build_training_table(spark, str(csv_dir), output_dir)
    assert df.columns == ["Provider", LABEL, *FEATURE_NAMES]
    assert (
        collect_sorted_tuples(df)
        == collect_sorted_tuples(training_table(spark, str(csv_dir), output_dir))
        == build_expected_rows(1, 0, 0)
    )
    assert "Loaded inpatient: 4 rows" in report.text
    assert "Distinct providers: 3" in report.text
    assert "7 before and 5 after removing repeats" in report.text
    assert "inpatient: 1 unreadable dates in AdmissionDt" in report.text
    assert "lacks expected columns: AttendingPhysician" in report.text


def test_cli_builds_model_input_and_overwrites_existing_output(spark, csv_dir):
    output_dir = str(csv_dir / "out")
    path_args = [f"--{name}={csv_dir}/{name}.csv" for name in INPUT_CSVS]
    command = ["model_input_from_paths", *path_args, f"--output-dir={output_dir}"]

    cli.main([*command, "--row-limit=1"])
    (part_file,) = (csv_dir / "out" / "data").glob("*.csv")
    (row,) = csv.DictReader(part_file.read_text().splitlines())
    assert (
        row["Provider"],
        row["IP_Claim_Count"],
        row["Avg_OP_InscClaimAmtReimbursed"],
    ) == ("P1", "1", "40.0")

    cli.main(command)
    assert collect_sorted_tuples(
        read_table(spark, output_dir, SCORING_TABLE_SCHEMA)
    ) == build_expected_rows("Yes", "No", "0")
    assert collect_sorted_tuples(
        training_table(spark, str(csv_dir), output_dir)
    ) == build_expected_rows(1, 0, 0)


def test_parses_custom_date_format(spark, csv_dir):
    for name in ("inpatient", "outpatient"):
        day_first_csv = re.sub(r"2009-(..)-(..)", r"\2/\1/2009", INPUT_CSVS[name])
        (csv_dir / f"{name}.csv").write_text(day_first_csv.replace("junk", "1/2/9"))
    paths = [f"{csv_dir}/{name}.csv" for name in INPUT_CSVS]
    df = feature_tables.model_input_from_paths(
        spark, *paths, str(csv_dir / "out"), date_formats=["dd/MM/yyyy"]
    )
    assert collect_sorted_tuples(df) == build_expected_rows("Yes", "No", "0")

    cli.main(
        [
            "build_training_table",
            f"--data-dir={csv_dir}",
            f"--output-dir={csv_dir}/out",
            "--date-formats",
            "dd/MM/yyyy",
        ]
    )
    assert collect_sorted_tuples(
        training_table(spark, str(csv_dir), f"{csv_dir}/out")
    ) == build_expected_rows(1, 0, 0)
    outpatient_df = preparation.prepare_outpatient(
        spark, path=paths[2], date_formats=["dd/MM/yyyy"]
    )
    assert collect_sorted_tuples(outpatient_df.select("OP_Claim_Days")) == [
        (-2,),
        (0,),
        (2,),
    ]


def test_mixed_date_formats_yield_same_features_and_report_date_metrics(spark, csv_dir):
    reformatted_dates = {
        "2009-01-06": "01/06/2009",
        "2009-04-08": "08.04.2009",
        "2009-05-01": "20090501",
        "2009-05-03": "2009-05-03 23:59:59",
    }
    for index, text in enumerate(INPUT_CSVS.values()):
        (csv_dir / f"extract {index}.txt").write_text(
            re.sub(
                "|".join(reformatted_dates),
                lambda match: reformatted_dates[match[0]],
                text,
            )
        )
    paths = [f"{csv_dir}/extract {index}.txt" for index in range(4)]
    df = feature_tables.training_table_from_paths(spark, *paths, f"{csv_dir}/out")
    assert collect_sorted_tuples(df) == [
        (*row, *date_metrics)
        for row, date_metrics in zip(
            build_expected_rows(1, 0, 0), [(3, 1), (2, 0), (0, 0)]
        )
    ]
    assert collect_sorted_tuples(
        training_table(spark, "nowhere", f"{csv_dir}/out")
    ) == build_expected_rows(1, 0, 0)


@pytest.mark.parametrize("text", ["", f"{_CLAIM_COLUMNS}\n"])
def test_empty_input_fails_before_writing_output(spark, csv_dir, text):
    (csv_dir / "outpatient.csv").write_text(text)
    with pytest.raises(ValueError, match="outpatient input .* is empty"):
        feature_tables.prepare_model_input(spark, str(csv_dir), str(csv_dir / "out"))
    assert not (csv_dir / "out").exists()


def test_missing_input_fails_before_writing_output(spark, csv_dir):
    with pytest.raises(FileNotFoundError, match="scoring_providers"):
        feature_tables.build_scoring_table(spark, str(csv_dir), str(csv_dir / "out"))
    assert not (csv_dir / "out").exists()


def test_unknown_claim_columns_pass_through(spark, csv_dir):
    prepared_df = preparation.prepare_inpatient(spark, str(csv_dir))
    assert collect_sorted_tuples(prepared_df.filter("IP_ClaimID = 'C1'")) == [
        ("P1", "B1", "C1", 1000, 100, 5, 5, 2, 0, "east")
    ]


def test_unknown_claim_columns_do_not_collide_with_internal_columns(spark, csv_dir):
    columns = [
        "claim_type",
        "claim_days",
        "hospital_days",
        "disease_count",
        "treatment_count",
        "period",
    ]
    (csv_dir / "outpatient.csv").write_text(
        f"Provider,{','.join(columns)}\nP1{',mine' * len(columns)}\n"
    )
    assert preparation.prepare_outpatient(spark, str(csv_dir)).select(
        *columns
    ).first() == ("mine",) * len(columns)
    assert feature_tables.outpatient_features(spark, str(csv_dir)).count() == 1


def test_beneficiary_demographics_and_flags_are_optional(spark, csv_dir):
    (csv_dir / "beneficiaries.csv").write_text("BeneID,ChronicCond_Cancer\nB1,2\n")
    row = preparation.prepare_beneficiaries(spark, str(csv_dir)).first()
    assert (row.BeneID, row.ChronicCond_Cancer, row.ChronicCond_stroke) == (
        "B1",
        1,
        None,
    )


def test_align_matches_exact_names_and_keeps_nulls(spark):
    df = spark.sql(
        "SELECT 5 AS extra, double(NULL) AS b, 'P1' AS Provider, 7D AS a, 9D AS C"
    )
    assert align_to_features(df, ["a", "b", "c"]).first().asDict() == {
        "Provider": "P1",
        "a": 7,
        "b": None,
        "c": 0,
    }
