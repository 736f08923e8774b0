"""Check physical plans for problems that would not cause wrong results or slow runs on small datasets."""

import re

import pytest

from claimrisk.cli import discover_jobs
from claimrisk.operators.joins import lookup_join
from claimrisk.operators.metrics import compare_roc_auc
from claimrisk.operators.ordering import with_leave_one_out_sums
from claimrisk.plans.datasets import scoring_table
from tests.helpers import get_executed_plan


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_feature_build_is_jvm_only_and_distributed(spark, small_dir):
    plan = get_executed_plan(scoring_table(spark, small_dir))
    assert not re.search(
        "Python|Broadcast|Cartesian|SinglePartition|Window|Expand|ObjectHashAggregate|SortAggregate",
        plan,
    )
    assert "Physician" not in plan
    assert "ReusedExchange" in plan


def test_claim_influence_does_not_scan_provider_histograms_per_claim(spark, small_dir):
    plan = get_executed_plan(discover_jobs()["claim_influence"](spark, small_dir))
    assert not re.search(
        "lambdafunction|ObjectHashAggregate|SortAggregate|SinglePartition", plan
    )


def test_leave_one_out_sums_do_not_broadcast_slice_totals(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    sums_df = with_leave_one_out_sums(
        spark.range(10_000).selectExpr("id", "id < 3 AS few"),
        ["few"],
        ["id"],
        others="id",
    )
    assert not re.search(r"BroadcastHashJoin .*_slice#", get_executed_plan(sums_df))
    assert sorted(sums_df.collect()) == [
        (n, n < 3, (3 if n < 3 else 49_994_997) - n) for n in range(10_000)
    ]


def test_lookup_join_broadcasts_only_tables_with_few_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert "Broadcast" not in get_executed_plan(
        lookup_join(spark.range(5), spark.range(300_000), ["id"], "left")
    )
    assert "Broadcast" in get_executed_plan(
        lookup_join(spark.range(5), spark.range(300), ["id"], "left")
    )


def test_auc_comparison_does_not_broadcast_providers_or_placement_values(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    scored_df = spark.range(1000).selectExpr(
        "int(id >= 900) AS label", "double(id % 2) AS blind", "double(id) AS perfect"
    )
    comparison_df = compare_roc_auc(scored_df, "blind", "perfect")
    assert (
        re.findall(r"(\w+Join) .*Inner", get_executed_plan(comparison_df))
        == ["SortMergeJoin"] * 2
    )
    assert comparison_df.collect() == [
        (0.5, 1, pytest.approx(0.25 * (1 / 99 + 1 / 899) ** 0.5))
    ]


def test_score_filter_does_not_evaluate_model_udf_twice(
    spark, sample_dir, scoring_path
):
    plan = get_executed_plan(
        discover_jobs()["top_suspicious_providers"](spark, sample_dir, scoring_path)
    )
    assert plan.count("ArrowEvalPython") == 1 and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job", ["prepare_inpatient", "prepare_outpatient", "prepare_beneficiaries"]
)
def test_preparation_does_not_shuffle(spark, small_dir, job):
    assert not re.search(
        "Exchange|Python", get_executed_plan(discover_jobs()[job](spark, small_dir))
    )


@pytest.mark.parametrize("job", ["features_by_label"])
def test_rankings_avoid_single_partition_shuffle(spark, sample_dir, training_path, job):
    assert "SinglePartition" not in get_executed_plan(
        discover_jobs()[job](spark, sample_dir, training_path)
    )
