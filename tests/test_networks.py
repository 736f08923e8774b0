"""Test graph operators against brute-force results on worst-case graph topologies."""

import itertools
import random

from claimrisk.functions.sql import aggregate, create_small_dataframe
from claimrisk.operators import joins, networks
from claimrisk.operators.components import connected_components
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_tuples


def test_long_chain_forms_single_network(spark):
    provider_ids = [f"P{number:04d}" for number in range(1500)]
    random.Random(2).shuffle(provider_ids)
    chain_edges = [
        (provider, f"D{index + offset}")
        for index, provider in enumerate(provider_ids)
        for offset in (0, 1)
    ]
    # Unlisted providers and null physicians must not connect separate networks.
    extra_edges = [
        ("alone", None),
        (provider_ids[0], None),
        ("unlisted", "D1"),
        ("unlisted", "E"),
        ("x", "E"),
        ("y", "E"),
    ]
    claims_df = create_small_dataframe(
        spark, chain_edges + extra_edges, "Provider string, AttendingPhysician string"
    )
    labels = [
        (provider, int(provider in ("P0007", "y")))
        for provider in [*provider_ids, "alone", "x", "y"]
    ]
    networks_df = networks.find_physician_networks(
        create_small_dataframe(spark, labels, "Provider string, label int"), claims_df
    )
    assert collect_sorted_tuples(networks_df) == [
        *((provider, "P0000", 1500, 1) for provider in sorted(provider_ids)),
        ("alone", "alone", 1, 0),
        ("x", "x", 2, 1),
        ("y", "x", 2, 1),
    ]


def test_contraction_finds_connected_components_of_long_chains(spark):
    edges_df = (
        spark.range(300)
        .filter("id != 99")
        .selectExpr("id AS node", "id + 1 AS neighbour")
    )
    components_df = connected_components(edges_df)
    summary_df = aggregate(
        components_df,
        ["component"],
        first="min(node)",
        last="max(node)",
        size="count(*)",
    )
    assert collect_sorted_tuples(summary_df.drop("component")) == [
        (0, 99, 100),
        (100, 300, 201),
    ]


def test_providers_without_shared_physicians_form_singleton_networks(spark):
    claims_df = create_small_dataframe(
        spark, [("a", "D1"), ("b", "D2")], "Provider string, AttendingPhysician string"
    )
    labels_df = create_small_dataframe(
        spark, [("a", 1), ("b", 0)], "Provider string, label int"
    )
    assert collect_sorted_tuples(
        networks.find_physician_networks(labels_df, claims_df)
    ) == [("a", "a", 1, 1), ("b", "b", 1, 0)]


def test_shared_patient_pairs_match_brute_force_with_hub_patients(spark):
    rng = random.Random(4)
    hubs = {"hub 1", "hub 2", "hub 3"}
    patients = {
        f"P{number}": {f"B{rng.randrange(150)}" for _ in range(number % 14)} | hubs
        for number in range(600)
    }
    patients["giant"] = {f"B{number}" for number in range(150)}
    expected = [
        (
            a,
            b,
            len(patients[a] & patients[b]),
            len(patients[a] & patients[b]) / len(patients[a] | patients[b]),
        )
        for a, b in itertools.combinations(sorted(patients), 2)
        if len(patients[a] & patients[b]) >= 5
    ]
    edges = [
        (provider, patient)
        for provider, patient_ids in patients.items()
        for patient in patient_ids
    ]
    claims_df = create_small_dataframe(
        spark,
        edges * 2 + [("P1", None), (None, "B1")],
        "Provider string, BeneID string",
    )
    assert_same_rows(networks.shared_patient_pairs(claims_df, 5).collect(), expected)


def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(3000).selectExpr("if(id % 3 = 0, id, 0) AS key", "id AS a")
    right_df = spark.range(40).selectExpr("id % 4 AS key", "id AS b")
    joined_df = joins.salted_join(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert (
        joined_df.filter("key = 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )


def test_skew_join_lets_aqe_split_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    skewed_df = spark.range(30_000).selectExpr("if(id % 50 = 0, id, 0) AS key", "id")
    joined_df = joins.skew_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in get_executed_plan(joined_df)
