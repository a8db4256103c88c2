"""Test query plan properties that matter at scale: shuffle counts, scan pruning and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from rationcast import Inputs
from rationcast.operators import panel
from rationcast.operators.features import build_feature_table
from rationcast.operators.joins import join_lookup, join_one_to_many
from rationcast.queries import features, forecasting, history, planning, reports
from tests.builders import (
    cards,
    lines,
    member,
    members,
    registered,
    monthly_lines,
    settings,
)
from tests.compare import assert_same_rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def get_largest_partition_share(df) -> float:
    row_counts = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.fixture
def crowded(spark):
    """Return a skewed DataFrame where two thirds of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 100 > 0, F.col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), F.sha1(F.col("id").cast("string")).alias("payload")
    )


@pytest.mark.parametrize(
    "query",
    [
        features.card_feature_table,
        features.card_monthly_panel,
        planning.shop_demand_baseline,
        planning.baseline_backtest,
        planning.procurement_plan,
        reports.card_type_breakdown,
        reports.top_shops_with_remainder,
        history.card_lifecycle_flows,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, small_data, plan, query
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Python|Cartesian|Broadcast", plan(query(spark, small_data))
        )


@pytest.mark.parametrize(
    "query",
    [features.shop_commodity_feature_table, forecasting.recursive_ridge_forecast],
)
def test_features_require_one_scan_and_two_shuffles(spark, small_data, plan, query):
    physical_plan = plan(query(spark, small_data))
    assert (physical_plan.count("FileScan"), physical_plan.count("Exchange")) == (1, 2)
    assert "SinglePartition" not in physical_plan


def test_scans_prune_unused_columns(spark, small_data, plan):
    physical_plan = plan(features.card_lag_features(spark, small_data))
    assert "struct<card_no:string,allotment_date:date,qty:string>" in physical_plan


@pytest.mark.parametrize(
    "query",
    [
        history.latest_shop,
        planning.shop_demand_baseline,
        planning.shop_commodity_supply_plan,
    ],
)
def test_latest_shop_scans_once_and_aggregates_before_sorting(
    spark, small_data, plan, query
):
    nodes = plan(query(spark, small_data)).splitlines()
    (scan_index,) = [
        index for index, node in enumerate(nodes) if "ration_txns.parquet" in node
    ]
    assert (
        re.findall(r"\w+Aggregate|Sort|Exchange", "\n".join(nodes[:scan_index]))[-1]
        == "HashAggregate"
    )


def test_join_lookup_splits_skewed_partition(spark, crowded, plan):
    lookup_df = crowded.groupBy("key").count()
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined_df = join_lookup(crowded, lookup_df, ["key"])
        assert_same_rows(joined_df, crowded.join(lookup_df, "key", "left"))
        assert "skew=true" in plan(joined_df)


def test_join_one_to_many_distributes_hot_key_across_partitions(spark, crowded):
    left_df = spark.createDataFrame(
        [(key, n) for key in (0, 3, 4, None) for n in (1, 2)], "key long, n int"
    )
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined_df = join_one_to_many(left_df, crowded, "key", hot_key_rows=100)
        assert_same_rows(joined_df, left_df.join(crowded, "key", "left"))
        assert get_largest_partition_share(joined_df) < 0.5


def test_empty_salt_bucket_adds_no_unmatched_row(spark):
    right_df = spark.range(2).select(F.lit(0).alias("key"), "id")
    left_df = spark.range(2).select(F.col("id").cast("int").alias("key"))
    assert_same_rows(
        join_one_to_many(left_df, right_df, "key", hot_key_rows=1),
        [(0, 0), (0, 1), (1, None)],
    )


def test_feature_table_partition_count_scales_with_output_rows(spark, monkeypatch):
    month_expr = "add_months(DATE '2024-01-01', int(id % 20)) AS allotment_yearmonth"
    inputs = Inputs(
        spark.range(400).selectExpr(
            "string(id) AS home_fps", month_expr, "double(id) AS qty"
        )
    )
    baseline_df = build_feature_table(inputs, ["home_fps"])
    monkeypatch.setattr(panel, "PANEL_TASK_ROWS", 500)
    repartitioned_df = build_feature_table(inputs, ["home_fps"])
    assert_same_rows(repartitioned_df, baseline_df)
    assert get_largest_partition_share(repartitioned_df) < 0.12


def test_household_join_does_not_shuffle_wide_card_commodity_rows(
    spark, monkeypatch, plan
):
    card_nos = [f"C{n}" for n in range(10)]
    keys = ["card_no", "commodity_code"]
    txn_rows = [
        row
        for card_no in card_nos
        for code in (41, 43)
        for row in monthly_lines(card_no, range(8), commodity=code)
    ]
    household_dfs = members(
        spark, [member(card_no, 40) for card_no in card_nos]
    ), cards(spark, map(registered, card_nos))
    inputs = Inputs(lines(spark, txn_rows), *household_dfs)
    baseline_df = build_feature_table(inputs, keys)
    monkeypatch.setattr(panel, "PANEL_TASK_ROWS", 10)
    with settings(spark, NO_BROADCAST_CONF):
        repartitioned_df = build_feature_table(inputs, keys)
        assert "Exchange" not in plan(repartitioned_df).partition("Window")[0]
    assert_same_rows(repartitioned_df, baseline_df)
