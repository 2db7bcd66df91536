"""Tests for query plan properties that determine whether jobs scale to large and skewed data."""

import re
from types import SimpleNamespace

import pytest

from streetflux.jobs import JOBS
from streetflux.operators.frames import (
    aggregate,
    deduplicate_by_max,
    lookup_join,
    with_running_total,
    top_per_group,
)
from streetflux.session import shared_folder
from tests.support import assert_rows, get_executed_plan, setting

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize(
    "job",
    [
        "way_radius_join",
        "incident_affected_roads",
        "congestion_by_weather",
        "prune_empty_columns",
        "csv_schema_profile",
        "segment_id_collisions",
        "most_congested_segments",
        "dataset_preview",
    ],
)
def test_traffic_plans_avoid_python_udfs_broadcasts_and_single_partitions(
    spark, tiny_data, job
):
    with setting(spark, NO_BROADCAST):
        plan = get_executed_plan(JOBS[job](spark, tiny_data))
    assert not re.findall(
        "NestedLoop|Cartesian|Broadcast|SinglePartition|Python|Arrow", plan
    )


def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with setting(spark, NO_BROADCAST | skew_join_conf):
        joined_df = lookup_join(
            skewed, aggregate(skewed, ["key"], rows="count(*)"), ["key"]
        )
        assert "skew=true" in get_executed_plan(
            aggregate(joined_df, ["key"], text="max(text)", rows="max(rows)")
        )


def test_fact_table_is_not_broadcast_despite_small_size_estimate(spark):
    fact_df = spark.range(3)
    lookup_df = spark.range(1, 3_000_000).selectExpr("id", "id * 2 AS twice")
    with setting(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(fact_df, lookup_df, ["id"], "inner")
        assert "Broadcast" not in get_executed_plan(joined_df)
    assert_rows(joined_df, [(1, 2), (2, 4)])


def test_skewed_groups_are_reduced_before_shuffle(skewed):
    dedup_plan = get_executed_plan(deduplicate_by_max(skewed, ["key"], ["id"]))
    assert re.search(
        r"Exchange hashpartitioning.*partial_max_by", dedup_plan, re.DOTALL
    )
    top_n_plan = get_executed_plan(top_per_group(skewed, ["key"], ["text"], 3, "place"))
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit.*Partial", top_n_plan, re.DOTALL
    )


def test_running_totals_are_correct_across_range_partitions(spark, skewed):
    with setting(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_total(skewed, ["key", "id"], "id % 5", "total")
        assert "SinglePartition" not in get_executed_plan(totals_df)
    expected, total = [], 0
    for row_id in sorted(range(60_000), key=lambda row_id: row_id % 3 > 0):
        total += row_id % 5
        expected.append((row_id, total))
    assert_rows(totals_df.select("id", "total"), expected)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
