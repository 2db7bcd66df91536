"""Analyze congestion in the graded history by time, location, incidents and weather."""

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import sql
from streetflux.functions.grading import is_congested
from streetflux.functions.weather import WEATHER_MEASURES, weather_description
from streetflux.operators.features import correlate, fit_features, finite_value_expr
from streetflux.operators.frames import aggregate, top_per_group
from streetflux.operators.hotspots import (
    HOTSPOT_RADIUS_KM,
    HOTSPOT_READINGS,
    find_hotspots,
)
from streetflux.plans import inputs
from streetflux.session import materialize

TRAFFIC_MEASURES = ("current_speed", "congestion_index", "cross_time", "jam_factor")
EPISODE_GAP_MINUTES = 30


def _segment_readings(spark: SparkSession, data_dir: str, *stored: str) -> DataFrame:
    return inputs.load_graded_history(spark, data_dir, *stored).filter(
        "segment_id IS NOT NULL"
    )


def congestion_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics by segment, weekday (Monday is 0) and hour."""
    return aggregate(
        _segment_readings(spark, data_dir),
        ["segment_id", "day_of_week", "hour(snapshot_ts) AS hour_of_day"],
        readings="count(*)",
        mean_speed="avg(current_speed)",
        mean_index="avg(congestion_index)",
        worst_los="chr(max(ascii(los)))",
        jammed_readings=f"count_if({is_congested('los')})",
    )


def most_congested_segments(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return the ``top`` segments with the lowest mean congestion index for each day."""
    daily_df = aggregate(
        _segment_readings(spark, data_dir),
        ["date(snapshot_ts) AS traffic_date", "segment_id"],
        readings="count(*)",
        mean_index="avg(congestion_index)",
    )
    # Round so that floating-point summation order does not break ties between equal means.
    ranked_df = top_per_group(
        daily_df,
        ["traffic_date"],
        ["round(mean_index, 9)", "segment_id"],
        top,
        "day_rank",
    )
    return ranked_df.select(
        "traffic_date", "day_rank", "segment_id", "readings", "mean_index"
    )


def congestion_episodes(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = EPISODE_GAP_MINUTES
) -> DataFrame:
    """Sessionize each segment's consecutive readings graded E or F, at most ``max_gap_minutes`` apart, into episodes.

    ``cleared_ts`` is the next reading's timestamp, if it falls within the same gap. The history has one reading per
    segment and minute, so window partitions are bounded by the time range, however many loads repeat a reading.
    """
    max_gap = f"INTERVAL {max_gap_minutes} MINUTES"
    window = "OVER (PARTITION BY segment_id ORDER BY snapshot_ts)"
    congested_ts = f"if({is_congested('los')}, snapshot_ts, NULL)"
    windowed_df = _segment_readings(spark, data_dir).selectExpr(
        "*",
        f"lag({congested_ts}) {window} AS jammed_before",
        f"lead(snapshot_ts) {window} AS next_ts",
    )
    start_expr = f"max(if(jammed_before + {max_gap} >= snapshot_ts, NULL, snapshot_ts)) {window} AS start_ts"
    return aggregate(
        windowed_df.filter(is_congested("los")).selectExpr("*", start_expr),
        ["segment_id", "start_ts"],
        end_ts="max(snapshot_ts)",
        readings="count(*)",
        min_index="min(congestion_index)",
        cleared_ts=f"max_by(if(next_ts <= snapshot_ts + {max_gap}, next_ts, NULL), snapshot_ts)",
    )


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds with and without a nearby incident, for segments that have readings of both kinds."""
    measures = {
        "readings": "count(*)",
        "speed": "avg(current_speed)",
        "index": "avg(congestion_index)",
    }
    agg_exprs = {
        f"{prefix}_{name}": f"{expr} FILTER (WHERE incident_flag = {flag})"
        for name, expr in measures.items()
        for prefix, flag in (("clear", 0), ("incident", 1))
    }
    stats_df = aggregate(
        _segment_readings(spark, data_dir, "incident_flag"), ["segment_id"], **agg_exprs
    )
    return stats_df.filter("clear_readings > 0 AND incident_readings > 0").selectExpr(
        "*", "try_divide(incident_speed, clear_speed) AS speed_ratio"
    )


def congestion_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level-of-service distribution for each weather code."""
    los_stats_df = aggregate(
        inputs.load_wide_history(spark, data_dir).filter("weathercode IS NOT NULL"),
        ["weathercode", "los"],
        readings="count(*)",
        segments="count(DISTINCT segment_id)",
        mean_speed="avg(current_speed)",
        mean_precipitation="avg(precipitation_sum)",
    )
    return los_stats_df.selectExpr(
        "weathercode",
        "los",
        f"{weather_description('weathercode')} AS weather_description",
        "readings",
        "segments",
        "readings / sum(readings) OVER (PARTITION BY weathercode) AS share",
        "mean_speed",
        "mean_precipitation",
    )


def congestion_hotspots(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = HOTSPOT_RADIUS_KM,
    min_readings: int = HOTSPOT_READINGS,
) -> DataFrame:
    """Cluster locations with recurring heavy congestion into connected hotspots."""
    congested_df = inputs.load_graded_history(spark, data_dir, "lat", "lon").filter(
        is_congested("los")
    )
    return find_hotspots(congested_df, radius_km, min_readings)


def traffic_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each traffic measure with each weather measure after median imputation, and count complete rows."""
    measures = [*TRAFFIC_MEASURES, *WEATHER_MEASURES]
    measures_df = materialize(
        inputs.load_wide_history(spark, data_dir).select(*measures)
    )
    pair_exprs = (
        f"({sql.text(traffic)}, {sql.text(weather)}, count({finite_value_expr(traffic)}, {finite_value_expr(weather)}))"
        for traffic in TRAFFIC_MEASURES
        for weather in WEATHER_MEASURES
    )
    complete_counts_df = measures_df.selectExpr(
        f"{sql.array(pair_exprs)} AS pairs"
    ).selectExpr("inline(pairs) AS (feature_a, feature_b, complete_rows)")
    features, _ = fit_features(measures_df, measures)
    return complete_counts_df.join(
        correlate(measures_df, measures, features), ["feature_a", "feature_b"]
    ).selectExpr(
        "feature_a AS traffic_measure",
        "feature_b AS weather_measure",
        "r",
        "complete_rows",
    )
