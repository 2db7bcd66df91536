"""Forecast congestion from historical readings and evaluate it against a per-segment median baseline."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from streetflux.functions import sql
from streetflux.functions.grading import level_of_service
from streetflux.operators.forecast import Forecaster
from streetflux.operators.frames import aggregate, lookup_join
from streetflux.operators.medians import group_medians
from streetflux.plans import inputs
from streetflux.session import materialize
from streetflux.sources.output import OutputDirectory

FIRST_PREDICTED_DATE = datetime.date(2025, 11, 1)

_READING_COLUMNS = ["row_id", "segment_id", "snapshot_ts", "congestion_index"]


def congestion_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: datetime.date = FIRST_PREDICTED_DATE,
) -> DataFrame:
    """Train on readings before ``first_date`` and predict the congestion index and level of service for the rest.

    The features are time of day, weekend, rain, road class, area and segment. ``baseline_index`` is the segment's
    training median, or the global median for a NULL or unseen segment. Rows are written to ``predictions``, and the
    model and baseline mean absolute errors to ``forecast_errors``. Nothing is predicted if the training set is empty.
    """
    output = OutputDirectory(spark, output_dir)
    df = materialize(
        inputs.load_wide_history(spark, data_dir).select(
            *_READING_COLUMNS, "lat", "lon", "frc", "precipitation_sum"
        )
    )
    is_train = f"snapshot_ts < TIMESTAMP_NTZ '{first_date}'"
    train_df = df.filter(is_train)
    # Also group every reading under a NULL segment id, so that group yields the global median.
    exploded_df = train_df.selectExpr(
        "explode(array_distinct(array(segment_id, NULL))) AS segment_id",
        "congestion_index",
    )
    medians_df = materialize(
        group_medians(exploded_df, ["segment_id"], "congestion_index")
    )
    global_median = (
        medians_df.filter("segment_id IS NULL").selectExpr("max(median)").first()[0]
    )

    scored_df = Forecaster(train_df, global_median).predict(
        df.filter(f"NOT {is_train} AND {global_median is not None}")
    )
    comparison_df = lookup_join(scored_df, medians_df, ["segment_id"]).selectExpr(
        *_READING_COLUMNS,
        f"coalesce(median, {sql.double(global_median)}) AS baseline_index",
        "predicted_index",
        f"{level_of_service('predicted_index')} AS predicted_los",
    )
    predictions_df = output.write("predictions", comparison_df)
    mae_exprs = {
        f"{kind}_error": f"avg(abs({kind}_index - congestion_index))"
        for kind in ("predicted", "baseline")
    }
    output.write(
        "forecast_errors",
        aggregate(predictions_df, [], row_count="count(*)", **mae_exprs),
    )
    return predictions_df
