"""Coverage metrics for tuning the publisher's lookback window and row limit."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, lit

from depotflow.functions.times import EPOCH, elapsed, interval, timestamp_literal
from depotflow.operators.latest import get_max_timestamp
from depotflow.operators.lookups import filter_to_partner_centers
from depotflow.plans.topic.publishing import RECENT_LIMIT, RECENT_MINUTES


def compute_publisher_coverage(
    state_log: DataFrame,
    warehouses: DataFrame,
    lookback: timedelta = timedelta(minutes=RECENT_MINUTES),
    limit: int = RECENT_LIMIT,
) -> DataFrame:
    """Count partner centre rows per `run_at` for a publisher that runs once every `lookback`.

    `n_arrived` counts rows loaded since the previous run. Of those, `n_too_old` were scanned
    before the window and will never be published. `n_in_window` counts the rows eligible for
    the run, and `n_over_limit` counts the eligible rows dropped by `limit`.
    """
    epoch = timestamp_literal(EPOCH)
    # Runs are numbered from the Unix epoch. A row is eligible from `first_run` through `last_run`.
    first_run = -elapsed(col("dt_load"), epoch, lookback)
    max_run = -((EPOCH - get_max_timestamp(state_log)) // lookback)
    last_run = least(elapsed(epoch, col("dt"), lookback) + 1, lit(max_run))
    return (
        filter_to_partner_centers(
            state_log.select("wh_id", "dt", "dt_load"), warehouses
        )
        .groupBy(
            first_run.alias("first"), greatest(last_run, first_run - 1).alias("last")
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("run_no", expr("explode(sequence(first, greatest(first, last)))"))
        .groupBy((epoch + interval(lookback) * col("run_no")).alias("run_at"))
        .agg(
            expr("sum(if(run_no = first, n_rows, 0)) as n_arrived"),
            expr("sum(if(run_no > last, n_rows, 0)) as n_too_old"),
            expr("sum(if(run_no <= last, n_rows, 0)) as n_in_window"),
        )
        .withColumn("n_over_limit", greatest(col("n_in_window") - limit, lit(0)))
    )
