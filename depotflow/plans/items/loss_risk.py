"""Predict the probability that an open item is reported lost within a week.

The expected loss count is a base rate for the item's segment (state and idle-time bucket) times a
warehouse factor. Both are based on ratios of observed to expected losses, smoothed toward the
average where data is sparse.
"""

import logging
from datetime import date, datetime, time

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    to_date,
    zeroifnull,
)

from depotflow.functions.times import HOUR, elapsed, timestamp_literal
from depotflow.operators.hot_keys import HotKeys, skew_aware_join
from depotflow.plans.items.flow import filter_scans, build_scan_transitions
from depotflow.plans.items.states import FINAL_STATES
from depotflow.schemas import LOST
from depotflow.session import materialize, materialize_with_metric
from depotflow.sources.tables import Table

logger = logging.getLogger(__name__)

HORIZON_DAYS = 7

# Idle times are bucketed by powers of two; the last bucket covers about 2**8 hours and above.
_MAX_IDLE_BUCKET = 8

_FEATURE_COLUMNS = ["state_id", "idle_class"]


class LossModel:
    """Persisted model of warehouse factors (`sites`) and loss rates per segment (`situations`)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.sites = Table(spark, f"{folder}/sites", "wh_id bigint, site_factor double")
        self.situations = Table(
            spark,
            f"{folder}/situations",
            "state_id string, idle_class bigint, rate double, average_rate double",
        )

    def fit(self, transitions: DataFrame, start_date: date, cutoff: date) -> None:
        """Train on materialized scans before `cutoff`, each with its `next_dt` and `next_state`.

        Training examples are snapshots of the open items at each midnight after `start_date` (the
        first day of the log) whose entire prediction horizon falls before the cutoff.
        """
        self.sites.replace(_compute_warehouse_factors(transitions))
        examples = _build_training_examples(transitions, start_date, cutoff)
        examples = HotKeys(transitions, ["wh_id"]).join(examples, self.sites.read())
        segments, average_rate = materialize_with_metric(
            examples.groupBy(*_FEATURE_COLUMNS).agg(
                count_if("was_lost").alias("seen"),
                F.sum(coalesce("site_factor", lit(1))).alias("exposure"),
            ),
            _smoothed_ratio(F.sum("seen"), F.sum("exposure")),
        )
        factor = _smoothed_ratio(col("seen"), average_rate * col("exposure"))
        rates = {"rate": average_rate * factor, "average_rate": lit(average_rate)}
        self.situations.replace(segments.withColumns(rates))

    def score(self, last_scans: DataFrame, now: Column) -> DataFrame:
        """Add `risk` to each item's last scan. Unseen segments and warehouses use the average."""
        items = last_scans.withColumn("idle_class", _idle_bucket(now))
        segments = self.situations.read()
        rate = coalesce("rate", segments.agg(F.max("average_rate")).scalar(), lit(0))
        risk = 1 - exp(-rate * coalesce("site_factor", lit(1)))
        with_rate = skew_aware_join(items, segments, _FEATURE_COLUMNS)
        with_factor = HotKeys(items, ["wh_id"]).join(with_rate, self.sites.read())
        return with_factor.select(*last_scans.columns, risk.alias("risk"))


def assess_loss_risk(log: DataFrame, cutoff: date, model: LossModel) -> DataFrame:
    """Train on the scans before `cutoff`, save the model, and score the open items.

    Returns each item's last state and warehouse, its `risk`, and the label `was_lost`: whether it
    was reported lost on or after the cutoff. Logs the ROC AUC if both classes are present.
    """
    cutoff_ts = timestamp_literal(datetime.combine(cutoff, time()))
    history = log.filter(col("dt") < cutoff_ts)
    transitions = materialize(
        build_scan_transitions(history).selectExpr(
            "shk_id",
            "dt",
            "state_id",
            "wh_id",
            "next.dt as next_dt",
            "next.state_id as next_state",
        )
    )
    # Take the start date from the load time, since clock resets put some scan times off by years.
    model.fit(
        transitions, history.agg(to_date(F.min("dt_load"))).first()[0] or cutoff, cutoff
    )

    losses = filter_scans(log).filter(
        (col("state_id") == LOST) & (col("dt") >= cutoff_ts)
    )
    scored, has_both_classes = materialize_with_metric(
        model.score(
            _exclude_final_states(transitions).filter("next_dt is null"), cutoff_ts
        )
        .join(losses.selectExpr("shk_id", "true as lost").distinct(), "shk_id", "left")
        .selectExpr("shk_id", "state_id", "wh_id", "lost is true as was_lost", "risk"),
        F.min("was_lost") != F.max("was_lost"),
    )
    if has_both_classes:
        logger.info(
            "share of pairs that rank the lost item higher: %.3f", compute_auc(scored)
        )
    return scored


def compute_auc(scored: DataFrame) -> float:
    """Compute the area under the ROC curve for `risk` as a predictor of `was_lost`."""
    predictions = scored.selectExpr(
        "risk as rawPrediction", "double(was_lost) as label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)


def _exclude_final_states(transitions: DataFrame) -> DataFrame:
    return transitions.filter(~col("state_id").isin(*FINAL_STATES))


def _idle_bucket(now: Column) -> Column:
    return least(floor(log2(elapsed(col("dt"), now, HOUR) + 1)), lit(_MAX_IDLE_BUCKET))


def _smoothed_ratio(observed: Column, expected: Column) -> Column:
    """Return the ratio of observed to expected losses, with add-one smoothing."""
    return (zeroifnull(observed) + 1) / (zeroifnull(expected) + 1)


def _compute_warehouse_factors(transitions: DataFrame) -> DataFrame:
    """Estimate each warehouse's factor from all transitions starting there, as losses are rare."""
    counts = materialize(
        _exclude_final_states(transitions)
        .filter("next_state is not null")
        .groupBy("wh_id", "state_id")
        .agg(
            count_if(col("next_state") == LOST).alias("seen"),
            count("*").alias("n_steps"),
        )
    )
    rates = counts.groupBy("state_id").agg(expr("sum(seen) / sum(n_steps) as rate"))
    factor = _smoothed_ratio(F.sum("seen"), expr("sum(n_steps * rate)")).alias(
        "site_factor"
    )
    return skew_aware_join(counts, rates, ["state_id"]).groupBy("wh_id").agg(factor)


def _build_training_examples(
    transitions: DataFrame, start_date: date, cutoff: date
) -> DataFrame:
    """Build midnight snapshots of open items, labeled `was_lost` if lost within the horizon."""
    first = greatest(to_date("dt"), lit(start_date)) + 1
    last = least(to_date("next_dt"), lit(cutoff) - HORIZON_DAYS)
    dates = explode(sequence(first, last))
    open_items = (
        _exclude_final_states(transitions)
        .filter(first <= last)
        .withColumn("day", dates)
    )
    loss_days = (
        transitions.filter(col("state_id") == LOST)
        .groupBy("shk_id")
        .agg(collect_set(to_date("dt")).alias("loss_days"))
    )
    in_horizon = expr(
        f"exists(loss_days, lost -> lost >= day and lost < day + {HORIZON_DAYS})"
    )
    return skew_aware_join(open_items, loss_days, ["shk_id"]).withColumns(
        {
            "idle_class": _idle_bucket(col("day").cast("timestamp_ntz")),
            "was_lost": in_horizon,
        }
    )
