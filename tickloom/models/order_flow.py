"""Order flow models for taker side classification and price direction prediction.

Both models train on the ticks before a cutoff and are tested on the rest. Each writes its
model, scores and metrics to a new output directory and returns the scores read back from it.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import (
    TRADE_ORDER,
    has_time_and_positive_price,
    midpoint,
    normalised_side,
)
from tickloom.functions.times import time_literal
from tickloom.models.rates import RateModel
from tickloom.operators import running
from tickloom.operators.slices import Slices
from tickloom.schemas import TICK_KEY
from tickloom.sources.scratch import materialize, save

# Levels of quote_zone, the position of the trade price relative to the bid and ask.
(
    _BELOW_BID,
    _AT_BID,
    _LOWER_HALF,
    _AT_MID,
    _UPPER_HALF,
    _AT_ASK,
    _ABOVE_ASK,
    _NO_QUOTES,
) = range(8)

SIDE_FEATURES = {"quote_zone": 7, "last_move": 3}
DIRECTION_FEATURES = {"quote_zone": 8, "taker": 3, "last_move": 3}

_log = logging.getLogger(__name__)


def infer_sides(ticks: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Estimate P(buy) for each quoted tick at or after `cutoff`, using only prices and quotes."""
    features, _ = _build_features(ticks)
    quoted = features.filter(F.col("quote_zone") != _NO_QUOTES).withColumnRenamed(
        "is_buy", "label"
    )
    model = _train(quoted.filter(_is_before(cutoff)), SIDE_FEATURES, output_dir)
    test_df = quoted.filter(~_is_before(cutoff)).withColumn(
        "p_buy", model.probability()
    )

    def accuracy(predicts_buy: Column) -> Column:
        return F.avg((predicts_buy == (F.col("label") == 1)).cast("int"))

    metrics = test_df.agg(
        F.count("label").alias("labelled_count"),
        accuracy(F.col("p_buy") >= 0.5).alias("model_accuracy"),
        accuracy(F.col("quote_zone") > _AT_MID).alias("midpoint_accuracy"),
    )
    _report_metrics(metrics, output_dir)
    return save(test_df.select(*TICK_KEY, "label", "p_buy"), f"{output_dir}/scores")


def predict_direction(ticks: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Estimate P(next price change is up) for each tick at or after `cutoff`."""
    features, slices = _build_features(ticks)

    def add_labels(df: DataFrame) -> DataFrame:
        next_change = running.following(
            TRADE_ORDER, "last_move", where=F.col("last_move") != 1
        )
        is_uptick = F.expr("int(change.last_move = 2)")
        return slices.scan(df, change=next_change).withColumn("label", is_uptick)

    # Label each split separately so changes after the cutoff can't leak into the training labels.
    model = _train(
        add_labels(features.filter(_is_before(cutoff))), DIRECTION_FEATURES, output_dir
    )
    test_df = add_labels(features.filter(~_is_before(cutoff)))
    scores = test_df.select(*TICK_KEY, "label", model.probability().alias("p_up"))
    scores = save(scores, f"{output_dir}/scores")
    metrics = scores.agg(
        F.count("label").alias("labelled_count"),
        F.avg((F.col("label") - F.col("p_up")) ** 2).alias("model_error"),
        F.avg((F.col("label") - model.base_rate) ** 2).alias("constant_error"),
    )
    _report_metrics(metrics, output_dir)
    return scores


def _is_before(cutoff: datetime) -> Column:
    return F.col("time") < time_literal(cutoff)


def _build_features(ticks: DataFrame) -> tuple[DataFrame, Slices]:
    """Build point-in-time features. last_move is 0 (down), 1 (unchanged or first) or 2 (up)."""
    price = F.col("price")
    bid = F.col("best_bid")
    ask = F.col("best_ask")
    zone = _AT_MID + sum(
        F.signum(price - level).cast("int") for level in (bid, midpoint(), ask)
    )
    is_buy = (normalised_side() == "buy").cast("int")
    trades = ticks.filter(has_time_and_positive_price()).select(
        *TICK_KEY,
        "time",
        "price",
        F.when((bid > 0) & (bid < ask), zone).otherwise(_NO_QUOTES).alias("quote_zone"),
        is_buy.alias("is_buy"),
    )
    slices = Slices.fit(trades, ["product_id"], TRADE_ORDER, ticks.count())
    features = slices.scan(
        trades, before=running.previous(TRADE_ORDER, "price")
    ).withColumns(
        {
            "last_move": F.expr("1 + coalesce(int(signum(price - before.price)), 0)"),
            "taker": F.expr("coalesce(is_buy, 2)"),
        }
    )
    return materialize(features.drop("before", "price"), "order-flow"), slices


def _train(train_df: DataFrame, features: dict[str, int], output_dir: str) -> RateModel:
    """Fit, save and reload a model, so that scoring uses the persisted version."""
    RateModel.fit(train_df, features).save(train_df.sparkSession, f"{output_dir}/model")
    return RateModel.load(train_df.sparkSession, f"{output_dir}/model")


def _report_metrics(metrics: DataFrame, output_dir: str) -> None:
    _log.info(
        "held-out metrics: %s", save(metrics, f"{output_dir}/metrics").first().asDict()
    )
