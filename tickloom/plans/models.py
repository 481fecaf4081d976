"""Models fitted to the stored ticks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.alignment import align
from tickloom.models import anomalies, order_flow
from tickloom.models.garch import fit_garch
from tickloom.models.hedge import fit_hedges
from tickloom.models.regimes import find_regimes
from tickloom.sources.datasets import TickSource, read_ticks
from tickloom.sources.scratch import materialize, create_scratch_folder

# Default train/test cutoff (UTC). Models train on ticks before this time.
CUTOFF = datetime(2024, 3, 1)


def garch_volatility(spark: SparkSession, source: TickSource) -> DataFrame:
    """Fit GARCH(1,1) to each product's minute returns and forecast the next-period variance.

    The model captures volatility clustering. alpha measures the effect of a return (in percent)
    on the next variance, beta is the persistence of that effect, and loss is the negative
    log-likelihood up to constants. Products with fewer than 30 returns or a constant price are
    omitted.
    """
    return fit_garch(read_ticks(spark, source))


def pair_hedge_fit(
    spark: SparkSession, source: TickSource, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fit each product's hedge against the lead product, with a train/test split at `cutoff`.

    The aligned price is modeled as intercept + slope * lead price. A test_rmse well above
    train_rmse means the relationship did not hold out of sample.
    """
    return fit_hedges(align(read_ticks(spark, source)), cutoff)


def trade_side_model(
    spark: SparkSession, source: TickSource, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each trade after `cutoff` was a buy, to impute missing sides.

    The only features are the price's position relative to the quotes and its last move. label is
    1 for a reported buy, 0 for a sell, and null otherwise.
    """
    output_path = create_scratch_folder(spark, "side-model")
    return order_flow.infer_sides(read_ticks(spark, source), cutoff, output_path)


def price_direction_model(
    spark: SparkSession, source: TickSource, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that the next price move is up for each tick after `cutoff`.

    Features use only the current and previous tick. label is the observed outcome: 1 for up,
    0 for down, and null if the price never changed again.
    """
    output_path = create_scratch_folder(spark, "direction-model")
    return order_flow.predict_direction(read_ticks(spark, source), cutoff, output_path)


def market_regimes(spark: SparkSession, source: TickSource, seed: int = 0) -> DataFrame:
    """Cluster product-hours into three regimes by price range and activity.

    activity is the hourly tick count divided by the product's typical count. Regime 0 is the
    least volatile and regime 2 the most. Results are deterministic for a given seed.
    """
    return find_regimes(read_ticks(spark, source), seed=seed)


def tick_anomaly_scores(spark: SparkSession, source: TickSource) -> DataFrame:
    """Score how anomalous each tick's return, spread, size and arrival rate are for its product.

    score is a Mahalanobis distance (about 2 for a typical tick), so it also detects unusual
    combinations of otherwise normal values. main_feature is the feature that deviates most.
    """
    features = materialize(
        anomalies.tick_features(read_ticks(spark, source)), "tick-features"
    )
    return anomalies.score_ticks(features, anomalies.fit_profiles(features))
