"""Predict each customer's repeat purchase probability with logistic regression.

The model is trained on snapshots at earlier cutoff dates, whose label windows are fully observed,
and then applied to the customer snapshots at the current cutoff.
"""

from datetime import date
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_to_date
from starload.plans.sales import purchases
from starload.session import create_literal_df
from starload.sources.extracts import Extracts
from starload.sources.folders import materialize, resolve_output_folder
from starload.sources.stored import publish

LOOKBACK_DAYS = (90, 182, 365)

_INTERCEPT = "intercept"


def build_customer_snapshots(
    invoices: DataFrame, as_of: date, horizon_months: int, training_periods: int
) -> DataFrame:
    """Build point-in-time customer snapshots at `as_of` and at earlier cutoffs, `periods_back` horizons before it.

    The `bought_again` label indicates a purchase within one horizon of the snapshot's cutoff. All other
    columns use only data from before that cutoff.
    """
    periods_back = F.explode(F.lit(list(range(training_periods + 1))))
    months_back = F.col("periods_back") * horizon_months
    cutoff, horizon_end = (
        F.add_months(F.lit(as_of), offset - months_back)
        for offset in (0, horizon_months)
    )
    day = F.col("day")
    age = F.when(day < cutoff, F.datediff(cutoff, day))
    snapshots = (
        invoices.withColumn("periods_back", periods_back)
        .groupBy("customer_id", "periods_back")
        .agg(
            F.count(age).alias("past_invoices"),
            F.min(age).alias("recency"),
            F.max(age).alias("tenure"),
            *[
                F.count_if(age <= days).alias(f"last_{days}_days")
                for days in LOOKBACK_DAYS
            ],
            F.bool_or((day >= cutoff) & (day < horizon_end)).alias("bought_again"),
        )
    )
    return snapshots.filter(F.col("past_invoices") > 0)


def _features() -> dict[str, Column]:
    recency = F.col("recency")
    tenure = F.col("tenure")
    invoices = F.col("past_invoices")
    purchase_rate = invoices / (tenure - recency + LOOKBACK_DAYS[0])
    return {
        "log_invoices": F.log(invoices),
        "log_recency": F.log(recency),
        "root_recency": F.sqrt(recency),
        "log_tenure": F.log(tenure),
        "log_purchases_missed": F.log1p(recency * purchase_rate),
        **{
            f"log_last_{days}_days": F.log1p(f"last_{days}_days")
            for days in LOOKBACK_DAYS
        },
    }


def fit_weights(training_data: DataFrame) -> DataFrame:
    """Fit a log-odds `weight` per `feature`, using only a smoothed base-rate intercept if either class is missing."""
    total, positives = training_data.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    weights = {_INTERCEPT: log((positives + 1) / (total - positives + 1))}
    if 0 < positives < total:
        features = _features()
        vectors = training_data.select(
            array_to_vector(F.array(*features.values())).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
        model = LogisticRegression(regParam=0.003, tol=1e-5).fit(vectors)
        weights = {
            _INTERCEPT: model.intercept,
            **dict(zip(features, model.coefficients.tolist(), strict=True)),
        }
    rows = [
        {"feature": feature, "weight": weight} for feature, weight in weights.items()
    ]
    return create_literal_df(
        training_data.sparkSession, rows, "feature string, weight double"
    )


def repeat_probability(model: DataFrame) -> Column:
    """Convert the stored model to a probability expression over the output of `build_customer_snapshots`."""
    features = {_INTERCEPT: F.lit(1.0), **_features()}
    log_odds = sum(
        features[feature] * weight for feature, weight in sorted(model.collect())
    )
    return 1 / (1 + F.exp(-log_odds))


def repeat_purchase_scores(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: date = date(2024, 7, 1),
    horizon_months: int = 6,
    training_periods: int = 2,
) -> DataFrame:
    """Return each buyer's `probability` of purchasing within `horizon_months` of `as_of`, and the actual outcome.

    To prevent leakage, data on or after `as_of` is excluded from features and training labels. Training uses snapshots
    of all customers at `training_periods` earlier cutoffs, so there are at most that many labelled rows per customer.
    """
    invoices = purchases(
        Extracts(spark, source_dir), timestamp_to_date("invoice_date").alias("day")
    )
    snapshots = materialize(
        build_customer_snapshots(invoices, as_of, horizon_months, training_periods)
    )
    weights = fit_weights(snapshots.filter(F.col("periods_back") > 0))
    model = publish(
        weights, resolve_output_folder(spark, target_dir), "repeat_purchase_model"
    )
    return snapshots.filter(F.col("periods_back") == 0).select(
        "customer_id",
        "past_invoices",
        "bought_again",
        repeat_probability(model).alias("probability"),
    )
