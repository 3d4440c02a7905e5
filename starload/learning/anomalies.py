"""Detect invoices that are anomalous relative to the customer's other invoices.

Customer profiles consist of counts, sums and sums of squares. These support partial aggregation, so
even a customer with a third of all invoices causes no skew. They also allow leave-one-out scoring by
subtraction, so an invoice cannot bias its own baseline. Each profile is smoothed with a prior worth
a few store-wide average invoices, which gives new customers a reasonable baseline.

Each invoice feature gets an anomaly score (`*_surprise`): approximately its negative log probability.
"""

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import pushdown_barrier
from starload.functions.dates import timestamp_ntz_literal
from starload.operators.groups import Groups, apply_by_group_size, hot_keys
from starload.operators.joins import lookup
from starload.operators.ordered import max_before
from starload.plans.model import CALENDAR
from starload.sources.extracts import Extracts
from starload.sources.folders import materialize, resolve_output_folder
from starload.sources.stored import publish

PRIOR_INVOICES = 10
PRIOR_INTERVALS = 3

# Invoices less than this many hours apart count as a single visit.
MIN_INTERVAL_HOURS = 1

# Variance floor for log-scaled features, so that small deviations by very consistent buyers are not flagged.
MIN_VARIANCE = 0.15

# Prior probability of a one-off billing location (neither on file nor reused) for a customer with no other one-offs.
NEW_LOCATION_PROBABILITY = 0.001

_MAGNITUDE_FEATURES = ("amount", "quantity")
_HOURS = range(24)


def _location_hash(country_col: str, city_col: str) -> Column:
    """Hash a location, ignoring case and surrounding spaces. Return null if the city is null or blank."""
    return F.when(
        F.trim(city_col) != "",
        F.xxhash64(F.lower(F.trim(country_col)), F.lower(F.trim(city_col))),
    )


def extract_invoice_features(source: Extracts) -> DataFrame:
    """Extract the log amount, log max quantity, hour, `pause` and location of each invoice that has a customer.

    `pause` is the number of hours since the customer's previous visit, for invoices dated within the calendar.
    """
    location = _location_hash("billing_country", "billing_city").alias("place")
    invoices = source.invoices(
        "customer_id",
        "invoice_date",
        "total",
        location,
        where=F.isnotnull("customer_id"),
    )
    max_quantity = F.max(F.abs(F.col("quantity").cast("double")))
    quantities = (
        source.read("invoice_lines")
        .groupBy("invoice_id")
        .agg(F.log1p(max_quantity).alias("quantity"))
    )
    hours = (
        F.timestamp_diff(
            "SECOND", timestamp_ntz_literal(CALENDAR.first_day), "invoice_date"
        )
        / 3600
    )
    derived_cols = {"amount": F.log1p(F.abs("total")), "hour": F.hour("invoice_date")}
    with_time = invoices.withColumns(derived_cols).withColumn(
        "time", F.when(CALENDAR.covers("invoice_date"), hours)
    )
    features = materialize(with_time.join(quantities, "invoice_id", "left"))

    def add_previous_time(groups: Groups) -> DataFrame:
        group_rows = features.filter(groups.chosen)
        return groups.with_running(
            group_rows, {"previous": max_before("time")}, ["time", "invoice_id"]
        )

    interval = F.col("time") - F.col("previous")
    with_previous = apply_by_group_size(
        "customer_id", hot_keys(features, "customer_id"), add_previous_time
    )
    return with_previous.withColumn(
        "pause", F.when(interval >= MIN_INTERVAL_HOURS, interval)
    ).drop("time", "previous")


def fit_customer_profiles(features: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate each customer's total and hourly invoice counts, magnitude and interval moments, and `one_offs`."""
    moments = [
        F.struct(
            F.count(name).alias("count"),
            F.sum(name).alias("sum"),
            F.sum(F.col(name) ** 2).alias("squares"),
        ).alias(f"{name}_moments")
        for name in (*_MAGNITUDE_FEATURES, "pause")
    ]
    hourly_counts = F.array(*[F.count_if(F.col("hour") == hour) for hour in _HOURS])
    stats = features.groupBy("customer_id").agg(
        F.count("*").alias("invoices"), *moments, hourly_counts.alias("hours")
    )
    one_off_counts = locations.groupBy("customer_id").agg(
        F.count_if(_is_one_off_location()).alias("one_offs")
    )
    return stats.join(one_off_counts, "customer_id", "left")


def _is_one_off_location() -> Column:
    return (F.col("billed") == 1) & ~F.col("on_file")


def build_location_profiles(
    features: DataFrame, customer_extracts: DataFrame
) -> DataFrame:
    """Count invoices per customer and location (`billed`), and flag current or past home locations (`on_file`)."""
    home_locations = customer_extracts.select(
        "customer_id", _location_hash("country", "city"), F.lit(False)
    )
    all_locations = (
        features.select("customer_id", "place", F.lit(True).alias("billed"))
        .union(home_locations)
        .dropna()
    )
    return all_locations.groupBy("customer_id", "place").agg(
        F.count_if("billed").alias("billed"),
        F.bool_or(~F.col("billed")).alias("on_file"),
    )


def score_anomalies(
    features: DataFrame, profiles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute anomaly scores for each invoice's amount, quantity, timing and location, defaulting to 0 if unknown."""
    global_stats = features.agg(
        *[
            F.array(F.avg(name), F.avg(F.col(name) ** 2)).alias(name)
            for name in _MAGNITUDE_FEATURES
        ],
        F.array(*[F.count_if(F.col("hour") == hour) + 1 for hour in _HOURS]).alias(
            "hours"
        ),
        F.avg("pause").alias("pause"),
    ).first()
    hour_prior = F.get(F.lit(global_stats.hours), "hour") / sum(global_stats.hours)
    scores = {
        **{
            name: _magnitude_anomaly_score(name, *global_stats[name])
            for name in _MAGNITUDE_FEATURES
        },
        "timing": F.greatest(
            -F.log(_smoothed_probability(F.get("hours", "hour"), hour_prior)),
            _interval_anomaly_score(global_stats.pause),
        ),
        "place": F.when(
            _is_one_off_location(),
            -F.log(_smoothed_probability(F.col("one_offs"), NEW_LOCATION_PROBABILITY)),
        ),
    }
    with_profiles = lookup(
        lookup(features, profiles, "customer_id"),
        locations,
        ["customer_id", "place"],
        "left",
    )
    score_cols = {
        f"{name}_surprise": F.abs(F.zeroifnull(score)) for name, score in scores.items()
    }
    return with_profiles.select(
        "invoice_id",
        "customer_id",
        "invoice_date",
        "total",
        pushdown_barrier(**score_cols),
    )


def _smoothed_probability(
    match_count: Column, prior_probability: Column | float
) -> Column:
    """Return the smoothed fraction of the customer's other invoices that match this one."""
    return (match_count - 1 + PRIOR_INVOICES * prior_probability) / (
        F.col("invoices") - 1 + PRIOR_INVOICES
    )


def _interval_anomaly_score(global_mean: float | None) -> Column:
    """Score how unusually long an interval is for the customer's visit rate, allowing for small-sample uncertainty."""
    interval = F.col("pause")
    moments = F.col("pause_moments")
    baseline_hours = moments["sum"] - interval + PRIOR_INTERVALS * F.lit(global_mean)
    return (moments["count"] - 1 + PRIOR_INTERVALS) * F.log1p(interval / baseline_hours)


def _magnitude_anomaly_score(
    feature: str, global_mean: float | None, global_mean_square: float | None
) -> Column:
    """Return half the squared z-score for values above the customer's mean. Small purchases are not anomalies."""
    value = F.col(feature)
    moments = F.col(f"{feature}_moments")
    effective_count = moments["count"] - 1 + PRIOR_INVOICES
    mean = (
        moments["sum"] - value + PRIOR_INVOICES * F.lit(global_mean)
    ) / effective_count
    mean_square = (
        moments["squares"] - value**2 + PRIOR_INVOICES * F.lit(global_mean_square)
    ) / effective_count
    return F.when(
        value > mean,
        (value - mean) ** 2
        / F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE))
        / 2,
    )


def unusual_invoices(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    max_chance: float = 0.001,
) -> DataFrame:
    """Publish customer profiles and the invoices with an anomalous amount, quantity, timing or billing location.

    Timing is anomalous at an unusual hour for the customer or after long inactivity. A location is anomalous if it
    is used only once and is not on file, unless the customer regularly uses one-off locations.
    `reasons` lists each feature whose probability is at most `max_chance`; `score` is the sum of all feature scores.
    """
    source = Extracts(spark, source_dir)
    output_dir = resolve_output_folder(spark, target_dir)
    features = materialize(extract_invoice_features(source))
    locations = publish(
        build_location_profiles(features, source.read("customer_extracts")),
        output_dir,
        "customer_places",
    )
    profiles = publish(
        fit_customer_profiles(features, locations), output_dir, "customer_profiles"
    )

    scores = {
        feature: F.col(f"{feature}_surprise")
        for feature in (*_MAGNITUDE_FEATURES, "timing", "place")
    }
    reasons = [
        F.when(score >= -log(max_chance), feature) for feature, score in scores.items()
    ]
    scored_invoices = score_anomalies(features, profiles, locations).withColumns(
        {"score": sum(scores.values()), "reasons": F.concat_ws(",", *reasons)}
    )
    return publish(
        scored_invoices.filter(F.col("reasons") != ""), output_dir, "unusual_invoices"
    )
