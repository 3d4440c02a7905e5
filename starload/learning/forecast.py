"""Forecast daily invoice counts with a multiplicative seasonal model.

Each forecast is the product of a daily seasonal index shared by all countries, the country's
recent level, and a country-specific weekday factor. For countries with few invoices the factor
shrinks towards 1, so they follow the global pattern instead of overfitting to noise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_to_date, weekday_number
from starload.operators.calendar import Calendar, build_date_dimension
from starload.operators.joins import lookup
from starload.plans.sales import invoices_in_calendar
from starload.sources.extracts import Extracts
from starload.sources.folders import materialize, resolve_output_folder
from starload.sources.stored import publish

HALF_LIFE_DAYS = 365

# Invoice count at which a country's weekday factor gives equal weight to its own data and the prior.
PRIOR_INVOICES = 500


def forecast_counts(
    history: DataFrame, first_day: date, horizon: Calendar
) -> DataFrame:
    """Forecast daily invoice counts over the horizon for each country with earlier (`full_date`, `invoices`) rows."""
    age = F.datediff(F.lit(horizon.first_day), "full_date")
    decay_weight = F.when(age > 0, F.pow(0.5, age / HALF_LIFE_DAYS))

    # These windows only process the date dimension, which has one row per day.
    date_dim = build_date_dimension(
        history.sparkSession, Calendar.spanning(first_day, horizon.last_day)
    )
    daily_totals = history.groupBy("full_date").agg(F.sum("invoices").alias("invoices"))
    actuals = F.when(age > 0, F.zeroifnull("invoices"))
    by_weekday = Window.partitionBy("weekday_num")
    by_month = Window.partitionBy("month_num")
    days = date_dim.join(daily_totals, "full_date", "left").withColumn(
        "weekday_mean", F.avg(actuals).over(by_weekday)
    )
    month_factor = (F.sum(actuals).over(by_month) + 1) / (
        F.sum(F.when(age > 0, F.col("weekday_mean"))).over(by_month) + 1
    )
    days = days.withColumn(
        "index", F.zeroifnull("weekday_mean") * F.coalesce(month_factor, F.lit(1.0))
    )
    exposure = days.groupBy("weekday_num").agg(
        F.sum(decay_weight * F.col("index")).alias("exposure")
    )

    weekdays = (
        history.select("billing_country")
        .distinct()
        .withColumn("weekday_num", F.explode(F.lit([*range(7)])))
    )
    weighted_counts = history.select(
        "billing_country", weekday_number("full_date"), decay_weight * F.col("invoices")
    )
    observed = (
        weekdays.withColumn("observed", F.lit(0.0))
        .union(weighted_counts)
        .groupBy("billing_country", "weekday_num")
        .agg(F.sum("observed").alias("observed"))
    )
    by_country = Window.partitionBy("billing_country")
    level = F.sum("observed").over(by_country) / F.sum("exposure").over(by_country)
    weekday_factor = (F.col("observed") + PRIOR_INVOICES) / (
        level * F.zeroifnull("exposure") + PRIOR_INVOICES
    )
    rates = lookup(observed, exposure, "weekday_num").withColumn(
        "rate", level * weekday_factor
    )

    return lookup(rates, days.filter(age <= 0), "weekday_num").select(
        "billing_country",
        F.col("date_key").alias("date_dim_key"),
        "full_date",
        (F.col("rate") * F.col("index")).alias("forecast_invoices"),
    )


def daily_sales_forecast(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    history_from: date = date(2022, 1, 1),
    as_of: date = date(2024, 10, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Publish a daily invoice forecast per billing country starting at `as_of`, and return it with the actuals."""
    horizon = Calendar(as_of, horizon_days)
    invoices = invoices_in_calendar(
        Extracts(spark, source_dir),
        "billing_country",
        timestamp_to_date("invoice_date").alias("full_date"),
        calendar=Calendar.spanning(history_from, horizon.last_day),
    )
    keys = ["billing_country", "full_date"]
    daily_counts = materialize(
        invoices.dropna().groupBy(*keys).agg(F.count("*").alias("invoices"))
    )
    forecast = forecast_counts(
        daily_counts.filter(F.col("full_date") < as_of), history_from, horizon
    )
    published_forecast = publish(
        forecast, resolve_output_folder(spark, target_dir), "daily_sales_forecast"
    )
    return published_forecast.join(daily_counts, keys, "left").select(
        *keys, F.zeroifnull("invoices").alias("actual_invoices"), "forecast_invoices"
    )
