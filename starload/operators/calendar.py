"""Generated date and time dimensions, at day grain and at minute or second grain respectively."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, yes_no_flag
from starload.functions.dates import (
    date_key,
    in_date_range,
    month_start,
    is_weekend,
    weekday_number,
)

TimeGrain = Literal["minute", "second"]


@dataclass(frozen=True)
class Calendar:
    """The contiguous date range covered by the warehouse. Defaults to the years 2000 through 2099."""

    first_day: date = date(2000, 1, 1)
    days: int = 36_525

    def __post_init__(self):
        if self.days < 1:
            raise ValueError("a calendar needs at least one day")

    @classmethod
    def spanning(cls, first_day: date, last_day: date) -> "Calendar":
        return cls(first_day, (last_day - first_day).days + 1)

    @classmethod
    def from_label(cls, label: str) -> "Calendar":
        first_day, days = label.split(".")
        return cls(date.fromisoformat(first_day), int(days))

    @property
    def label(self) -> str:
        return f"{self.first_day}.{self.days}"

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(days=self.days - 1)

    def covers(self, timestamp: ColumnOrName) -> Column:
        """Return a filter that is equivalent to a semi join with the date dimension but allows predicate pushdown."""
        return in_date_range(timestamp, self.first_day, self.last_day)


def build_date_dimension(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per day, using ISO weeks, calendar years and weekday numbers starting at Sunday = 0."""
    day = F.col("full_date")
    days = _single_partition_range(spark, calendar.days).select(
        F.date_add(F.lit(calendar.first_day), F.col("id").cast("int")).alias(
            "full_date"
        )
    )
    return days.select(
        date_key(day).alias("date_key"),
        day,
        F.dayofmonth(day).alias("day_num"),
        F.dayname(day).alias("weekday_abbr"),
        weekday_number(day).alias("weekday_num"),
        F.dayofyear(day).alias("day_of_year_num"),
        F.weekofyear(day).alias("week_of_year"),
        F.month(day).alias("month_num"),
        F.monthname(day).alias("month_abbr"),
        F.quarter(day).alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(day)).alias("quarter_name"),
        F.year(day).alias("year_num"),
        month_start(day).alias("first_day_of_month"),
        F.last_day(day).alias("last_day_of_month"),
        yes_no_flag(is_weekend(day)).alias("is_weekend"),
    )


def build_time_dimension(spark: SparkSession, grain: TimeGrain = "minute") -> DataFrame:
    """Build one row per minute (labelled HH:MM) or second (HH:MM:SS), keyed by the offset from midnight."""
    rows_per_minute = {"minute": 1, "second": 60}[grain]
    time_key = F.col("id")
    parts = {
        "hour_num": F.floor(time_key / (60 * rows_per_minute)),
        "minute_num": F.floor(time_key / rows_per_minute) % 60,
    }
    if grain == "second":
        parts["second_num"] = time_key % 60
    label = F.concat_ws(
        ":", *[F.lpad(part.cast("string"), 2, "0") for part in parts.values()]
    )
    return _single_partition_range(spark, 24 * 60 * rows_per_minute).select(
        time_key.cast("int").alias("time_key"),
        *[part.alias(name) for name, part in parts.items()],
        label.alias("time_24_hr"),
    )


def _single_partition_range(spark: SparkSession, num_rows: int) -> DataFrame:
    """Return a zero-based range in one partition. These dimensions are fixed-size, so each fits in one file."""
    return spark.range(0, num_rows, numPartitions=1)
