"""Sales reports by artist and genre. Revenue is the sum of line amounts, never of the repeated invoice totals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.money import (
    amount_or_zero,
    line_amount,
    safe_divide,
    sum_amounts,
)
from starload.operators.joins import lookup
from starload.operators.ordered import group_sum, rows_before, sum_before, with_running
from starload.plans.sales import (
    invoices_in_calendar,
    direct_track_artists,
    join_lines,
    known_track_artists,
    purchases,
)
from starload.sources.extracts import Extracts


def _line_aggregates() -> list[Column]:
    return [
        F.count("*").alias("line_count"),
        sum_amounts(line_amount()).alias("revenue"),
    ]


def _get_invoices_with_quarter(source: Extracts) -> DataFrame:
    year = F.year("invoice_date").alias("year_num")
    quarter = F.quarter("invoice_date").alias("quarter_num")
    return invoices_in_calendar(source, year, quarter)


def top_artists_by_country(
    spark: SparkSession, source_dir: str, chart_size: int = 10
) -> DataFrame:
    """Return the top `chart_size` artists by revenue for each year and current customer country."""
    source = Extracts(spark, source_dir)
    invoices = purchases(source, F.year("invoice_date").alias("year_num"))
    invoices_with_country = lookup(invoices, source.customers("country"), "customer_id")
    sales = join_lines(
        source.read("invoice_lines"), known_track_artists(source), invoices_with_country
    )
    totals = sales.groupBy("country", "year_num", "artist_id").agg(*_line_aggregates())
    # Spark applies the top-N limit per task before this window's shuffle, so large countries stay cheap to rank.
    rank_window = Window.partitionBy("country", "year_num").orderBy(
        F.desc("revenue"), "artist_id"
    )
    ranked = totals.withColumn("chart_position", F.row_number().over(rank_window))
    top_artists = lookup(
        ranked.filter(F.col("chart_position") <= chart_size),
        source.artists("artist_name"),
        "artist_id",
    )
    return top_artists.select(
        "country",
        "year_num",
        "chart_position",
        "artist_id",
        "artist_name",
        "revenue",
        "line_count",
    )


def artist_quarterly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each artist's quarterly revenue with the previous quarter and the same quarter of the prior year."""
    source = Extracts(spark, source_dir)
    sales = join_lines(
        source.read("invoice_lines"),
        direct_track_artists(source.read("albums")),
        _get_invoices_with_quarter(source),
    )
    quarterly_revenue = sales.groupBy("artist_id", "year_num", "quarter_num").agg(
        sum_amounts(line_amount()).alias("revenue")
    )
    artist_window = Window.partitionBy("artist_id").orderBy("quarter_index")

    def lag_revenue(num_quarters: int) -> Column:
        return amount_or_zero(
            F.max("revenue").over(
                artist_window.rangeBetween(-num_quarters, -num_quarters)
            )
        )

    year_ago_revenue = F.col("year_ago_revenue")
    return (
        quarterly_revenue.withColumn(
            "quarter_index", F.col("year_num") * 4 + F.col("quarter_num")
        )
        .withColumns(
            {"previous_revenue": lag_revenue(1), "year_ago_revenue": lag_revenue(4)}
        )
        .withColumn(
            "year_growth",
            F.when(
                year_ago_revenue > 0,
                safe_divide(F.col("revenue") - year_ago_revenue, year_ago_revenue),
            ),
        )
        .drop("quarter_index")
    )


def genre_share_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each genre's revenue and market share per quarter, grouping unknown genres under null."""
    source = Extracts(spark, source_dir)
    genres = source.read("genres")
    tracks = lookup(
        source.read("tracks").select("track_id", "genre_id"),
        genres,
        "genre_id",
        "left_semi",
    )
    lines = join_lines(
        source.read("invoice_lines"), tracks, _get_invoices_with_quarter(source), "left"
    )
    totals = (
        lines.filter(F.isnotnull("year_num"))
        .groupBy("year_num", "quarter_num", "genre_id")
        .agg(*_line_aggregates())
    )
    share = safe_divide(
        "revenue", F.sum("revenue").over(Window.partitionBy("year_num", "quarter_num"))
    )
    return totals.join(genres, "genre_id", "left").select(
        "year_num",
        "quarter_num",
        "genre_id",
        "genre_name",
        "line_count",
        "revenue",
        share.alias("revenue_share"),
    )


def artist_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all artists that have an album by revenue, with cumulative share, including artists with no sales."""
    source = Extracts(spark, source_dir)
    track_totals = (
        source.lines("track_id", "unit_price", "quantity")
        .groupBy("track_id")
        .agg(*_line_aggregates())
    )
    artist_totals = (
        direct_track_artists(source.read("albums"))
        .join(track_totals, "track_id", "left")
        .groupBy("artist_id")
        .agg(
            F.zeroifnull(F.sum("line_count")).alias("line_count"),
            sum_amounts("revenue").alias("revenue"),
        )
    )
    measures = {
        "ahead": rows_before(),
        "revenue_ahead": sum_before("revenue"),
        "overall": group_sum("revenue"),
    }
    cumulative_revenue = F.col("revenue_ahead") + F.col("revenue")
    return with_running(
        artist_totals, measures, order_by=[-F.col("revenue"), "artist_id"]
    ).select(
        *artist_totals.columns,
        (F.col("ahead") + 1).alias("revenue_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, "overall").alias("cumulative_share"),
    )
