"""Rules for deriving sales by joining invoice lines to artists and invoices, shared by loads and reports."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName
from starload.operators.calendar import Calendar
from starload.operators.groups import (
    Groups,
    apply_by_group_size,
    hot_keys,
    skew_aware_lookup,
    once_each,
)
from starload.operators.joins import JoinType, lookup, may_broadcast
from starload.plans.model import CALENDAR
from starload.session import run_in_parallel
from starload.sources.extracts import Extracts


def direct_track_artists(albums: DataFrame) -> DataFrame:
    """Return the `track_id` to `artist_id` mapping used by the standard load.

    That load stages no track table and matches `track_id` directly to `album_id`. This resolves an
    album's lead track, misses its other tracks, and gives the wrong artist where an id was reused.
    """
    return albums.filter(F.isnotnull("artist_id")).select(
        F.col("album_id").alias("track_id"), "artist_id"
    )


def known_track_artists(source: Extracts) -> DataFrame:
    """Return the direct track-to-artist mapping, filtered to artists present in any extract."""
    return lookup(
        direct_track_artists(source.read("albums")),
        source.artists(),
        "artist_id",
        "left_semi",
    )


def bridged_track_artists(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Join tracks to albums to get the actual artist of each `track_id`, along with its album and genre."""
    album_artists = albums.filter(F.isnotnull("artist_id")).select(
        "album_id", "artist_id"
    )
    return lookup(
        tracks.select("track_id", "album_id", "genre_id"), album_artists, "album_id"
    )


def invoices_in_calendar(
    source: Extracts, *columns: ColumnOrName, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return one row per invoice in the calendar's date range, with its id and the given columns."""
    return source.invoices(*columns, where=calendar.covers("invoice_date"))


def is_purchase(calendar: Calendar = CALENDAR) -> Column:
    """Return a predicate matching invoices in the calendar's date range with a non-null `customer_id`."""
    return calendar.covers("invoice_date") & F.isnotnull("customer_id")


def purchases(
    source: Extracts, *columns: ColumnOrName, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return one row per purchase, with its invoice id, customer id and the given columns."""
    return source.invoices("customer_id", *columns, where=is_purchase(calendar))


def join_lines(
    lines: DataFrame, tracks: DataFrame, invoices: DataFrame, how: JoinType = "inner"
) -> DataFrame:
    """Deduplicate invoice lines and join them to their tracks and invoices.

    Both lookup tables have one row per id, and `tracks` has only a few numeric columns. The lines, by far the
    largest input, are shuffled by invoice, and before that by track only if `tracks` is too large to broadcast.
    Lines with a hot invoice or track id bypass the shuffle on that key to avoid skew.
    """
    size_checks = [
        partial(hot_keys, lines, "invoice_id"),
        partial(may_broadcast, tracks),
    ]
    hot_invoices, can_broadcast = run_in_parallel(lines.sparkSession, size_checks)
    tracks, hot_tracks = (
        (F.broadcast(tracks), [])
        if can_broadcast
        else (tracks, hot_keys(lines, "track_id"))
    )

    def join_groups(groups: Groups) -> DataFrame:
        pre_deduped = groups.thinned(lines, "invoice_line_id")
        with_tracks = skew_aware_lookup(
            pre_deduped, tracks, "track_id", hot_tracks, how
        )
        return groups.join(
            groups.once_each(with_tracks, "invoice_line_id"), invoices, how
        )

    return apply_by_group_size("invoice_id", hot_invoices, join_groups)


def invoiced_lines(source: Extracts) -> DataFrame:
    """Return the lines with a non-null `invoice_id`, including duplicates."""
    return source.read("invoice_lines").filter(F.isnotnull("invoice_id"))


def lines_by_invoice(source: Extracts) -> DataFrame:
    """Return deduplicated lines with a non-null `invoice_id`, ready to be grouped by invoice."""
    return once_each(invoiced_lines(source), "invoice_id", "invoice_line_id")


def count_lines_per_invoice(source: Extracts) -> DataFrame:
    """Return the `line_count` per invoice id, counting only lines with a known artist."""
    lines = _get_invoice_member_pairs(
        invoiced_lines(source), known_track_artists(source), "invoice_line_id"
    )
    return lines.groupBy("invoice_id").agg(F.count("*").alias("line_count"))


def get_invoice_artist_pairs(
    source: Extracts, invoices: DataFrame | None = None
) -> DataFrame:
    """Return the distinct (`invoice_id`, `artist_id`) pairs across invoice lines.

    If `invoices` is given (one row per invoice), the pairs are inner-joined to it and include its columns.
    """
    return _get_invoice_member_pairs(
        invoiced_lines(source),
        direct_track_artists(source.read("albums")),
        "artist_id",
        invoices,
    )


def _get_invoice_member_pairs(
    lines: DataFrame,
    track_artists: DataFrame,
    member_col: str,
    invoices: DataFrame | None = None,
) -> DataFrame:
    """Return distinct (`invoice_id`, `member_col`) pairs for lines with an artist, joined to `invoices` if given."""

    def get_distinct_pairs(groups: Groups) -> DataFrame:
        with_artists = lookup(
            groups.thinned(lines, "invoice_line_id"), track_artists, "track_id"
        )
        pairs = groups.once_each(
            with_artists.select("invoice_id", member_col), member_col
        )
        return pairs if invoices is None else groups.join(pairs, invoices)

    return apply_by_group_size(
        "invoice_id", hot_keys(lines, "invoice_id"), get_distinct_pairs
    )
