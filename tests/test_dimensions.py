"""SCD Type 2 dimensions: merges, failure recovery, and consistency between merged and derived history."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.operators.dimensions import StaleLoadError, StoredDimension
from starload.operators.history import dimension_history, lookup_as_of, number_versions
from starload.operators.scd2 import ChangeDetection, LoadRun
from starload.plans.model import ARTIST_DIM
from starload.quality.drift import find_scd2_violations
from starload.sources.extracts import TABLES
from starload.sources.layouts import ARTIST
from tests.support import (
    SimulatedStop,
    get_parquet_mtimes,
    in_order,
    collect_sorted_rows,
    fail_before_commit,
)

DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(4)]
VERSION_COLUMNS = ("artist_id", "artist_name", "eff_start_date", "eff_end_date")


@pytest.fixture
def artists(spark, tmp_path):
    return StoredDimension(spark, str(tmp_path), ARTIST_DIM)


@pytest.fixture
def snapshot(spark):
    return lambda *rows: spark.createDataFrame(rows, ARTIST.schema)


def replay_extracts(
    extracted_names: dict[tuple[int, date], str | None], detection: ChangeDetection
) -> list[tuple]:
    """Return the SCD2 versions expected after loading the extracts one at a time."""
    has_changed = {
        ChangeDetection.HASH: lambda old, new: (old or "") != (new or ""),
        ChangeDetection.COMPARE: lambda old, new: None not in (old, new) and old != new,
        ChangeDetection.NULL_SAFE: lambda old, new: old != new,
    }[detection]
    expired, current = [], {}
    for (artist, day), name in sorted(extracted_names.items()):
        if artist in current and has_changed(current[artist][0], name):
            expired.append((artist, *current.pop(artist), day))
        current.setdefault(artist, (name, day))
    return in_order(
        expired + [(artist, *version, None) for artist, version in current.items()]
    )


@pytest.mark.parametrize("detection", ChangeDetection)
@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    sightings=st.dictionaries(
        st.tuples(st.integers(0, 40), st.sampled_from(DAYS)),
        st.sampled_from([None, "", "x", "y"]),
        min_size=80,
    )
)
def test_merged_and_derived_history_match_reference(
    spark, tmp_path_factory, detection, sightings
):
    dimension = replace(ARTIST_DIM, detection=detection)
    rows = [(artist, name, day) for (artist, day), name in sightings.items()]
    extracts_df = spark.createDataFrame(
        rows + rows[:9], TABLES["artist_extracts"].schema
    )
    stored_dim = StoredDimension(
        spark, str(tmp_path_factory.mktemp("history")), dimension
    )
    stored_dim.merge_extracts(extracts_df, DAYS)

    assert collect_sorted_rows(stored_dim.read(), *VERSION_COLUMNS) == replay_extracts(
        sightings, detection
    )
    assert collect_sorted_rows(
        dimension_history(extracts_df, dimension), *VERSION_COLUMNS
    ) == replay_extracts(sightings, detection)
    assert find_scd2_violations(stored_dim.read(), "artist_id").isEmpty()
    surrogate_keys = [
        key
        for _, key in collect_sorted_rows(
            stored_dim.read(), "eff_start_date", "artist_key"
        )
    ]
    assert all(
        prev_key < next_key for prev_key, next_key in pairwise([0, *surrogate_keys])
    )


@pytest.mark.parametrize("detection", [ChangeDetection.HASH, ChangeDetection.NULL_SAFE])
def test_derived_history_matches_merge_when_expiring_absent_members(
    spark, tmp_path, detection
):
    dimension = replace(ARTIST_DIM, detection=detection, closes_absent=True)
    all_histories = enumerate(product(["absent", None, "", "x"], repeat=len(DAYS)))
    rows = [
        (artist, *values)
        for artist, names in all_histories
        for values in zip(names, DAYS, strict=True)
    ]
    extracts_df = spark.createDataFrame(
        [row for row in rows if "absent" not in row] * 2,
        TABLES["artist_extracts"].schema,
    )
    stored_dim = StoredDimension(spark, str(tmp_path), dimension)
    stored_dim.merge_extracts(extracts_df, DAYS)
    columns = [*VERSION_COLUMNS, "end_reason", "is_current"]
    assert collect_sorted_rows(
        dimension_history(extracts_df, dimension), *columns
    ) == collect_sorted_rows(stored_dim.read(), *columns)


def test_merge_preserves_existing_keys_audit_columns_and_files(
    artists, snapshot, tmp_path
):
    artists.merge(
        snapshot((1, "x"), (2, "x")),
        LoadRun(DAYS[0], "FIRST", datetime(2024, 1, 1, 6, 30)),
    )
    artists.merge(snapshot((1, "y")), LoadRun(DAYS[1], "SECOND"))
    immutable_columns = [
        "artist_key",
        "artist_id",
        "artist_name",
        "source_id",
        "date_to_warehouse",
    ]
    before = collect_sorted_rows(artists.read(), *immutable_columns)
    mtimes = get_parquet_mtimes(tmp_path)
    assert {row[3:] for row in before} == {
        ("FIRST", datetime(2024, 1, 1, 6, 30)),
        ("SECOND", datetime(2024, 1, 2)),
    }

    artists.merge(snapshot((1, "x"), (2, "z")), LoadRun(DAYS[2]))
    assert set(before) < set(collect_sorted_rows(artists.read(), *immutable_columns))
    assert mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_reruns_and_same_day_changes_leave_one_current_version(artists, snapshot):
    artists.merge(snapshot((1, "x")), LoadRun(DAYS[0]))
    artists.merge(snapshot((1, "y")), LoadRun(DAYS[1]))
    before_rerun = collect_sorted_rows(artists.read())
    artists.merge(snapshot((1, "y")), LoadRun(DAYS[1]))
    assert collect_sorted_rows(artists.read()) == before_rerun

    artists.merge(snapshot((1, "z")), LoadRun(DAYS[1]))
    expected = [
        (1, "x", DAYS[0], DAYS[1]),
        (1, "y", DAYS[1], DAYS[1]),
        (1, "z", DAYS[1], None),
    ]
    assert collect_sorted_rows(artists.read(), *VERSION_COLUMNS) == expected


def test_merge_expires_and_inserts_versions_atomically(artists, snapshot, monkeypatch):
    artists.merge(snapshot((1, "x")), LoadRun(DAYS[0]))
    fail_before_commit(monkeypatch, "artist_dim")
    with pytest.raises(SimulatedStop):
        artists.merge(snapshot((1, "y")), LoadRun(DAYS[1]))
    assert collect_sorted_rows(artists.read(), *VERSION_COLUMNS) == [
        (1, "x", DAYS[0], None)
    ]


@pytest.mark.parametrize(
    "rows", [[(None, "x")], [(1, "x"), (1, "y")], [(1, "x"), (1, None)]]
)
def test_merge_rejects_null_and_conflicting_keys(artists, snapshot, rows):
    with pytest.raises(Exception, match="null or conflicting key"):
        artists.merge(snapshot(*rows), LoadRun(DAYS[0]))
    assert artists.last_load is None


def test_merge_rejects_stale_load_date(artists, snapshot):
    artists.merge(snapshot(), LoadRun(DAYS[1]))
    with pytest.raises(StaleLoadError):
        artists.merge(snapshot((1, "x")), LoadRun(DAYS[0]))


def test_reopen_inserts_new_versions_for_expired_rows_idempotently(artists, snapshot):
    artists.merge(snapshot((1, "x"), (2, "x")), LoadRun(DAYS[0]))
    updates_df = snapshot((1, "y"), (2, "x"), (3, "x"))
    run = LoadRun(DAYS[1])
    artists.merge(updates_df, run, reopen=False)
    assert collect_sorted_rows(artists.last_merge(), "artist_id", "action") == [
        (1, "expired"),
        (2, "unchanged"),
        (3, "inserted"),
    ]

    artists.reopen(updates_df, run)
    after_reopen = collect_sorted_rows(artists.read())
    assert collect_sorted_rows(artists.current(), "artist_id", "artist_name") == [
        (1, "y"),
        (2, "x"),
        (3, "x"),
    ]
    assert len({key for key, *_ in after_reopen}) == 4
    artists.reopen(updates_df, run)
    assert collect_sorted_rows(artists.read()) == after_reopen


def test_empty_full_snapshot_expires_all_members(spark, snapshot, tmp_path):
    artists = StoredDimension(
        spark, str(tmp_path), replace(ARTIST_DIM, closes_absent=True)
    )
    for day, rows in zip(DAYS, [[(1, "x")], [], [(1, "x")]], strict=False):
        artists.merge(snapshot(*rows), LoadRun(day))
    (old_key, end_reason), (new_key, _) = collect_sorted_rows(
        artists.read(), "artist_key", "end_reason"
    )
    assert end_reason == "deleted" and old_key < new_key


def test_inferred_member_keeps_surrogate_key_when_resolved(spark, snapshot, tmp_path):
    artists = StoredDimension(
        spark, str(tmp_path), replace(ARTIST_DIM, infers_members=True)
    )
    artists.merge(
        snapshot(),
        LoadRun(DAYS[0]),
        needed_keys=snapshot((1, None), (1, None), (None, None)),
    )
    [(key, is_inferred)] = collect_sorted_rows(
        artists.read(), "artist_key", "is_inferred"
    )
    assert is_inferred == "Y"

    artists.merge(snapshot((1, "x")), LoadRun(DAYS[1]))
    artists.merge(snapshot((1, "y")), LoadRun(DAYS[2]))
    resolved_row, current_row = collect_sorted_rows(
        artists.read(),
        "artist_key",
        "artist_name",
        "is_inferred",
        "inferred_on",
        "resolved_on",
    )
    assert resolved_row == (key, "x", "N", DAYS[0], DAYS[1])
    assert current_row[1:] == ("y", "N", None, None)


def test_merge_extends_backfill_and_as_of_lookup_matches_versions(
    spark, artists, snapshot
):
    extracts_df = spark.createDataFrame(
        [(1, "x", DAYS[1]), (1, "y", DAYS[2])], TABLES["artist_extracts"].schema
    )
    artists.backfill(extracts_df)
    with pytest.raises(ValueError, match="already holds keys"):
        artists.backfill(extracts_df)
    artists.merge(snapshot((1, "z")), LoadRun(DAYS[3]))

    sales_df = spark.createDataFrame(
        [(1, day) for day in [*DAYS, None]] + [(2, DAYS[0])], "artist_id long, day date"
    )
    matched_df = lookup_as_of(
        sales_df, number_versions(artists.read(), ARTIST_DIM), "artist_id", "day"
    )
    assert collect_sorted_rows(matched_df, "day", "artist_name") == list(
        zip(DAYS, "xxyz", strict=True)
    )
