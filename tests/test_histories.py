import datetime as dt

import pytest

from tests.duckdb_compare import assert_same_rows, data_dir
from trailwatch.operators import histories as operators
from trailwatch.plans import activity, histories


@pytest.mark.parametrize("name", [n[:-4].lower() for n in dir(histories) if n.endswith("_SQL")])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, name, scale):
    d = data_dir(scale)
    assert_same_rows(getattr(histories, name)(spark, d), d, getattr(histories, name.upper() + "_SQL"))


def test_short_failure_runs_match_duckdb_sql(spark):
    d = data_dir("sf0.01")
    found = operators.successes_after_failures(activity.clean_activity_log(spark, d), 1)
    assert found.count() > 0
    assert_same_rows(found, d, histories.successes_after_failures_sql(1))


def _events(spark, rows):
    """Made-up cleaned events: (user, minutes since midnight, place, volume, status, address)."""
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(u, start + dt.timedelta(minutes=m), place, v, s, ip) for u, m, place, v, s, ip in rows],
                                 "user_id string, timestamp timestamp_ntz, location string, data_volume_mb double, status string, ip_address string")


def test_sessions_end_after_more_than_the_gap(spark):
    minutes = [0, 30, 60.5, 1430, 1445, 1475]
    events = _events(spark, [("a", m, "oslo", 250.0, "failed", "x") for m in minutes])
    found = operators.user_sessions(events).orderBy("session_start").collect()
    assert [(r.events, r.failed_events, r.volume_mb, r.is_large) for r in found] == [(2, 2, 500.0, False), (1, 1, 250.0, False), (3, 3, 750.0, True)]


def test_shifts_are_found_and_single_peaks_are_not(spark):
    """Made-up daily volumes: one user moves more from day 40 on, one has a single extreme day."""
    def days(user, volumes):
        return [(user, 1440 * day, "oslo", v, "success", "x") for day, v in enumerate(volumes)]

    wave = [10.0 + day * 7 % 5 for day in range(60)]
    peak = [v + (5000.0 if day == 30 else 0) for day, v in enumerate(wave)]
    higher = [v + (5000.0 * 9 if day == 30 else 0) for day, v in enumerate(wave)]
    rows = days("shift", [v + (4 if day >= 40 else 0) for day, v in enumerate(wave)]) + days("peak", peak) + days("higher", higher) + days("once", [1.0])
    found = {r.user_id: r for r in operators.lasting_volume_shifts(_events(spark, rows)).collect()}
    assert set(found) == {"shift", "peak", "higher"}
    assert found["shift"].is_lasting and found["shift"].shift_date == dt.date(2024, 2, 10) and found["shift"].median_after > found["shift"].median_before
    assert not found["peak"].is_lasting and found["peak"].balance == found["higher"].balance


def test_places_an_hour_apart_count(spark):
    events = _events(spark, [("a", m, place, 1.0, "success", "x") for m, place in [(59, "oslo"), (119, "pune"), (119, "rome"), (179.5, "oslo")]])
    found = operators.rapid_location_changes(events).orderBy("to_time", "to_location").collect()
    assert [(r.from_location, r.to_location) for r in found] == [("oslo", "pune"), ("pune", "rome")]


def test_failures_of_several_days_are_one_run(spark):
    day = 1440
    rows = [("a", m, "failed") for m in (5, 10, day, 3 * day, 5 * day)] + [("a", 5 * day, "success"), ("a", 5 * day + 1, "failed"), ("a", 4 * day, "denied")]
    found = operators.successes_after_failures(_events(spark, [(u, m, "oslo", 1.0, s, "x") for u, m, s in rows])).collect()
    assert [(r.failures, r.success_at, r.first_failure.minute) for r in found] == [(5, dt.datetime(2024, 1, 6), 5)]


def test_hops_follow_shared_addresses(spark):
    uses = [("a", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("d", "2"), ("e", "3"), ("unknown", "3"), ("a", "unknown"), ("e", "unknown")]
    events = _events(spark, [(u, 0, "oslo", 1.0, "failed", ip) for u, ip in uses])
    watchlist = spark.createDataFrame([("a",), ("z",)], "user_id string")
    assert {r.user_id: r.hops for r in operators.hops_from_watchlist(events, watchlist).collect()} == {"a": 0, "z": 0, "b": 1, "c": 2, "d": 2, "e": None}
