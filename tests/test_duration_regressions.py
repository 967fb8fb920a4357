"""Speed regressions between consecutive recorded releases, on hand-built baselines."""

import datetime as dt

from regexmine.operators import recorded as rec

ENGINES = "engine_id string, family string, shape string, released_at timestamp"
BASE = ("engine_id string, pattern string, flags string, subject string, "
        "duration_us long, error string")


def d(year):
    return dt.datetime(year, 1, 1)


def test_only_large_slowdowns_against_the_previous_release(spark):
    engines = spark.createDataFrame([
        ("v1", "posix", "groups", d(2020)), ("v2", "posix", "groups", d(2021)),
        ("v3", "posix", "groups", d(2022)), ("live", "posix", "groups", None),
        ("s1", "ecma", "full", d(2020)),
    ], ENGINES)
    base = spark.createDataFrame([
        # 10 ms -> 50 ms: a regression from v1 to v2.
        ("v1", "a+", "", "aaa", 10_000, None), ("v2", "a+", "", "aaa", 50_000, None),
        # 12 us -> 600 us: fifty times slower but under a millisecond, not reported.
        ("v1", "b", "", "b", 12, None), ("v2", "b", "", "b", 600, None),
        # Exactly twice as slow is not more than twice.
        ("v1", "c", "i", "C", 5_000, None), ("v2", "c", "i", "C", 10_000, None),
        # Compared with v2, not with v1: v1 -> v3 alone would look like a regression.
        ("v1", "d", "", "x", 1_000, None), ("v2", "d", "", "x", 40_000, None),
        ("v3", "d", "", "x", 41_000, "timeout"),
        # Flags are part of the case: no match across different flags.
        ("v2", "e", "", "y", 1_000, None), ("v3", "e", "g", "y", 90_000, None),
        # Only the newer release recorded it.
        ("v3", "f", "", "z", 99_000, None),
        # An engine without a release date takes no part.
        ("live", "a+", "", "aaa", 900_000, None),
        ("s1", "a+", "", "aaa", 1, None),
    ], BASE)
    rows = rec.duration_regressions(base, engines).collect()
    got = {(r["old_engine"], r["new_engine"], r["pattern"], r["flags"], r["subject"]): r
           for r in rows}
    assert set(got) == {("v1", "v2", "a+", "", "aaa"), ("v1", "v2", "d", "", "x")}
    r = got[("v1", "v2", "a+", "", "aaa")]
    assert (r["family"], r["old_duration_us"], r["new_duration_us"]) == ("posix", 10_000, 50_000)
    assert r["slowdown"] == 5.0


def test_release_pairs_follow_release_dates_within_a_family(spark):
    engines = spark.createDataFrame([
        ("b", "posix", "groups", d(2019)), ("a", "posix", "groups", d(2021)),
        ("c", "posix", "groups", d(2020)), ("x", "ecma", "full", d(2020)),
        ("y", "ecma", "full", d(2022)), ("live", "posix", "groups", None),
    ], ENGINES)
    pairs = {(r["old_engine"], r["new_engine"]) for r in rec.release_pairs(engines).collect()}
    assert pairs == {("b", "c"), ("c", "a"), ("x", "y")}
