"""Worked cases for the traps: floored day gaps, strict age bounds, weekday
numbering, tied devices, colliding short names, label order and top-k ties."""

import pytest
from tripcast.plans import baselines, features, sessions, users

from .tables import user_row, write_tables

# Five made-up accounts covering the date and age edge cases.
USERS = [
    user_row("a", "2014-01-06", 20140106143000, 15.0, country_destination="US"),
    user_row("b", "2014-03-31", 20140330000000, 16.0, country_destination="NDF"),
    user_row("c", None, 20131231235959, 90.0, country_destination="other"),
    user_row("d", "2014-07-04", 20140701080000, 89.0, country_destination="FR"),
    user_row("e", "2014-07-01", 20140702010000, None, country_destination="US"),
]
# Made-up session rows: ties between devices, null users, devices and durations.
SESSIONS = [
    ("a", "search", None, None, "Mac Desktop", 100.0),
    ("a", "search", None, None, "Mac Desktop", 50.0),
    ("a", "show", None, None, "iPhone", 30.0),
    ("a", None, None, None, "iPad Tablet", 10.0),
    ("b", "show", None, None, "iPhone", 40.0),
    ("b", "show", None, None, "Mac Desktop", 40.0),
    ("b", "search", None, None, "iPad Tablet", 5.0),
    ("b", "search", None, None, "-unknown-", 5.0),
    ("c", "show", None, None, "iPhone", None),
    ("d", "search", None, None, None, 70.0),
    (None, "show", None, None, "iPhone", 9.0),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), train=USERS, sessions=SESSIONS)


def by_id(df, *cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_age_bounds_are_outliers(spark, golden):
    got = by_id(users.clean_age(spark, golden), "age")
    assert got == {"a": (-1.0,), "b": (16.0,), "c": (-1.0,), "d": (89.0,), "e": (-1.0,)}


def test_weekdays_and_floored_gaps(spark, golden):
    cal = by_id(users.calendar_parts(spark, golden), "day_account_created", "day_first_active")
    assert cal == {"a": (0, 0), "b": (0, 6), "c": (1, 1), "d": (4, 1), "e": (1, 2)}
    gaps = by_id(users.day_differences(spark, golden), "created_less_active", "days_first_activity_after_creation")
    assert gaps == {"a": (-1, 0), "b": (1, -1), "c": (0, 0), "d": (2, -3), "e": (-2, 1)}


def test_missing_creation_keeps_time_of_day(spark, golden):
    row = users.parse_user_timestamps(spark, golden).where("id = 'c'").first()
    assert row["date_account_created"] == row["timestamp_first_active"]
    assert row["date_account_created"].hour == 23 and row["created_filled"] is True


def test_malformed_date_fails(spark, tmp_folder):
    folder = write_tables(spark, tmp_folder, train=[user_row("x", "2014-1-6", 20140106000000)])
    with pytest.raises(Exception):
        users.parse_user_timestamps(spark, folder).collect()


def test_device_ranks_keep_ties(spark, golden):
    prim = sorted((r[0], r[1], r[2]) for r in sessions.primary_device(spark, golden).collect())
    assert prim == [("a", "Mac Desktop", 150.0), ("b", "Mac Desktop", 40.0), ("b", "iPhone", 40.0),
                    ("c", "iPhone", 0.0)]
    sec = sorted((r[0], r[1], r[2]) for r in sessions.secondary_device(spark, golden).collect())
    assert sec == [("a", "iPhone", 30.0), ("b", "-unknown-", 5.0), ("b", "iPad Tablet", 5.0)]
    assert sessions.device_pairs(spark, golden).where("user_id = 'b'").count() == 4


def test_profile_takes_first_of_ties(spark, golden):
    got = by_id(sessions.user_device_profile(spark, golden), "primary_device", "primary_secs",
                "secondary_device", "secondary_secs")
    assert got["a"] == ("Mac Desktop", 150.0, "iPhone", 30.0)
    assert got["b"] == ("Mac Desktop", 40.0, "-unknown-", 5.0)
    assert got["c"] == ("iPhone", 0.0, None, 0.0)
    assert got["d"] == (None, 0.0, None, 0.0) and got["e"] == (None, 0.0, None, 0.0)


def test_session_features_count_missing_as_not_provided(spark, golden):
    rows = {(r[0], r[1]): r[2] for r in sessions.session_features(spark, golden, write_wide=False).collect()}
    assert rows[("a", "action_search")] == 2 and rows[("a", "action_not_provided")] == 1
    assert rows[("not provided", "action_show")] == 1
    assert rows[("a", "prima_mac_deskto")] == 1 and rows[("a", "secon_iphone")] == 1
    assert ("c", "primary_secs") not in rows  # a zero total is an absent feature


def test_short_names_collide_and_later_column_wins(spark, tmp_folder):
    accts = [user_row("p", "2014-01-01", 20140101000000, affiliate_channel="direct", affiliate_provider="google",
                      first_browser="Mobile Safari", language=None, first_affiliate_tracked=None,
                      first_device_type="SmartPhone (Other)", gender="-unknown-", signup_flow=3),
             user_row("q", "2014-01-01", 20140101000000, affiliate_channel="seo", affiliate_provider="direct",
                      first_browser="Mobile Safari Beta", first_device_type="Other/Unknown")]
    folder = write_tables(spark, tmp_folder, train=accts)
    vocab = {(r["column"], r["value"]): r["short_name"] for r in features.category_vocabulary(spark, folder).collect()}
    assert vocab[("gender", "-unknown-")] == "gende_unknown"
    assert vocab[("signup_flow", "3")] == "signu_3"
    assert vocab[("language", None)] == "langu_nan"
    assert vocab[("first_affiliate_tracked", "-1")] == "first_1"
    assert vocab[("first_device_type", "SmartPhone (Other)")] == "first_smartphone"
    assert vocab[("first_device_type", "Other/Unknown")] == "first_other_unkn"
    ones = {(r[0], r[1]) for r in features.one_hot_users(spark, folder).collect()}
    assert ("q", "affil_direct") in ones and ("p", "affil_direct") not in ones
    assert ("q", "first_mobile_saf") in ones and ("p", "first_mobile_saf") not in ones
    assert not any(f == "langu_nan" for _, f in ones)
    wins = {(r["column"], r["value"]): r["wins"] for r in features.feature_name_collisions(spark, folder).collect()}
    assert wins[("affiliate_provider", "direct")] and not wins[("affiliate_channel", "direct")]


def test_labels_sort_upper_case_first(spark, golden):
    codes = {r["label"]: r["code"] for r in features.label_codes(spark, golden).collect()}
    assert codes == {"FR": 0, "NDF": 1, "US": 2, "other": 3}


def test_folds_are_contiguous_balanced_blocks(spark, tmp_folder):
    accts = [user_row(f"u{i:02d}", "2014-01-01", 20140101000000, country_destination="US" if i % 3 else "NDF")
             for i in range(20)]
    folder = write_tables(spark, tmp_folder, train=accts)
    got = {r["id"]: r["fold"] for r in baselines.stratified_folds(spark, folder).collect()}
    us = [f"u{i:02d}" for i in range(20) if i % 3]
    assert [got[i] for i in us] == [0] * 5 + [1] * 4 + [2] * 4
