"""Physical-plan checks: no Python in feature jobs, pruned scans, no needless shuffles."""

from tripcast.plans import features, quality, sessions, users
from tripcast.sources import tables as src


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_jobs_stay_in_the_jvm(spark, small):
    for df in (features.user_features(spark, small, write_wide=False),
               sessions.session_features(spark, small, write_wide=False),
               features.one_hot_users(spark, small)):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_cleaning_is_one_stage(spark, small):
    text = plan(users.union_users(spark, small).transform(users.clean_user_rows))
    assert "Exchange" not in text


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(sessions.primary_device(spark, small))
    assert "action_detail" not in text
    assert "isnotnull(user_id)" in text.replace(" ", "").lower() or "IsNotNull(user_id)" in text


def shuffles(df):
    """What each shuffle of the plan deals its rows out by: the number of columns."""
    return sorted(x.split("), ")[0].split("(")[1].count(",") for x in plan(df).split("Exchange hashpartitioning")[1:])


def test_session_counts_are_shuffled_twice(spark, small):
    counts = sessions.session_counts(src.web_sessions(spark, small))
    named = sessions.encoding.count_features(counts, "user_id")
    assert shuffles(named) == [1, 4]


def test_only_distinct_rows_are_counted_from_whole_rows(spark, small):
    # One shuffle of whole rows; all others are by user.
    width = len(src.web_sessions(spark, small).columns)
    assert shuffles(sessions.session_activity_summary(spark, small)) == [1, 1, width]
    assert shuffles(quality.sessions_quality_check(spark, small)) == [width]
