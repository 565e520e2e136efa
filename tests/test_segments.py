"""Account segments against a plain computation."""

import numpy as np

from tests.tables import write_tables
from tripcast.plans import segments


def profiles_of(spark, folder):
    rows = spark.read.parquet(f"{folder}/web_sessions.parquet").where("user_id is not null").select("user_id", "action_type").toPandas()
    table = rows.fillna("not provided").groupby(["user_id", "action_type"]).size().unstack(fill_value=0)
    return table.div(table.sum(axis=1), axis=0)


def test_accounts_stand_by_their_own_mean(spark, small):
    profiles = profiles_of(spark, small)
    got = segments.account_segments(spark, small).toPandas().set_index("user_id").loc[profiles.index]
    x, segment = profiles.to_numpy(), got["segment"].to_numpy()
    assert sorted(set(segment)) == list(range(8)) and len(got) == len(profiles)
    means = np.array([x[segment == s].mean(axis=0) for s in range(8)])
    distance = np.linalg.norm(x[:, None] - means, axis=2)
    own = distance[np.arange(len(x)), segment]
    assert np.allclose(own, got["distance"]) and np.mean(distance.min(axis=1) < own - 1e-9) <= 0.01
    assert len(set(zip(map(tuple, x), segment))) == len(set(map(tuple, x)))  # equal profiles share a segment


def test_few_profiles_and_none(spark, tmp_folder):
    # Made-up requests: three different profiles, one of them with twice the rows.
    log = [("u1", "show", "click", None, "Mac", 1.0), ("u2", "show", "click", None, "Mac", 1.0), ("u2", "show", "click", None, "Mac", None),
           ("u3", "show", None, None, "Mac", 1.0), ("u4", "show", None, None, "Mac", 1.0), ("u4", "show", "click", None, "Mac", 1.0), (None, "show", "view", None, "Mac", 1.0)]
    got = {r.user_id: r for r in segments.account_segments(spark, write_tables(spark, f"{tmp_folder}/a", sessions=log)).collect()}
    assert got["u1"].segment == got["u2"].segment and {r.segment for r in got.values()} == {0, 1, 2} and {r.distance for r in got.values()} == {0.0}
    assert segments.account_segments(spark, write_tables(spark, f"{tmp_folder}/b")).count() == 0
