"""Incremental jobs: restarts, replayed batches and late rows."""

import random
from datetime import datetime, timedelta

from tripcast import schemas
from tripcast.streaming import signups, visits

# Made-up session rows; repeated rows and null fields on purpose.
ROWS = [
    ("u1", "search", "click", "results", "Mac Desktop", 10.0),
    ("u1", "search", "click", "results", "Mac Desktop", 10.0),
    ("u1", "show", None, "listing", "iPhone", 30.0),
    ("u2", None, "view", None, "iPhone", None),
    (None, "show", "view", "listing", "iPhone", 5.0),
    ("u2", "book", "submit", "checkout", "Windows Desktop", 7.0),
]


def land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.WEB_SESSIONS).coalesce(1).write.mode("append").parquet(folder)


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_late_signups_update_their_day(spark, tmp_folder):
    landing, out, ckpt = f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    schema = signups.EXPORT_SCHEMA
    spark.createDataFrame([("a", 20140101120000), ("b", 20140102000000)], schema).write.mode("append").parquet(landing)
    signups.run_daily_signups(spark, landing, out, ckpt)
    # An account from years earlier arrives after the stream moved on.
    spark.createDataFrame([("c", 20110101000000), ("d", 20140101235959)], schema).write.mode("append").parquet(landing)
    signups.run_daily_signups(spark, landing, out, ckpt)
    got = {str(r["day"]): r["accounts"] for r in signups.current_counts(spark, out).collect()}
    assert got == {"2014-01-01": 2, "2014-01-02": 1, "2011-01-01": 1}


def expected_visits(rows):
    """Visits of made-up requests, worked out one account after the other."""
    on_time = {r[0]: r for r in rows if r[1] and r[2] and r[3] - r[2] <= timedelta(hours=48)}
    found = []
    for user in {r[1] for r in on_time.values()}:
        run = []
        for at, action in sorted(((r[2], r[4]) for r in on_time.values() if r[1] == user), key=lambda x: x[0]) + [(datetime.max, None)]:
            if run and at - run[-1][0] > timedelta(minutes=30):
                found.append((user, run[0][0], run[-1][0], len(run), len({a for _, a in run if a is not None})))
                run = []
            run.append((at, action))
    return sorted(found)


def test_visits_do_not_depend_on_batches(spark, tmp_folder):
    draw, start = random.Random(3), datetime(2014, 3, 29, 22)
    rows = []
    for k in range(500):  # made-up requests: late, too late, exactly half an hour apart, without account or time
        at = start + timedelta(minutes=10 * draw.randint(0, 1500))
        late = timedelta(seconds=draw.choice([0, 2, 2, 3600, 86400, 172800, 172801, 400000]))
        rows.append((k, draw.choice(["a", "b", "c", None]), at if k % 50 else None, at + late, draw.choice(["x", "y", None]), "Mac"))
    rows = sorted(rows + draw.sample(rows, 60), key=lambda r: (r[3], r[0]))
    want = expected_visits(rows)
    late = {r[0] for r in rows if r[1] and r[2] and r[3] - r[2] > timedelta(hours=48)}
    for name, cuts in (("one", [0, 560]), ("many", [0, 3, 130, 131, 400, 560])):
        table = visits.VisitTable(spark, f"{tmp_folder}/{name}")
        for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
            batch = spark.createDataFrame(rows[i:j], schemas.TIMED_REQUESTS)
            table.apply(batch, b)
            if b == 2:
                table.apply(batch, b)  # repeated after a stop
        assert sorted(map(tuple, table.current().collect())) == want
        assert sorted(r.request_id for r in table.too_late().collect()) == sorted(late)
    assert table.open.read().count() < len(want) / 2


def test_visit_stream_restarts(spark, tmp_folder):
    at = datetime(2014, 5, 1, 12)
    row = lambda k, minutes, late=0: (k, "a", at + timedelta(minutes=minutes), at + timedelta(minutes=minutes + late), "x", None)
    for part in ([row(1, 0), row(2, 50)], [row(3, 25, 60), row(3, 25, 60)]):  # the late one joins the two visits
        spark.createDataFrame(part, schemas.TIMED_REQUESTS).write.mode("append").parquet(f"{tmp_folder}/in")
        visits.run_visits(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", f"{tmp_folder}/ckpt")
    assert [tuple(r) for r in visits.VisitTable(spark, f"{tmp_folder}/out").current().collect()] == [("a", at, at + timedelta(minutes=50), 3, 1)]
