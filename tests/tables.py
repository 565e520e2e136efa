"""Small hand-built input tables written as Parquet, laid out like the real inputs.

Every row built here is made up for the tests.
"""

from __future__ import annotations

import os

from tripcast import schemas

USER_COLS = [n for n, _ in schemas.USER_FIELDS]


def user_row(id, created, active, age=30.0, **kw):
    row = dict.fromkeys(USER_COLS + [schemas.LABEL])
    row.update(id=id, date_account_created=created, timestamp_first_active=active, age=age,
               gender="FEMALE", signup_method="basic", signup_flow=0, language="en",
               affiliate_channel="direct", affiliate_provider="direct", first_affiliate_tracked="untracked",
               signup_app="Web", first_device_type="Mac Desktop", first_browser="Chrome")
    row.update(kw)
    return row


def write_tables(spark, folder, train=(), test=(), sessions=(), countries=(), bkts=()):
    os.makedirs(folder, exist_ok=True)
    parts = {
        "train_users": (schemas.TRAIN_USERS, [tuple(r[c] for c in schemas.TRAIN_USERS.names) for r in train]),
        "test_users": (schemas.TEST_USERS, [tuple(r[c] for c in schemas.TEST_USERS.names) for r in test]),
        "web_sessions": (schemas.WEB_SESSIONS, list(sessions)),
        "countries": (schemas.COUNTRIES, list(countries)),
        "age_gender_bkts": (schemas.AGE_GENDER_BKTS, list(bkts)),
    }
    for name, (schema, rows) in parts.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def linked(source, folder, leave_out=()):
    """A new folder with links to the tables of ``source``, so that single ones can be replaced."""
    os.makedirs(folder)
    for name in set(os.listdir(source)) - set(leave_out):
        os.symlink(os.path.join(source, name), os.path.join(folder, name))
    return folder
