"""Declared schemas of the input tables.

Inputs are always read with these schemas: no type inference, so a changed
export fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Account attributes shared by the training and scoring exports, in export order.
USER_FIELDS = (
    ("id", StringType()),
    ("date_account_created", StringType()),
    ("timestamp_first_active", LongType()),
    ("date_first_booking", StringType()),
    ("gender", StringType()),
    ("age", DoubleType()),
    ("signup_method", StringType()),
    ("signup_flow", IntegerType()),
    ("language", StringType()),
    ("affiliate_channel", StringType()),
    ("affiliate_provider", StringType()),
    ("first_affiliate_tracked", StringType()),
    ("signup_app", StringType()),
    ("first_device_type", StringType()),
    ("first_browser", StringType()),
)
LABEL = "country_destination"

TEST_USERS = _schema(*USER_FIELDS)
TRAIN_USERS = _schema(*USER_FIELDS, (LABEL, StringType()))

WEB_SESSIONS = _schema(
    ("user_id", StringType()),
    ("action", StringType()),
    ("action_type", StringType()),
    ("action_detail", StringType()),
    ("device_type", StringType()),
    ("secs_elapsed", DoubleType()),
)

TIMED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("user_id", StringType()),
    ("requested_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    ("action", StringType()),
    ("device_type", StringType()),
)

COUNTRIES = _schema(
    ("country_destination", StringType()),
    ("lat_destination", DoubleType()),
    ("lng_destination", DoubleType()),
    ("distance_km", DoubleType()),
    ("destination_km2", DoubleType()),
    ("destination_language", StringType()),
    ("language_levenshtein_distance", DoubleType()),
)

AGE_GENDER_BKTS = _schema(
    ("age_bucket", StringType()),
    ("country_destination", StringType()),
    ("gender", StringType()),
    ("population_in_thousands", DoubleType()),
    ("year", DoubleType()),
)

TABLES = {
    "train_users": TRAIN_USERS,
    "test_users": TEST_USERS,
    "web_sessions": WEB_SESSIONS,
    "timed_requests": TIMED_REQUESTS,
    "countries": COUNTRIES,
    "age_gender_bkts": AGE_GENDER_BKTS,
}

# The ten categorical account attributes, in encoding order. Order matters:
# when two attributes produce the same short feature name, the later one owns it.
CATEGORICAL = (
    "gender", "signup_method", "signup_flow", "language", "affiliate_channel",
    "affiliate_provider", "first_affiliate_tracked", "signup_app",
    "first_device_type", "first_browser",
)

# Session columns that are count-encoded per user, in encoding order.
COUNTED = ("action", "action_type", "action_detail")

# Session text columns; a missing value reads as NOT_PROVIDED where counted.
SESSION_TEXT = ("user_id", "action", "action_type", "action_detail", "device_type")
NOT_PROVIDED = "not provided"

