"""Declared schemas of the app event export.

Reading with a declared schema (never inferring it) keeps every job's input
types fixed and lets Parquet read only the columns a job asks for.
"""

from pyspark.sql import types as T

PARAM_VALUE_TYPE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

PARAM_TYPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", PARAM_VALUE_TYPE),
    ]
)

# Parameters stay an array of structs, not a map: nothing guarantees unique
# keys and the order in which the app sent them matters.
PARAMS_TYPE = T.ArrayType(PARAM_TYPE)

# The event fields the reports read.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("shard_date", T.DateType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_params", PARAMS_TYPE),
    ]
)

DEVICE_TYPE = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("mobile_brand_name", T.StringType()),
        T.StructField("mobile_model_name", T.StringType()),
        T.StructField("operating_system_version", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

APP_INFO_TYPE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("version", T.StringType())]
)

GEO_TYPE = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("city", T.StringType())]
)

# Every column of the export, for whole-row checks such as duplicate detection.
EXPORT_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [
        T.StructField("event_previous_timestamp", T.LongType()),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("device", DEVICE_TYPE),
        T.StructField("app_info", APP_INFO_TYPE),
        T.StructField("geo", GEO_TYPE),
    ]
)

# The collector's log of upload batches.
RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("shard_date", T.DateType()),
        T.StructField("received_timestamp", T.LongType()),
    ]
)

LABEL_RULES_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("rule_set", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("match_text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("priority", T.IntegerType()),
    ]
)
