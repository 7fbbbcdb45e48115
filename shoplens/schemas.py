"""Declared schemas of the raw tables and of the typed action table."""

from pyspark.sql import types as T

USER_VISIT_ACTION = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
    T.StructField("action_seq", T.LongType()),
])

USER_INFO = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("gender", T.StringType()),
])

CITY_INFO = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

PRODUCT_INFO = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

ADS_LOG = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_BLACKLIST = T.StructType([
    T.StructField("userid", T.LongType()),
    T.StructField("added_at", T.TimestampType()),
])

REPORT_CONDITIONS = T.StructType([
    T.StructField("task_id", T.StringType()),
    T.StructField("condition_json", T.StringType()),
])

RAW_TABLES = {
    "user_visit_action": USER_VISIT_ACTION,
    "user_info": USER_INFO,
    "city_info": CITY_INFO,
    "product_info": PRODUCT_INFO,
    "ads_log": ADS_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "report_conditions": REPORT_CONDITIONS,
}

# The typed, de-duplicated action table written by the load job.
TYPED_ACTION = T.StructType([
    T.StructField("action_seq", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.LongType())),
    T.StructField("order_product_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_category_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    T.StructField("city_id", T.LongType()),
])

# A decoded ad click.
AD_CLICK = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("day", T.DateType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("userid", T.LongType()),
    T.StructField("adid", T.LongType()),
])
