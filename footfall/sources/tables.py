"""Schemas and readers for stored tables. Each is a file or directory named ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from footfall.settings import MAX_FILES_PER_TRIGGER
from footfall.storage.files import Location

# ``seq`` increases in arrival order and ``ts_s`` is the event time in epoch seconds.
SCHEMAS = {
    "behavior_events": (
        "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts_s bigint"
    ),
    "behavior_lines": "seq bigint, file_name string, line string",
    "behavior_topic": (
        "topic string, partition_no int, msg_offset bigint, appended_at timestamp, "
        "msg_key binary, msg_value binary"
    ),
    "access_lines": "seq bigint, line string",
    "text_feed": "seq bigint, received_at timestamp, line string",
    "member_lines": "seq bigint, line string",
    "member_cities": "user_id bigint, city string",
    "categories": "category_id bigint, parent_id bigint, category_name string",
    "item_feedback": (
        "seq bigint, user_id bigint, item_id bigint, category_id bigint, kind string, rating int, "
        "tags array<string>, ts_s bigint"
    ),
    "login_events": "seq bigint, user_id bigint, ip string, device string, outcome string, ts_s bigint",
    "order_events": (
        "seq bigint, order_id bigint, event_type string, user_id bigint, item_id bigint, "
        "amount_cents bigint, ts_s bigint, reviewed_fake boolean"
    ),
    "promo_events": (
        "seq bigint, user_id bigint, channel string, behavior string, ad_id bigint, page_url string, "
        "ts_s bigint"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream Parquet files from ``path`` using the schema of table ``name``."""
    if Location(spark, path).is_file():
        # The file stream source only accepts a directory or glob, so rewrite the file path as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return create_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that applies the session's ``maxFilesPerTrigger`` limit, if set."""
    max_files = MAX_FILES_PER_TRIGGER.of(spark)
    return (
        spark.readStream.option("maxFilesPerTrigger", max_files)
        if max_files
        else spark.readStream
    )
