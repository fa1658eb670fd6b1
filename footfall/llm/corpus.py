"""Corpus table schemas and column expressions shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import apply_missing_settings
from footfall.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have the columns in ``SCHEMAS``. Extra columns are preserved."""
    return spark.read.parquet(table_path(data_dir, name))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a size.

    Each task holds several off-heap copies of a batch, and Spark's default allows batches of up to 64 MiB.
    """
    apply_missing_settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"})


def clean_text(column: str = "text") -> Column:
    """Normalize a text column, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a join key that identifies a document even if its ``doc_id`` is null or shared with a different text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that ``extra_cols`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_cols.items()],
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested by ``pack_row`` and add ``extra_cols``, overwriting columns with the same name."""
    row = F.col("row")
    for name in extra_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def url_host(url: Column) -> Column:
    """Extract the host after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(""),
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))
