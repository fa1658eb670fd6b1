"""Helpers for testing the corpus operators on small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.definitions import load_sql
from footfall.llm.corpus import SCHEMAS
from footfall.sources.tables import table_path
from footfall.storage.scratch import materialize

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key digest group count size host features raw probability fit message hidden _salt".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def create_stored_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from the rows and materialize it as two files."""
    return materialize(
        spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_stored_df(spark, rows, "doc_id bigint, text string")


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, a column with a dotted name, and a map column, which Spark cannot hash."""
    extra_columns = [
        F.lit(f"own {name}").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"]
    ]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("attributes")
    )


def assert_conflicting_columns_preserved(
    result: DataFrame, *replaced_columns: str
) -> None:
    row = result.first()
    assert all(
        row[name] == f"own {name}"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in replaced_columns
    )
    assert row["attributes"] == {"k": 1}
    assert len(set(result.columns)) == len(result.columns)


def get_reference_rows(name: str, data_dir: str) -> list[tuple]:
    """Run the reference SQL for ``name`` in DuckDB on the corpus tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(load_sql(name)).fetchall()
