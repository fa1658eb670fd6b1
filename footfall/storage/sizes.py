"""Estimate the in-memory size of a DataFrame, for which on-disk size is a poor proxy."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Each value occupies one word in a row. Strings, binary values and collections add a variable-length payload.
WORD_BYTES = 8


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    return F.coalesce(
        F.sum(
            _record_bytes(
                (quoted_col(field.name), field.dataType) for field in df.schema
            )
        ),
        F.lit(0),
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _record_bytes(fields: Iterable[tuple[Column, DataType]]) -> Column:
    payload_sizes = [_content_bytes(column, data_type) for column, data_type in fields]
    fixed_size = F.lit(WORD_BYTES * (len(payload_sizes) + 1)).cast("bigint")
    return sum(
        (F.coalesce(size, F.lit(0)) for size in payload_sizes if size is not None),
        fixed_size,
    )


def _content_bytes(column: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.octet_length(column)
    if isinstance(data_type, StructType):
        return _record_bytes(
            (column[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _content_bytes(F.map_keys(column), keys_type) + _content_bytes(
            F.map_values(column), values_type
        )
    if isinstance(data_type, ArrayType):
        fixed_size = F.array_size(column).cast("bigint") * WORD_BYTES
        element_type = data_type.elementType
        if _content_bytes(column[0], element_type) is None:
            return fixed_size
        return F.aggregate(
            column,
            fixed_size,
            lambda acc, x: acc + F.coalesce(_content_bytes(x, element_type), F.lit(0)),
        )
    return None
