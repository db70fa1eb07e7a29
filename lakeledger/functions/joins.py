"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest estimated size of a side broadcast to every task. Above it the join falls back to a
# shuffle join, which adaptive execution splits further for skewed keys.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Assumed width of a text value, for the estimate.
TEXT_BYTES = 48


def estimated_row_bytes(schema: T.StructType) -> int:
    """A generous estimate of one row's size in memory for the given layout."""
    size = 16
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, (T.StringType, T.BinaryType)):
            size += TEXT_BYTES
        elif isinstance(dtype, T.StructType):
            size += estimated_row_bytes(dtype)
        elif isinstance(dtype, (T.ArrayType, T.MapType)):
            size += 8 * TEXT_BYTES
        elif isinstance(dtype, T.DecimalType) and dtype.precision > 18:
            size += 16
        else:
            size += 8
    return size


def broadcast_if_small(df: DataFrame, row_bound: int | None = None, limit_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is within ``limit_bytes``.

    ``row_bound`` is an upper bound on ``df``'s rows that is cheaper to know than ``df`` itself
    (for example the row count of the table it is parsed from); without it ``df`` is counted.
    The estimate is the bound times ``estimated_row_bytes``; otherwise ``df`` is returned as
    it is and Spark plans a shuffle join.
    """
    bound = row_bound if row_bound is not None else df.count()
    return F.broadcast(df) if bound * estimated_row_bytes(df.schema) <= limit_bytes else df
