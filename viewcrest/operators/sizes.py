"""Estimate DataFrame sizes to decide whether a broadcast is safe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Maximum uncompressed size of a broadcast lookup table.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_BYTES_PER_ROW = 64
_BYTES_PER_VALUE = 8


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether `lookup_df` is small enough to broadcast.

    Runs a Spark job to measure the table, because file size is a poor predictor of in-memory size.
    A negative `spark.sql.autoBroadcastJoinThreshold` disables broadcasting here too.
    """
    if lookup_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-"):
        return False
    return estimate_size_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` as a hash table, including nested values."""
    column_sizes = (
        _estimate_value_bytes(df[i], field.dataType)
        for i, field in enumerate(df.schema)
    )
    return df.agg(F.sum(sum(column_sizes, lit(_BYTES_PER_ROW)))).first()[0] or 0


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    zero = lit(0).cast("long")
    match kind:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                zero,
            )
        case ArrayType():
            payload_bytes = aggregate(
                value,
                zero,
                lambda acc, element: acc
                + _estimate_value_bytes(element, kind.elementType),
            )
        case MapType():
            key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(kind.keyType))
            payload_bytes = key_bytes + _estimate_value_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case _:
            payload_bytes = zero
    return coalesce(payload_bytes, zero) + _BYTES_PER_VALUE
