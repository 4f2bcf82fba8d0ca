"""Column expressions shared by the operators, and their bridge to functions over Arrow arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewcrest.llm.arrays import slice_by_size

# The columns of a batch of rows, by name: Arrow arrays, NumPy arrays or lists.
ColumnBatch = Mapping[str, Iterable]


def sanitize_text(name: str = "text") -> Column:
    """A text column as valid UTF-8, with null read as empty."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def pack_document() -> Column:
    """All columns as one struct `document`, where their names cannot clash with working columns."""
    return struct("*").alias("document")


def ceil_div(amount: Column, unit: int) -> Column:
    """How many portions of at most `unit` an amount needs."""
    return ceil(amount / unit)


def compute_columns(
    function: Callable[[pa.Array], ColumnBatch], values: Column, fields: str
) -> Column:
    """The columns that `function` computes, one row per value, as an item for `select`.

    `fields` declares them in DDL. The function sees a few megabytes of values at a time, and runs
    once per value whatever filters or projections follow.
    """
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_size(batch):
                yield _to_record_batch(
                    function(batch[part]), arrow_schema
                ).to_struct_array()

    return inline(array(arrow_udf(apply, schema)(values)))


def with_computed_columns(
    rows: DataFrame,
    function: Callable[[pa.Array], ColumnBatch],
    values: Column,
    fields: str,
) -> DataFrame:
    """`rows` with the `computed` columns, which replace any of the same names."""
    others = rows.drop(*StructType.fromDDL(fields).names)
    return others.select("*", compute_columns(function, values, fields))


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnBatch]],
    fields: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns, which get the declared types."""
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        )

    return rows.mapInArrow(apply, schema)


def _to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[part.name], part.type) for part in schema], schema
    )
