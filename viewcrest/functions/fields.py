"""Parse space-delimited lines into typed columns.

The dumps are not CSV: quotes, backslashes and a leading # are part of a title, and nothing is
trimmed. A malformed field becomes null without dropping the line or failing the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, ltrim, nullif, split, when
from pyspark.sql.types import DataType, IntegralType, StructType

SEPARATOR = " "


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return ltrim(line) == ""


def split_fields(line: Column, schema: StructType) -> Column:
    """Split a line on spaces into one element per `schema` field, plus any unsplit remainder."""
    return split(line, SEPARATOR, len(schema) + 1)


def get_field_text(fields: Column, index: int) -> Column:
    """Return the raw string at `index`, or null if it is missing or empty."""
    return nullif(get(fields, index), lit(""))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Return one typed column per `schema` field, ignoring any extra fields."""
    return [
        _cast_field(get_field_text(fields, index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _cast_field(text: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        # A plain cast would also accept digits surrounded by tabs or control characters.
        return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))
    return text.try_cast(kind)
