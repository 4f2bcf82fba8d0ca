"""Reader for quoted, delimited text files exchanged with other tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewcrest.storage import escaped

CsvOptions = Mapping[str, str | bool | int]

# Space-separated with no header. The remaining options ensure that every value except the empty
# string survives a write/read round trip.
DEFAULT_CSV_OPTIONS: CsvOptions = {
    "sep": " ",
    "header": False,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_delimited(
    spark: SparkSession,
    location: str,
    schema: StructType,
    options: CsvOptions | None = None,
) -> DataFrame:
    """Read plain or compressed delimited files. Fields that fail to parse become null.

    `options` are Spark CSV reader options that override the defaults. Quoted values may span lines,
    so each file is read by one task; pass `multiLine=False` to split large uncompressed files.
    """
    reader_options = {
        **DEFAULT_CSV_OPTIONS,
        "mode": "PERMISSIVE",
        "multiLine": True,
        **(options or {}),
    }
    return spark.read.schema(schema).options(**reader_options).csv(escaped(location))
