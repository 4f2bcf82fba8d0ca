"""Explicit schemas and shared column groups. The library never uses schema inference.

All timestamps are timezone-naive and represent UTC. A page is identified by its exact domain code
and title.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
COUNT = LongType()
TIME = TimestampNTZType()
DAY = DateType()
BUCKET = IntegerType()
RANK = IntegerType()
FLAG = BooleanType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with `columns` appended to `schema`."""
    return StructType([*schema, *record(**columns)])


PAGE_KEY = ("domain_code", "page_title")
RANKING_KEY = ("view_hour", "domain_code")
VIEW_COLUMNS = ("view_hour", "domain_code", "page_title", "count_views")

# The page and ranking keys, reordered for sorting. Spark compares the first sort key much faster
# than the others, and within a task title has the highest cardinality and hour the lowest.
BY_PAGE = ("page_title", "domain_code")
DOMAIN_HOUR_KEY = ("domain_code", "view_hour")

# Text file schemas: one for the blacklist, one shared by the hourly dumps and published report.
PAGE_SCHEMA = record(domain_code=TEXT, page_title=TEXT)
PAGE_VIEW_SCHEMA = record(domain_code=TEXT, page_title=TEXT, count_views=COUNT)

HOURLY_VIEW_SCHEMA = record(
    view_hour=TIME, domain_code=TEXT, page_title=TEXT, count_views=COUNT
)
INGESTED_VIEW_SCHEMA = extend_schema(HOURLY_VIEW_SCHEMA, arrived_at=TIME)
REPORT_SCHEMA = record(
    datetime=TEXT, domain_code=TEXT, page_title=TEXT, count_views=COUNT
)

TABLE_SCHEMAS = {
    "page_views": INGESTED_VIEW_SCHEMA,
    "restated_views": extend_schema(HOURLY_VIEW_SCHEMA, delivered_at=TIME),
    "dump_lines": record(file_name=TEXT, line_no=COUNT, line_text=TEXT),
    "blacklist": PAGE_SCHEMA,
    "blacklist_edits": record(
        edit_id=COUNT, edited_at=TIME, edit_kind=TEXT, domain_code=TEXT, page_title=TEXT
    ),
    "run_requests": record(
        request_id=COUNT,
        submitted_at=TIME,
        start_date=TEXT,
        end_date=TEXT,
        bucket_name=TEXT,
    ),
    "output_listing": record(
        bucket_name=TEXT, object_key=TEXT, size_bytes=COUNT, modified_at=TIME
    ),
    "source_files": record(file_name=TEXT, folder=TEXT, published_at=TIME),
}
