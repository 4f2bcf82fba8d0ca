"""Merge-on-read tables, stored as layers, in which any batch may update any key."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from viewcrest.schemas import COUNT, extend_schema
from viewcrest.sinks.table import BatchMetadata, PartitionedTable, Transform

# Number of layers compacted into one layer of the next level. Changing it requires a table rebuild.
FAN_IN = 16


class LayeredTable:
    """A merge-on-read table that reduces all merged batches with `combine`.

    `combine` must be associative and commutative. Each batch is reduced and written to its own
    `layer=N` partition, so a typical merge reads and rewrites no existing rows. Compaction is
    tiered: every 16th batch is compacted with the 15 preceding layers, every 256th also with the
    15 previously compacted layers, and so on. This keeps write and read amplification low.
    """

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType, combine: Transform
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.combine = combine
        self._layers = PartitionedTable(
            spark,
            location,
            extend_schema(schema, layer=COUNT),
            "layer",
            compression="zstd",
        )

    def applied_batches(self) -> dict[str, int]:
        """Return the record count of each applied batch, keyed by batch ID. For writers only."""
        return self._layers.applied_batches()

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        return self.combine(self._layers.read().drop("layer")).select(
            *self.schema.names
        )

    def merge(self, df: DataFrame, batch: BatchMetadata | None = None) -> None:
        """Upsert `df`. The write is idempotent if `batch` is given."""
        sequence_num, level = len(self.applied_batches()) + 1, 0
        while sequence_num % FAN_IN == 0:
            sequence_num, level = sequence_num // FAN_IN, level + 1
        lower_layers = [str(layer) for layer in range(level * FAN_IN)]

        def compact_layers(lower_layers_df: DataFrame) -> DataFrame:
            union_df = lower_layers_df.drop("layer").unionByName(
                df.select(*self.schema.names)
            )
            return self.combine(union_df).withColumn(
                "layer", lit(level * FAN_IN + sequence_num % FAN_IN)
            )

        self._layers.update(
            lower_layers, compact_layers, batch or BatchMetadata(uuid.uuid4().hex)
        )
