"""Clean and tokenize raw documents to produce training-ready token IDs.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage reads the full output of the previous one. All stages except the last preserve their
input columns, regardless of column names. Rows with a null ID, language or source are processed
like any other document, and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from viewcrest.llm.bpe import BytePairCodec
from viewcrest.llm.decontamination import drop_contaminated
from viewcrest.llm.near_duplicates import drop_near_duplicates
from viewcrest.llm.quality import drop_low_quality
from viewcrest.llm.queries import read_corpus_table, round_trip_tokens
from viewcrest.llm.secret_scan import redact_secrets
from viewcrest.session import create_session
from viewcrest.storage import materialize, workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlier documents. Null and empty texts count as short."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (lowest ID). Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, keeping all rows and leaving other text unchanged."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, then decode it to compute an audit digest. Null texts yield no tokens."""
    return round_trip_tokens(docs, BytePairCodec.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    *cleaning_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for name, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
