"""Queries that run the corpus operators on the standard tables, each taking `(spark, data_dir)`.

Each query returns one row per document or page. When an operator outputs a text, a list of ids or a
file, the query reports its size and digest so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    substring,
    transform,
)

from viewcrest.llm.bpe import BytePairCodec, encode_and_decode
from viewcrest.llm.class_model import score_documents, train_class_model
from viewcrest.llm.columns import sanitize_text
from viewcrest.llm.decontamination import find_contamination
from viewcrest.llm.near_duplicates import cluster_near_duplicates
from viewcrest.llm.quality import assess_quality
from viewcrest.llm.repeated_spans import remove_repeated_spans
from viewcrest.llm.secret_scan import find_secrets
from viewcrest.llm.sharding import write_shards
from viewcrest.llm.warc import read_warc, resolve_revisits, write_warc
from viewcrest.storage import escaped, materialize, create_scratch_path

BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table, including any extra columns."""
    return spark.read.parquet(f"{escaped(data_dir)}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment."""
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir), create_scratch_path(spark, "shards")
    )
    return sharded_df.select(
        "doc_id",
        "shard",
        substring(F.bin("shard"), 2, 64).alias("hash_prefix"),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *, payload_bytes >= 100 AND row_number() OVER copies > 1 AS revisits,
           first_value(page_id) OVER copies AS first_id
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM ranked
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive, read it back and return each record's metadata."""
    archive_path = create_scratch_path(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_path)
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_warc(spark, archive_path).withColumns(payload_cols)
    metadata_df = records.select("page_id", *payload_cols, "record_type", "response_id")
    return resolve_revisits(materialize(metadata_df, "records"), *payload_cols).drop(
        "response_id"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of suspected credentials in each document, with counts per base kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its fixed-rule and outlier check results."""
    quality_df = assess_quality(read_corpus_table(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip_tokens(
        read_corpus_table(spark, data_dir), BytePairCodec.load()
    ).drop("token_ids")


def round_trip_tokens(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each document's `token_ids`, `n_tokens` and digests of the ids and decoded text."""
    return encode_and_decode(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched items and minimum edit distance."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        col("matches.item_id").alias("item_ids"),
        array_min("matches.edits").alias("min_edits"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span and byte counts, and a digest of the remaining text."""
    return remove_repeated_spans(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class model trained on a 6/7 split that includes null ids."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
