"""Test the corpus queries against Python references on sample tables, and on empty tables."""

import shutil
import struct
import zlib
from collections import Counter
from hashlib import sha256
from math import log10

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm import plain
from tests.llm.corpus import read_stored_rows
from tests.support import assert_rows_equal
from viewcrest import storage
from viewcrest.llm import queries
from viewcrest.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def documents(sample_dir):
    return read_stored_rows(sample_dir, "documents", "doc_id", "text")


def test_document_shards(spark, sample_dir, documents):
    result = queries.document_shards(spark, sample_dir).select("doc_id", "n_bytes")
    assert_rows_equal(
        result, [(doc_id, len(text.encode())) for doc_id, text in documents]
    )


def test_archived_pages(spark, sample_dir, tmp_path):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("sample")
    truncated_copies_sql = (
        "SELECT 300 - page_id, url, html[:page_id % 3 * 60] FROM sample"
    )
    connection.execute(
        f"CREATE TABLE pages AS FROM sample UNION ALL {truncated_copies_sql}"
    )
    connection.execute(f"COPY pages TO '{tmp_path}/pages.parquet'")
    expected = connection.sql(queries.ARCHIVED_PAGES_SQL)
    result = queries.archived_pages(spark, str(tmp_path))
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_near_duplicates(spark, sample_dir, documents):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        plain.reference_near_duplicate_clusters(documents),
    )


def test_document_secrets(spark, sample_dir, documents):
    def summarize_secrets(text):
        spans = plain.secrets(text)
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(serialized.encode()).hexdigest()
        return (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized,
        )

    expected = [(doc_id, *summarize_secrets(text)) for doc_id, text in documents]
    assert_rows_equal(queries.document_secrets(spark, sample_dir), expected)


def test_document_quality(spark, sample_dir, documents):
    quality_df = queries.document_quality(spark, sample_dir)
    expected = [(doc_id, *plain.compute_text_stats(text)) for doc_id, text in documents]
    assert_rows_equal(quality_df.drop("kept", "distance"), expected)
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    classified_rows = quality_df.filter("NOT base_failed").collect()
    confusion = Counter((labels.get(row.doc_id), row.kept) for row in classified_rows)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, False] > confusion[0, True]
    )


def test_document_tokens(spark, sample_dir, documents):
    def summarize_tokens(text, token_ids):
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    encode = plain.load_tokenizer().encode_ordinary
    expected = [
        (doc_id, *summarize_tokens(text, encode(text))) for doc_id, text in documents
    ]
    assert_rows_equal(queries.document_tokens(spark, sample_dir), expected)


def test_benchmark_contamination(spark, sample_dir, documents):
    items = dict(read_stored_rows(sample_dir, "benchmark", "item_id", "text"))
    texts = dict(documents)
    result = queries.benchmark_contamination(spark, sample_dir).collect()
    matches = {(row.doc_id, item_id) for row in result for item_id in row.item_ids}
    exact_matches = {
        (i, j) for i, text in documents for j, item in items.items() if item in text
    }
    assert len(result) == len(documents) and matches >= exact_matches != set()
    assert all(
        plain.matches(texts[i], [(j, items[j])]) for i, j in matches - exact_matches
    )


def test_repeated_passages(spark, sample_dir, documents):
    deduplicated = plain.without_repeats([text for _, text in documents], 200)
    sizes = [(doc_id, len(text.encode())) for doc_id, text in documents]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, size), (spans, kept_bytes) in zip(sizes, deduplicated)
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_document_perplexity(spark, sample_dir, documents):
    tokens = {
        doc_id: [*plain.split_lowercase_words(text), None] for doc_id, text in documents
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()

    def compute_unigram_stats(doc_tokens):
        base_score = sum(
            log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        return (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            base_score,
        )

    result = queries.document_perplexity(spark, sample_dir)
    expected = [
        (doc_id, doc_id in held_out, *compute_unigram_stats(doc_tokens))
        for doc_id, doc_tokens in tokens.items()
    ]
    assert_rows_equal(result.drop("score", "perplexity"), expected)
    base_score, score = (
        result.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert score > base_score


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.archived_pages,
        queries.near_duplicates,
        queries.document_secrets,
        queries.document_quality,
        queries.document_tokens,
        queries.benchmark_contamination,
        queries.repeated_passages,
        queries.document_perplexity,
    ],
)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents.parquet", "pages.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_handles_glob_characters_in_paths(
    spark, sample_dir, documents, tmp_path, monkeypatch
):
    folder = tmp_path / "corpus[v2]"
    folder.mkdir()
    for name in ("documents.parquet", "pages.parquet"):
        shutil.copy(f"{sample_dir}/{name}", folder)
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: str(tmp_path / "shared{a,b}*")
    )
    assert queries.document_shards(spark, str(folder)).count() == len(documents)
    pages_df = queries.archived_pages(spark, str(folder)).select("page_id")
    assert_rows_equal(pages_df, read_stored_rows(sample_dir, "pages", "page_id"))
    (folder / "ids[0].bin").write_bytes(struct.pack("<5H", 7, 8, 0, 9, 0))
    assert_rows_equal(
        count_tokens(spark, str(folder / "ids[0].bin"), 0).select("n_tokens"),
        [(2,), (1,)],
    )
