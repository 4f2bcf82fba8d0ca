"""Test that extendible hashing keeps shards within the size limit and splits only oversized buckets."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df, get_physical_plan
from viewcrest.llm.sharding import assign_shards, write_shards

SHARD_LIMIT = 2000
REGULAR_DOCS = [(n, random_text(n, 5 + n % 40)) for n in range(100, 400)]


def assert_valid_shards(assigned_rows, shards_df):
    leaf_sizes = defaultdict(list)
    ancestor_sizes = defaultdict(list)
    for row in assigned_rows:
        size = len((row.text or "").encode())
        leaf_sizes[row.shard].append(size)
        for levels_up in range(1, row.shard.bit_length()):
            ancestor_sizes[row.shard >> levels_up].append(size)
    assert not leaf_sizes.keys() & ancestor_sizes.keys()
    assert all(
        sum(sizes) <= SHARD_LIMIT or len(sizes) == 1 for sizes in leaf_sizes.values()
    )
    assert all(
        sum(sizes) > SHARD_LIMIT and len(sizes) > 1 for sizes in ancestor_sizes.values()
    )
    assert_rows_equal(
        shards_df,
        [(n, n.bit_length() - 1, len(s), sum(s)) for n, s in leaf_sizes.items()],
    )


def test_splits_edge_cases_and_skewed_keys_to_fit_size_limit(spark):
    skewed_rows = [(5, random_text("same", 30))] * 150 + [
        (None, random_text(n, 30)) for n in range(150)
    ]
    rows = REGULAR_DOCS + skewed_rows + edge_case_documents()
    docs_df = with_colliding_columns(spark, rows, DOCUMENT_SCHEMA)
    assigned_df, shards_df = assign_shards(docs_df.repartition(5), SHARD_LIMIT)
    assigned_rows = assigned_df.collect()
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    assert Counter(row[:2] for row in assigned_rows) == Counter(rows)
    assert_valid_shards(assigned_rows, shards_df)
    assert "Python" not in get_physical_plan(
        assigned_df
    ) and "Arrow" not in get_physical_plan(assigned_df)


def test_adding_documents_only_splits_shards_regardless_of_row_order(spark):
    before_df, _ = assign_shards(
        create_df(spark, REGULAR_DOCS[:250], DOCUMENT_SCHEMA), SHARD_LIMIT
    )
    after_df, _ = assign_shards(
        create_df(spark, REGULAR_DOCS[::-1], DOCUMENT_SCHEMA).repartition(3),
        SHARD_LIMIT,
    )
    prefixes = {row.doc_id: bin(row.shard) for row in after_df.collect()}
    pairs = [(bin(row.shard), prefixes[row.doc_id]) for row in before_df.collect()]
    assert all(new.startswith(old) for old, new in pairs)
    assert sum(old == new for old, new in pairs) > len(pairs) / 2


def test_writes_one_file_per_shard_and_never_overwrites(spark, tmp_path):
    docs_df = create_df(spark, REGULAR_DOCS[:80], DOCUMENT_SCHEMA)
    written_df = write_shards(docs_df, str(tmp_path), SHARD_LIMIT)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.drop("shard"), REGULAR_DOCS[:80])
    assert_valid_shards(written_df.collect(), shards_df)
    assert len(written_df.inputFiles()) == shards_df.count() > 1
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs_df, str(tmp_path), SHARD_LIMIT)
