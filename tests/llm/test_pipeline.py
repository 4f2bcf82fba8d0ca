"""End-to-end pipeline tests. The low-quality text, benchmark leak and credential are synthetic."""

from hashlib import sha256

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    SOURCED_DOCUMENT_SCHEMA,
    apply_random_edits,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, create_df

BENCHMARK_TEXT = random_text("item", 25)


def write_input_tables(spark, data_dir, rows):
    with_colliding_columns(spark, rows, SOURCED_DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = create_df(spark, [(1, BENCHMARK_TEXT)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_in_sequence(spark, tmp_path):
    clean_rows = [(i, random_text(i, 200)) for i in range(10, 30)]
    clean_rows += [
        (None, random_text("unnamed", 90)),
        (31, random_text("long", 20_000)),
        (32, random_text("tail", 52)),
    ]
    dropped_rows = [
        (1, None),
        (2, ""),
        (3, random_text("junk", 90).replace(" ", " ### ")),
        (4, random_text("tail", 49)),
        clean_rows[0],
        (40, apply_random_edits(clean_rows[1][1], 1, 0)),
        (41, f"{random_text('leak', 80)} {apply_random_edits(BENCHMARK_TEXT, 2, 0)}"),
    ]
    row_with_secret = (50, f"{random_text('secret', 150)} password=madeup1")
    rows = [(*row, "aa", None) for row in (*clean_rows, *dropped_rows, row_with_secret)]
    result = corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, rows))

    encode = plain.load_tokenizer().encode_ordinary
    retained_rows = [*clean_rows, (50, f"{random_text('secret', 150)} [REDACTED]")]
    expected = [
        (i, encode(text), sha256(text.encode()).hexdigest())
        for i, text in retained_rows
    ]
    assert_rows_equal(result.select("doc_id", "token_ids", "decoded_sha256"), expected)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
