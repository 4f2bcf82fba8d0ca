"""Test per-document token counts in flat token files, regardless of block boundaries."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from viewcrest.llm.token_counts import count_tokens

EOS_TOKEN = 0x0102

# When adjacent, these two token IDs contain the EOS byte sequence at an unaligned offset.
FALSE_EOS_TOKENS = [0x0200, 0x0001]
TOKEN_FILES = {
    "plain.bin": [
        5,
        EOS_TOKEN,
        EOS_TOKEN,
        *FALSE_EOS_TOKENS * 20,
        EOS_TOKEN,
        7,
        7,
        EOS_TOKEN,
    ],
    "with tail.bin": [EOS_TOKEN, 1, 2, EOS_TOKEN, *[9] * 11],
    "unseparated.bin": [3] * 17,
    "nested/empty.bin": [],
    "nested/random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN, 0, 1, 2, 3, 65535], 500)
    .tolist(),
}


def expected_documents(file_name, tokens):
    start, doc_index = 0, 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("block_tokens", "dtype"), [(1, "<u2"), (4, ">u4"), (10_000, "<u2")]
)
def test_counts_documents_across_block_boundaries(spark, tmp_path, block_tokens, dtype):
    (tmp_path / "nested").mkdir()
    for name, tokens in TOKEN_FILES.items():
        np.array(tokens, dtype).tofile(tmp_path / name)
    actual = count_tokens(
        spark, str(tmp_path), EOS_TOKEN, dtype, block_tokens
    ).collect()
    expected = [
        row
        for name, tokens in TOKEN_FILES.items()
        for row in expected_documents(Path(name).name, tokens)
    ]
    assert sorted((Path(row.file).name, *row[1:]) for row in actual) == sorted(expected)


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN).collect() == []


def test_rejects_truncated_file_and_out_of_range_eos_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"odd")
    with pytest.raises(PythonException, match="middle of a token"):
        count_tokens(spark, str(tmp_path), EOS_TOKEN)
    with pytest.raises(ValueError, match="cannot hold"):
        count_tokens(spark, str(tmp_path), 70_000)
