"""Tests that BPE encoding matches tiktoken and that decoding restores the input exactly."""

import os

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    WORDS,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import assert_rows_equal
from viewcrest.llm.bpe import (
    DEFAULT_VOCABULARY,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from viewcrest.llm.perfect_hash import PerfectHash
from viewcrest.llm.pre_tokens import PATTERN, PreTokenizer

EDGE_CASE_TEXTS = st.text("'''   \n\tstrevmldS1²é́!\x1c\x85 　語😀\0", max_size=30)
PRE_TOKENIZER = PreTokenizer()


@pytest.fixture(
    scope="module", params=[DEFAULT_VOCABULARY, "byte_bpe_multi_50k.tiktoken"]
)
def codecs(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BytePairCodec.load(path), plain.load_tokenizer(request.param)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS | st.text(), min_size=1, max_size=6))
def test_pre_tokenizer_matches_regex(texts):
    pre_tokens, offsets = PRE_TOKENIZER.split(pa.array(texts))
    actual = [
        pre_tokens[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [
        [pre_token.encode() for pre_token in regex.findall(PATTERN, text)]
        for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        EDGE_CASE_TEXTS | st.text() | st.text("ab=", max_size=200),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codecs, texts):
    codec, reference = codecs
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(reference.encode_ordinary, texts))
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_fills_every_slot_and_rejects_unknown_keys(size):
    keys = pa.array(WORDS[:size], pa.large_binary())
    table = PerfectHash(keys)
    assert sorted(table.key_of_slot) == list(table.find(keys)) == list(range(size))
    assert set(table.find(pa.array(["", *WORDS[size:]], pa.large_binary()))) == {-1}


def test_edge_cases_and_long_pre_token_round_trip(spark):
    codec = BytePairCodec.load()
    reference = plain.load_tokenizer()
    rows = [*edge_case_documents(), (20, "<|endoftext|>"), (21, "ab" * 20_000)]
    encoded_df = encode_documents(
        with_colliding_columns(spark, rows, DOCUMENT_SCHEMA), codec
    )
    expected = [
        (i, reference.encode_ordinary(text or ""), (text or "").encode())
        for i, text in rows
    ]
    assert_rows_equal(
        decode_documents(encoded_df, codec).select("doc_id", "token_ids", "decoded"),
        expected,
    )


def test_decode_treats_null_list_as_empty_and_rejects_invalid_ids(codecs):
    codec, list_type = codecs[0], pa.list_(pa.int32())
    assert codec.decode(pa.array([None, []], list_type)).to_pylist() == [b"", b""]
    for invalid_id in (None, -1, len(codec.tokens)):
        with pytest.raises(ValueError, match="Token ids"):
            codec.decode(pa.array([[invalid_id]], list_type))


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec([b"a", b"b"])
