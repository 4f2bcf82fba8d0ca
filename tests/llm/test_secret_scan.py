"""Test the secret scanner's automata against Python's `re` module. All credentials are fake."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import assert_rows_equal
from viewcrest.llm.automata import compile_matcher, compile_start_finder
from viewcrest.llm.secret_scan import (
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)

SCANNER = SecretScanner(RULES)
FRAGMENTS = (
    *(
        "token",
        "ToKeN",
        "pass",
        "word",
        "wd",
        "api",
        "_",
        "key",
        "ſecret",
        "secret",
        "AKIA",
    ),
    *("=", ":", " ", "'", '"', "\n", "é", "😀", "abc", "0123456789ab", "ABCDEF12"),
)
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\x63"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds(
        "(?:{}){}".format,
        inner,
        st.sampled_from(["?", "*", "+", "{2}", "{2,}", "{0,2}"]),
    ),
    max_leaves=5,
)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=12))
def test_base_rule_spans_match_regex_reference(texts):
    assert SCANNER.scan(pa.array(texts)) == list(map(plain.secrets, texts))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(PATTERNS, st.text("abc", max_size=6))
def test_automata_find_all_match_starts_and_longest_match(pattern, text):
    finder = compile_start_finder([pattern])
    matcher = compile_matcher(pattern)
    is_match_start = finder.accepts[
        finder.states(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    ]
    for start in range(len(text)):
        candidate_ends = range(start, len(text) + 1)
        match_ends = [
            end for end in candidate_ends if re.fullmatch(pattern, text[start:end])
        ]
        assert is_match_start[start] == bool(match_ends)
        assert matcher.longest_match(text.encode(), start) == max(
            match_ends, default=start
        )


def test_automata_are_minimal():
    # The textbook minimal DFA has four states; the fifth is the dead state.
    assert (
        len(compile_matcher("(a|b)*abb").transitions)
        == len(compile_matcher("(a*b*)*ab{2}").transitions)
        == 5
    )


@pytest.mark.parametrize(
    "text",
    [
        "token=token = abcdefgh",
        "token==abcde",
        f"é password{' ' * 3000}={' ' * 3000}abcdef",
        f"{'x' * 500} {'0a' * 5000}",
        f"AKIA{'A' * 15} AKIAAKIA{'7' * 12}",
    ],
    ids=[
        "short match hides the next",
        "equals in value",
        "long lead",
        "long value",
        "access",
    ],
)
def test_edge_cases_match_regex_reference(text):
    assert SCANNER.scan(pa.array([text])) == [plain.secrets(text)]


def test_additional_rules_detect_secrets():
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADEUP==\n-----END TEST PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 20,
        "stripe": "sk_live_" + "X" * 24,
        "jwt": f"eyJ{'X' * 10}.eyJ{'X' * 10}.{'X' * 10}",
        "bearer": "Bearer " + "X" * 24,
        "url_password": "://user:madeup@",
    }
    actual = SCANNER.scan(pa.array([f"é {secret} é" for secret in examples.values()]))
    assert actual == [[(kind, 2, 2 + len(secret))] for kind, secret in examples.items()]


@pytest.mark.parametrize(
    "value", ["^a", "a+?", "(?=a)", r"(a)\1", r"\ba", "(a", "a)", "é", "a*"]
)
def test_rejects_unsupported_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("kind", value)])


def test_scans_edge_cases_without_matching_across_documents(spark):
    rows = [
        *edge_case_documents(),
        (20, "a token="),
        (21, "abcdefgh"),
        (22, f"😀 token={'0' * 30}"),
    ]
    actual = find_secrets(
        with_colliding_columns(spark, rows, DOCUMENT_SCHEMA).coalesce(1)
    ).collect()
    assert [(row.doc_id, row.secrets) for row in actual] == [
        (i, plain.secrets(t)) for i, t in rows
    ]


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.range(1).select(
        lit(b"\xff token=abcdef").cast("string").alias("text")
    )
    assert find_secrets(docs_df).select("secrets").first()[0] == [("assign", 2, 14)]


def test_redaction_changes_only_secrets(spark):
    schema = f"{DOCUMENT_SCHEMA}, n_chars long"
    clean_rows = [(*row, 99) for row in edge_case_documents()]
    secret_row = (20, f"token={'0' * 30} é AKIA{'Z' * 16}.", 60)
    redacted_row = (20, "[REDACTED] é [REDACTED].", 24)
    result = redact_secrets(
        with_colliding_columns(spark, [*clean_rows, secret_row], schema)
    )
    expected = with_colliding_columns(spark, [*clean_rows, redacted_row], schema)
    assert result.dtypes == expected.dtypes
    assert_rows_equal(result, expected.collect())
