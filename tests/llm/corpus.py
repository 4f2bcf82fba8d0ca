"""Helpers for building small test corpora. All texts and credentials are synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string"

_SYLLABLES = "ka lo mi ne su ta ri vo be du fé ßa".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)]

# Names that the operators use for output or intermediate columns.
COLLIDING_COLUMNS = (
    "row document digest copy key count shard bucket address identity n_bytes kept group distance "
    "fingerprint words matches found secrets redacted token_ids decoded range payload score _slice"
).split()


def random_text(seed, n_words):
    """Generate a text of random words that is deterministic for a given seed."""
    return " ".join(Random(seed).choices(WORDS, k=n_words))


def apply_random_edits(text, n_edits, seed):
    """Apply random word substitutions, deletions and insertions to a text."""
    rng, words = Random(seed), text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        words[position : position + n_removed] = rng.choices(WORDS, k=n_added)
    return " ".join(words)


def edge_case_documents():
    """Return rows covering nulls, blanks, duplicate rows and IDs, Unicode and a very long text."""
    duplicate_row = (7, random_text("twice", 70))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, "Ünï cödé 😀 \x1c \x85 \0 日本語 it's\n\nİ  end "),
        duplicate_row,
        duplicate_row,
        (8, random_text("first", 60)),
        (8, random_text("second", 60)),
        (None, random_text("unnamed", 60)),
        (None, None),
        (-(2**63), random_text("long", 40_000)),
    ]


def with_colliding_columns(spark, rows, schema):
    """Create a DataFrame with extra zero-filled columns to test for column name collisions."""
    extra_schema = ", ".join(
        f"`{name}` int" for name in (*COLLIDING_COLUMNS, "dotted.name")
    )
    return create_df(
        spark,
        [(*row, *[0] * (len(COLLIDING_COLUMNS) + 1)) for row in rows],
        f"{schema}, {extra_schema}",
    )


def read_stored_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
