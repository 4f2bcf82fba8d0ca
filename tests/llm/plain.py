"""Brute-force Python reference implementations of the corpus operators."""

import base64
import os
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import regex
import tiktoken

from viewcrest.llm.bpe import DEFAULT_VOCABULARY
from viewcrest.llm.pre_tokens import PATTERN

# Maps each base secret type to (pattern, capture group to check, minimum group length).
_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").encode().lower().decode())


def shingles(text):
    tokens = split_lowercase_words(text)
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_near_duplicate_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        smaller, larger = sorted((shingle_sets[i], shingle_sets[j]), key=len)
        if smaller and 4 * len(smaller) >= 3 * len(larger) and labels[i] != labels[j]:
            n_shared = len(smaller & larger)
            if 4 * n_shared >= 3 * (len(smaller) + len(larger) - n_shared):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return [
        (
            doc_id,
            len(shingle_set),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def secrets(text):
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def load_tokenizer(name=DEFAULT_VOCABULARY):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def min_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def matches(text, items):
    def tokenize(raw_text):
        return regex.findall(r"[\p{L}\p{N}]+", (raw_text or "").lower())

    eligible_items = [
        (item_id, tokenize(item)) for item_id, item in items if len(tokenize(item)) >= 8
    ]
    distances = (
        (item_id, min_edit_distance(item, tokenize(text)), len(item))
        for item_id, item in eligible_items
    )
    return [
        (item_id, n_edits)
        for item_id, n_edits, length in distances
        if 5 * n_edits <= length
    ]


def without_repeats(texts, window):
    """Remove repeated substrings, yielding the removed spans and remaining bytes of each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window]
        for data in encoded_texts
        for i in range(len(data) - window + 1)
    )
    for data in encoded_texts:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
