"""Detect and redact credentials using a single automaton for all rules.

One pass over the bytes of a batch finds the match start positions for every rule, at a cost
independent of the number of rules. Only the matched bytes are rescanned to find the end positions.
The job requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length, when

from viewcrest.llm.arrays import to_byte_buffer
from viewcrest.llm.automata import SEPARATOR, compile_matcher, compile_start_finder
from viewcrest.llm.columns import (
    ColumnBatch,
    compute_columns,
    pack_document,
    sanitize_text,
    with_computed_columns,
)

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret: a `value` pattern after an optional `lead` prefix.

    A rule finds non-overlapping leftmost-longest matches, then discards those whose value is
    shorter than `min_length` bytes. See `viewcrest.llm.automata` for the pattern syntax.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""
    ignore_case: bool = False

    def pattern(self, *parts: str) -> str:
        """Concatenate `parts` into one pattern, defaulting to the full rule."""
        groups = "".join(f"(?:{part})" for part in parts or (self.lead, self.value))
        return "(?i)" * self.ignore_case + groups


# Assignments, access key ids and long hexadecimal strings, followed by known credential formats.
RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[opsru]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=32),
    SecretRule("jwt", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", min_length=24, lead=r"Bearer\x20"),
    SecretRule("url_password", r"[^\s/@]+@", min_length=4, lead=r"://[^\s:/@]+:"),
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column holding an array of `kind`, `start` and `end` structs.

    Positions are zero-based code point offsets, `end` is exclusive, and a span includes the rule's
    `lead` prefix. Spans are sorted by start and then by rule order, and spans from different rules
    may overlap. A null or empty text yields an empty array.
    """
    scanner = SecretScanner(rules)
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return with_computed_columns(
        docs, lambda texts: {"secrets": scanner.scan(texts)}, sanitize_text(), schema
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets with `placeholder`, merging overlapping and adjacent spans.

    The `n_chars` column, if present, is updated to match the redacted text. Rows without secrets,
    including those with null text, are returned unchanged.
    """
    scanner = SecretScanner(rules)

    def redact(texts: pa.Array) -> ColumnBatch:
        texts_with_spans = zip(texts, scanner.scan(texts))
        return {
            "redacted": [
                _redact_spans(text, spans, placeholder)
                for text, spans in texts_with_spans
            ]
        }

    scanned_df = docs.select(
        pack_document(), compute_columns(redact, sanitize_text(), "redacted string")
    )
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    document = when(isnull("redacted"), col("document")).otherwise(redacted_doc)
    return scanned_df.select(document.alias("document")).select("document.*")


class SecretScanner:
    """Scanner that compiles its rules once on the driver and is serialized to the executors."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = tuple(rules)
        self.finder = compile_start_finder([rule.pattern() for rule in rules])
        self.wholes = [compile_matcher(rule.pattern()) for rule in rules]
        self.leads = [compile_matcher(rule.pattern(rule.lead)) for rule in rules]
        if self.finder.accepts[0]:
            raise ValueError("A rule must not match the empty text.")

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return a list of `(kind, start, end)` secret spans for each text."""
        data, text_offsets = to_byte_buffer(texts)
        data = np.insert(data, text_offsets[1:], SEPARATOR)
        text_starts = text_offsets[:-1] + np.arange(len(texts))
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3)
        starts, rule_ids, ends = matches.T
        text_ids = np.searchsorted(text_starts, starts, "right") - 1

        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
        byte_offsets = np.stack([text_starts[text_ids], starts, ends])
        base_offsets, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        spans = [[] for _ in range(len(texts))]
        for text_id, rule_id, start, end in zip(
            text_ids, rule_ids, starts - base_offsets, ends - base_offsets
        ):
            spans[text_id].append((self.rules[rule_id].kind, int(start), int(end)))
        return spans

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, rule_id, end)` for each match, with positions as byte offsets."""
        states = self.finder.states(data[::-1])[::-1]
        starts = np.flatnonzero((self.finder.accepts != 0)[states])
        rule_masks = self.finder.accepts[states[starts]]
        content = data.tobytes()
        for rule_id, rule in enumerate(self.rules):
            end = 0
            for start in starts[rule_masks >> rule_id & 1 == 1].tolist():
                if start >= end:
                    end = self.wholes[rule_id].longest_match(content, start)
                    if (
                        end - self.leads[rule_id].longest_match(content, start)
                        >= rule.min_length
                    ):
                        yield start, rule_id, end


def _redact_spans(
    text: pa.Scalar, spans: list[tuple[str, int, int]], placeholder: str
) -> str | None:
    if not spans:
        return None
    text, segments, position = text.as_py(), [], 0
    for _, start, end in spans:
        if start > position or not segments:
            segments.append(text[position:start])
        position = max(position, end)
    return placeholder.join([*segments, text[position:]])
