"""Quality filtering with two fixed rules and per-group outlier detection, using no UDFs.

Texts are scanned once, without a shuffle, and reduced to a few counts. Documents that pass the
fixed rules are then compared with others of the same language and source, so they are not penalized
for traits typical of their group, such as long words in one language or markup in one source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
)

from viewcrest.llm.columns import pack_document, sanitize_text
from viewcrest.llm.robust import chi_square_quantile, robust_distances
from viewcrest.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Feature expressions, transformed to be approximately normal, mapped to the minimum standard
# deviation seen in clean prose. Length is included so the fit captures features correlated with it.
FEATURES = {
    "ln(n_words)": 1.5,
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.04,
    "sqrt(n_non_letters / word_chars)": 0.06,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_dup_lines / n_lines)": 0.18,
    "sqrt(n_repeat_words / n_words)": 0.18,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the fixed rules and settings for outlier detection.

    `tail` is the fraction of normally distributed documents that would be rejected as outliers.
    `groups` lists the grouping columns; each group is fitted separately.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    groups: Sequence[str] = ("lang", "source")
    features: Mapping[str, float] = field(default_factory=FEATURES.copy)

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.tail < 1:
            raise ValueError(
                "A document needs a word, and the tail must be between 0 and 1."
            )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, text counts, `base_failed`, Mahalanobis `distance` and `kept`.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_non_letters`,
    `n_capitals`, `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line)
    and `n_repeat_words` (words in trigrams that occur more than once in the text).

    Documents that fail a fixed rule, including null and empty texts, get a null distance and are
    excluded from the fit. A null language or source forms its own group, duplicate rows are each
    counted, and groups of up to eight documents are too small to have outliers.
    """
    return _quality_verdicts(docs, col("doc_id"), rules).drop("group")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that `assess_quality` marks as `kept`."""
    return (
        _quality_verdicts(docs, pack_document(), rules)
        .filter("kept")
        .select("document.*")
    )


def _quality_verdicts(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules
) -> DataFrame:
    """Apply the quality rules, storing `passthrough_col` with the counts to avoid a join."""
    group_key = to_json(struct(*rules.groups)).alias("group")
    texts = docs.select(passthrough_col, group_key, sanitize_text().alias("text"))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    counts = materialize(_compute_text_counts(texts), "text-counts")
    counts = counts.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )

    scored_df = robust_distances(
        counts.filter("NOT base_failed"), ["group"], rules.features
    )
    combined_df = scored_df.unionByName(
        counts.filter("base_failed"), allowMissingColumns=True
    )
    is_inlier = col("distance") <= chi_square_quantile(
        1 - rules.tail, len(rules.features)
    )
    return combined_df.withColumns(
        {"kept": ~col("base_failed") & is_inlier, "distance": sqrt("distance")}
    )


def _compute_text_counts(texts: DataFrame) -> DataFrame:
    """Replace `text` with its counts. Reused arrays are columns so they are computed only once."""
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_non_letters": regexp_count("text", lit(r"[^\p{L}\p{M}\s]")),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
    }
    return (
        texts.withColumns(
            {"words": regexp_extract_all("text", lit(WORD), 0), "lines": lines}
        )
        .withColumn("windows", _sorted_trigrams(col("words")))
        .withColumns({name: count.cast("long") for name, count in counts.items()})
        .drop("text", "words", "lines", "windows")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their position (`place`), sorted so duplicates are adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(0))
    shifted = [
        F.slice(words, shift + 1, n_trigrams).alias(f"word{shift}")
        for shift in range(3)
    ]
    positions = F.slice(sequence(lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return sort_array(arrays_zip(*shifted, positions))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_duplicate(pair: Column) -> Column:
        equal = [
            pair["one"][f"word{shift}"] == pair["next"][f"word{shift}"]
            for shift in range(3)
        ]
        return equal[1] & equal[2] & equal[0]

    def get_word_positions(pair: Column) -> Column:
        return array(
            *(pair[side]["place"] + i for side in ("one", "next") for i in range(3))
        )

    next_trigrams = F.slice(trigrams, 2, size(trigrams))
    duplicates = F.filter(
        arrays_zip(trigrams.alias("one"), next_trigrams.alias("next")), is_duplicate
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))
