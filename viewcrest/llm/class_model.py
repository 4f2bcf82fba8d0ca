"""Score documents with a class-based bigram model (Brown et al., Computational Linguistics 1992).

A word's probability is P(class | previous class) * P(word | class). Both factors use add-one
smoothing, and each class reserves probability mass for unseen words. Words are runs of characters
other than ASCII whitespace, with A-Z lowercased. Every text, including a null or empty one, ends
with an end-of-text token, represented as the empty word.

All counts are exact and cover the whole corpus. Frequent words are clustered individually, and the
rest are grouped by suffix, which also assigns a class to unseen words. Counts for the most frequent
words are serialized with the tasks; all others are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from viewcrest.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    to_byte_buffer,
    slice_by_size,
    split_words,
)
from viewcrest.llm.columns import (
    ColumnBatch,
    compute_columns,
    map_batches,
    sanitize_text,
)
from viewcrest.llm.exchange import (
    BLOCK_SCHEMA,
    cluster_units,
    count_bigrams,
    merge_blocks,
)
from viewcrest.operators.joins import join_large
from viewcrest.storage import materialize, workspace

_SUFFIX_BYTES = 3
_SUFFIX_UNITS = 4093
_MAX_LEXICON_WORD_BYTES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and clustering settings.

    Up to `clustered_words` words that occur at least `min_count` times are clustered individually.
    `lexicon_words` caps the number of words sent to the tasks; it must be >= `clustered_words`.
    """

    n_classes: int = 64
    n_steps: int = 12
    clustered_words: int = 32_768
    min_count: int = 10
    lexicon_words: int = 262_144

    def __post_init__(self):
        if self.n_classes < 1 or not 0 <= self.clustered_words <= self.lexicon_words:
            raise ValueError("A model needs a class, and room for its clustered words.")


@dataclass(frozen=True, eq=False)
class Lexicon:
    """The most frequent words, by descending count. The first `n_clustered` each get a unit."""

    words: pa.Array
    counts: np.ndarray
    n_clustered: int

    @property
    def n_units(self) -> int:
        """The number of clustering units: the text boundary, clustered words and suffix buckets."""
        return 1 + self.n_clustered + _SUFFIX_UNITS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words not in the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        data, offsets = to_byte_buffer(words)
        suffixes = np.zeros(len(words), np.int64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
        units = np.where(
            ranks < self.n_clustered, ranks, self.n_clustered + suffixes % _SUFFIX_UNITS
        )
        return 1 + units, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True, eq=False)
class ClassModel:
    """A trained model. `counts` is a materialized table of each `word` and its count `n`."""

    counts: DataFrame
    lexicon: Lexicon
    class_of_unit: np.ndarray
    class_bigrams: np.ndarray
    words_per_class: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.class_bigrams.sum())

    @property
    def n_texts(self) -> int:
        """The number of training texts, which equals the count of the end-of-text token."""
        return int(self.class_bigrams[:, 0].sum())

    @property
    def n_distinct(self) -> int:
        """The number of distinct training tokens."""
        return int(self.words_per_class.sum()) + (self.n_texts > 0)

    def step_scores(self) -> np.ndarray:
        """Return a matrix of the log10 probability of an unseen word of class `j` after class `i`.

        A word seen `n` times is `n + 1` times as likely. Class 0 holds only the end-of-text token.
        """
        smoothed_counts = self.class_bigrams + 1
        emission_totals = self.class_bigrams.sum(axis=0) + self.words_per_class + 1
        emission_totals[0] = 1
        return np.log10(
            smoothed_counts
            / smoothed_counts.sum(axis=1, keepdims=True)
            / emission_totals
        )


def train_class_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ClassModel:
    """Count words and bigrams across all rows, including duplicates, and cluster the words."""
    texts_df = docs_df.select(sanitize_text().alias("text"))
    partial_counts_df = map_batches(texts_df, _count_words, "word string, n long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    lexicon = _build_lexicon(counts_df, config)
    with workspace(docs_df.sparkSession, "class-model") as store:
        bigrams_df = map_batches(
            texts_df, partial(_count_batch_bigrams, lexicon=lexicon), BLOCK_SCHEMA
        )
        blocks_df = store(merge_blocks(bigrams_df), "neighbours")
        classes, class_bigrams = cluster_units(
            blocks_df, lexicon.n_units, config.n_classes, config.n_steps
        )

    def classify(words: pa.Array) -> ColumnBatch:
        return {"word_class": classes[lexicon.look_up(words)[0]]}

    words_per_class = np.zeros(len(class_bigrams))
    classified_df = counts_df.select(
        compute_columns(classify, col("word"), "word_class int")
    )
    for word_class, n_words in classified_df.groupBy("word_class").count().collect():
        words_per_class[word_class] = n_words
    return ClassModel(counts_df, lexicon, classes, class_bigrams, words_per_class)


def score_documents(docs_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `n_known` counts the tokens seen in training. `score` is the text's log10 probability under the
    model, and `base_score` is a baseline from an add-one unigram model with the same counts.
    Both are finite for every text, even if the model was trained on an empty corpus.
    """
    score_fn = partial(_score_texts, lexicon=model.lexicon, classes=model.class_of_unit)
    schema_ddl = "n_words long, n_listed long, listed double, steps double, unlisted array<string>"
    score_cols = compute_columns(
        partial(score_fn, step_scores=model.step_scores()), sanitize_text(), schema_ddl
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_scores_df = materialize(
        docs_df.select("doc_id", score_cols).select(row_id, "*"), "partial-scores"
    )

    out_of_lexicon_df = partial_scores_df.select(
        "row", explode("unlisted").alias("word")
    )
    out_of_lexicon_scores_df = (
        join_large(out_of_lexicon_df, model.counts, ["word"], "inner")
        .groupBy("row")
        .agg(count("*").alias("n_joined"), F.sum(F.log10(col("n") + 1)).alias("joined"))
    )
    scores_df = partial_scores_df.drop("unlisted").join(
        out_of_lexicon_scores_df, "row", "left"
    )

    n_tokens = col("n_words") + 1
    n_known = col("n_listed") + coalesce("n_joined", lit(0)) + int(model.n_texts > 0)
    log_count_sum = col("listed") + coalesce("joined", lit(0.0))
    log_normalizer = log10(model.n_tokens + model.n_distinct + 1)
    log_prob = log_count_sum + col("steps")
    return scores_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (log_count_sum + log10(model.n_texts + 1) - n_tokens * log_normalizer).alias(
            "base_score"
        ),
        log_prob.alias("score"),
        F.pow(10.0, -log_prob / n_tokens).alias("perplexity"),
    )


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for texts in (batch["text"] for batch in batches):
        yield from (
            split_words(pc.ascii_lower(texts[row_slice]))
            for row_slice in slice_by_size(texts)
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for tokenized in _tokenize_batches(batches):
        yield {"word": tokenized.vocabulary, "n": np.bincount(tokenized.codes)}


def _build_lexicon(counts_df: DataFrame, config: TrainingConfig) -> Lexicon:
    """Collect the most frequent words, using a log-scale count histogram to choose the cutoff."""
    short_words_df = counts_df.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
    count_bin = floor(8 * log2("n"))
    histogram = sorted(
        short_words_df.groupBy(count_bin).count().collect(), reverse=True
    )
    n_included_bins = np.searchsorted(
        np.cumsum([n for _, n in histogram]), config.lexicon_words, "right"
    )
    cutoff_bin = (
        histogram[n_included_bins][0] if n_included_bins < len(histogram) else -1
    )
    sort_keys = [("n", "descending"), ("word", "ascending")]
    top_words = (
        short_words_df.filter(count_bin > cutoff_bin).toArrow().sort_by(sort_keys)
    )
    frequencies = top_words["n"].to_numpy()
    n_clustered = min(
        np.count_nonzero(frequencies >= config.min_count), config.clustered_words
    )
    return Lexicon(top_words["word"].combine_chunks(), frequencies, int(n_clustered))


def _add_boundary_markers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Insert a 0 before, between and after the texts in a flat array of per-word values."""
    return np.insert(values, offsets, 0)


def _count_batch_bigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[ColumnBatch]:
    return count_bigrams(
        _add_boundary_markers(
            lexicon.look_up(tokenized.vocabulary)[0][tokenized.codes], tokenized.bounds
        )
        for tokenized in _tokenize_batches(batches)
    )


def _score_texts(
    texts: pa.Array, lexicon: Lexicon, classes: np.ndarray, step_scores: np.ndarray
) -> ColumnBatch:
    """Compute each text's partial score from the lexicon, and list its out-of-lexicon words."""
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    units, counts = lexicon.look_up(vocabulary)
    class_sequence = _add_boundary_markers(classes[units][codes], offsets)
    starts = offsets[:-1] + np.arange(len(texts))
    is_out_of_lexicon = (counts == 0)[codes]
    out_of_lexicon_offsets = sizes_to_offsets(is_out_of_lexicon)[offsets]
    return {
        "n_words": np.diff(offsets),
        "n_listed": np.diff(offsets - out_of_lexicon_offsets),
        "listed": np.add.reduceat(
            _add_boundary_markers(np.log10(counts + 1)[codes], offsets), starts
        ),
        "steps": np.add.reduceat(
            step_scores[class_sequence[:-1], class_sequence[1:]], starts
        ),
        "unlisted": pa.ListArray.from_arrays(
            out_of_lexicon_offsets, vocabulary.take(codes[is_out_of_lexicon])
        ),
    }
