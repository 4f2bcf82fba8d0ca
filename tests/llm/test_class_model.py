"""Tests for exchange clustering and model probabilities against directly computed counts."""

from collections import Counter
from itertools import pairwise
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    edge_case_documents,
    with_colliding_columns,
)
from tests.support import create_df
from viewcrest.llm.class_model import TrainingConfig, score_documents, train_class_model
from viewcrest.llm.exchange import log_likelihood, score_moves

PARTS_OF_SPEECH = [[f"{pos}{i}" for i in range(8)] for pos in ("det", "noun", "verb")]


def generate_sentences(seed):
    rng = Random(seed)
    return " ".join(rng.choice(pos_words) for pos_words in PARTS_OF_SPEECH * 10)


def get_word_classes(model, words):
    return model.class_of_unit[
        model.lexicon.look_up(pa.array(words, pa.string()))[0]
    ].tolist()


def test_move_scores_match_log_likelihood_deltas():
    rng = np.random.default_rng(0)
    sequence = rng.integers(9, size=400)
    classes = rng.integers(4, size=9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (sequence, np.roll(sequence, -1)), 1)
    one_hot = np.eye(4)[classes]
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    scores = score_moves(
        one_hot.T @ bigrams @ one_hot,
        classes,
        off_diagonal @ one_hot,
        off_diagonal.T @ one_hot,
        bigrams.diagonal(),
    )
    for unit, target in np.ndindex(9, 4):
        moved = one_hot.copy()
        moved[unit] = np.eye(4)[target]
        delta = log_likelihood(moved.T @ bigrams @ moved) - log_likelihood(
            one_hot.T @ bigrams @ one_hot
        )
        assert scores[unit, target] - scores[unit, classes[unit]] == pytest.approx(
            delta, abs=1e-8
        )


def test_model_learns_parts_of_speech_and_predicts_held_out_text(spark):
    docs = create_df(
        spark,
        [(seed, generate_sentences(seed)) for seed in range(200)],
        DOCUMENT_SCHEMA,
    ).repartition(3)
    model = train_class_model(docs, TrainingConfig(n_classes=4))
    class_sets = [
        set(get_word_classes(model, pos_words)) for pos_words in PARTS_OF_SPEECH
    ]
    assert sum(map(len, class_sets)) == len(set.union(*class_sets))

    held_out = generate_sentences("held out")
    rows = [(1, held_out), (2, " ".join(reversed(held_out.split())))]
    original_row, reversed_row = sorted(
        score_documents(create_df(spark, rows, DOCUMENT_SCHEMA), model).collect()
    )
    assert original_row.perplexity < 9 and reversed_row.perplexity > 100
    assert (
        original_row.score
        > original_row.base_score
        == pytest.approx(reversed_row.base_score)
    )


def test_edge_case_scores_match_exact_counts_when_vocabulary_exceeds_lexicon(spark):
    training_rows = edge_case_documents()
    config = TrainingConfig(
        n_classes=5, n_steps=2, clustered_words=20, lexicon_words=200
    )
    model = train_class_model(
        with_colliding_columns(spark, training_rows, DOCUMENT_SCHEMA), config
    )
    texts = [plain.split_lowercase_words(text) for _, text in training_rows]
    counts = Counter(word for words in texts for word in words)
    transitions = Counter(
        pair
        for words in texts
        for pair in pairwise([0, *get_word_classes(model, words), 0])
    )
    assert 0 < len(model.lexicon.words) <= 200 < len(counts)

    # Add-one smoothing: each class splits its probability mass among its words and one unseen word.
    class_totals = Counter(range(1, 6))
    for word, class_id in zip(counts, get_word_classes(model, list(counts))):
        class_totals[class_id] += counts[word] + 1
    unigram_total = counts.total() + len(texts) + len(counts) + 2

    def compute_expected(doc_id, text):
        words = plain.split_lowercase_words(text)
        class_ids = get_word_classes(model, words)
        score = sum(
            log10((counts[word] + 1) / class_totals[class_id])
            for word, class_id in zip(words, class_ids)
        )
        for src, dst in pairwise([0, *class_ids, 0]):
            score += log10(
                (transitions[src, dst] + 1)
                / sum(transitions[src, k] + 1 for k in range(6))
            )
        base_score = sum(
            log10((n + 1) / unigram_total)
            for n in [*(counts[w] for w in words), len(texts)]
        )
        return (
            doc_id,
            len(words) + 1,
            sum(word in counts for word in words) + 1,
            base_score,
            score,
        )

    rows = [*training_rows, (20, "never seen ONE x")]
    actual = score_documents(
        with_colliding_columns(spark, rows, DOCUMENT_SCHEMA), model
    ).collect()
    assert len(actual) == len(rows)
    for doc_id, *metrics in (compute_expected(*row) for row in rows):
        assert pytest.approx(metrics, rel=1e-9) in [
            row[1:5] for row in actual if row[0] == doc_id
        ]


def test_model_trained_on_empty_corpus_scores_documents(spark):
    model = train_class_model(create_df(spark, [], DOCUMENT_SCHEMA))
    [row] = score_documents(
        create_df(spark, [(1, "two words")], DOCUMENT_SCHEMA), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.perplexity == pytest.approx(65)
