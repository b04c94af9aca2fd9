"""Tests for language identification."""

import random
import zlib

import numpy as np
import pytest

from laborlake.llm import language
from laborlake.llm.queries import predicted_languages
from tests.builders import make_df
from tests.comparing import assert_same_rows, plan_of
from tests.llm.corpus import (
    TEXTS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_TEXTS_SCHEMA = {**TEXTS_SCHEMA, "lang": "string"}
VOCABULARY = language.build_vocabulary(
    [" a", " ab", "ab", "ba", "aba", "bab", "é", "éa", " ko", "ko", "zu"]
)
WORDS = ["a", "abab", "ababab", "éaé", "ßb", "babaéab"]


def _enumerate_segmentations(remaining: bytes) -> list[list[int]]:
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(VOCABULARY.pieces)
        if remaining.startswith(piece)
    ]
    paths = [
        [piece_id, *tail]
        for piece_id, piece in prefix_matches
        for tail in _enumerate_segmentations(remaining[len(piece) :])
    ]
    return paths if remaining else [[]]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    language_specs = [("ab", "a b"), ("ko", "ko zu")] * 9
    rows = [
        (doc_id, generate_text(rng, 30, syllables), lang)
        for doc_id, (lang, syllables) in enumerate(language_specs)
    ]
    labelled_docs = make_df(
        spark,
        [*rows, (None, None, "ab"), (20, "", "ko"), (21, "kozu", None)],
        LABELLED_TEXTS_SCHEMA,
    )
    return language.fit_language_model(
        with_conflicting_columns(labelled_docs), VOCABULARY, iterations=2
    )


def test_forward_backward_matches_brute_force_segmentation():
    probabilities = (
        np.random.default_rng(0).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    )
    model = language.LanguageModel(
        VOCABULARY, ["x", "y"], np.zeros(2), np.log(probabilities)
    )
    word_counts = np.arange(1, len(WORDS) + 1)
    word_probabilities = []
    piece_counts = np.zeros(len(probabilities))
    for word, count in zip(WORDS, word_counts):
        paths = _enumerate_segmentations(f" {word}".encode())
        weights = np.array([probabilities[path].prod(axis=0) for path in paths])
        word_probabilities.append(weights.sum(axis=0))
        for path, weight in zip(paths, weights):
            np.add.at(piece_counts, path, count * weight[0] / word_probabilities[-1][0])
    assert language.word_log_probabilities(model, WORDS) == pytest.approx(
        np.log(word_probabilities)
    )
    lattice = language._build_lattice(VOCABULARY, WORDS)
    assert language._expected_piece_counts(
        lattice, word_counts, model.log_pieces[:, 0]
    ) == pytest.approx(piece_counts)


def test_held_out_accuracy(spark, corpus_snapshot, corpus_rows):
    predictions_by_id = {
        row.doc_id: row for row in predicted_languages(spark, corpus_snapshot).collect()
    }
    is_correct = []
    for doc in corpus_rows:
        row = predictions_by_id[doc["doc_id"]]
        assert row.held_out == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        assert 0 <= row.score <= 1
        if row.held_out and doc["lang"]:
            is_correct.append(row.lang_pred == doc["lang"])
    assert np.mean(is_correct) > 0.99


def test_handles_edge_case_rows(spark, model):
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 !? ́", "und"),
        (None, "ABBA!", "ab"),
        *[(4, "zuko", "ko")] * 2,
    ]
    cases += [
        (5, "abba " * 100_000 + "kozu " * 400_000, "ko"),
        (6, "ab" * 300_000, "ab"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:2] for case in cases], TEXTS_SCHEMA)
    )
    predictions = language.identify_languages(docs, model)
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), [case[::2] for case in cases]
    )
    assert "Exchange" not in plan_of(predictions)
    filtered_docs = language.filter_by_language(docs, model, ["ko"])
    assert filtered_docs.columns == docs.columns
    assert_same_rows(filtered_docs.select("doc_id"), [(4,), (4,), (5,)])
    assert language.identify_languages(docs.limit(0), model).isEmpty()


def test_tie_resolves_to_first_language(spark, model):
    tied_model = model._replace(
        log_priors=np.zeros(2), log_pieces=model.log_pieces[:, [1, 1]]
    )
    assert_same_rows(
        language.identify_languages(make_documents_df(spark, ["kozu"]), tied_model),
        [(0, "ab", 0.5)],
    )
    assert language.filter_by_language(
        make_documents_df(spark, ["kozu"]), tied_model, min_score=0.6
    ).isEmpty()


def test_unknown_script_lowers_score(spark, model):
    docs = make_documents_df(spark, ["только кириллица", "abba abba abba мир"])
    assert_same_rows(
        language.identify_languages(docs, model).select("doc_id", "score"),
        [(0, 0.0), (1, 0.75)],
    )
    assert_same_rows(language.filter_by_language(docs, model).select("doc_id"), [(1,)])


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = make_df(spark, [(1, "abba", None), (2, "42", None)], LABELLED_TEXTS_SCHEMA)
    model = language.fit_language_model(docs, VOCABULARY)
    assert_same_rows(
        language.identify_languages(docs, model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(language.filter_by_language(docs, model), [(1, "abba", None)])
