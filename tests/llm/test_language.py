"""Test the CRF against brute force, and language identification on held-out and synthetic code-switched texts."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.llm.crf import LanguageCrf, forward_backward, extract_words
from hooplake.llm.language import (
    document_languages,
    fit,
    identify_languages,
    filter_by_language,
    label_words,
)
from tests.llm.support import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tests.support import assert_same_rows

LABELLED = [
    (doc_id, generate_text(80, doc_id, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(30)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageCrf:
    return fit(
        documents(
            spark,
            [*LABELLED, (1, "unlabelled", None), (2, None, "xx"), (3, "123", "yy")],
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 3, 4, 9])
    scores = rng.normal(size=(9, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((9, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = np.array(list(product(range(3), repeat=stop - start)), int)
        weights = np.exp(
            scores[positions, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_marginals, actual_counts = forward_backward(scores, offsets, transitions)
    assert actual_marginals == pytest.approx(
        marginals
    ) and actual_counts == pytest.approx(transition_counts)


def test_learned_self_transitions_label_unknown_word_from_context(model):
    assert model.languages == sorted(SYLLABLES)
    assert model.transitions.argmax(axis=1).tolist() == [0, 1, 2]
    texts = [
        f"{generate_text(5, 1, lang)} ω {generate_text(5, 2, lang)}"
        for lang in model.languages
    ]
    assert model.posteriors(extract_words(pa.array(texts)))[5::11].argmax(
        axis=1
    ).tolist() == [0, 1, 2]


def test_labels_each_word_in_code_switched_text(spark, model):
    segments = [("en", 12), ("de", 4), ("en", 7), ("ru", 9), ("de", 20)]
    text = " - ".join(
        generate_text(length, 500 + length, lang) for lang, length in segments
    )
    words = (
        label_words(documents(spark, [(1, text), (2, None)]), model)
        .orderBy("place")
        .collect()
    )
    assert [row.word for row in words] == text.replace(" - ", " ").split()
    assert [row.lang for row in words] == [
        lang for lang, length in segments for _ in range(length)
    ]


def test_predicts_dominant_language_of_full_text_with_proportion_as_score(spark, model):
    text = generate_text(3_000, 1, "en") + "\n" + generate_text(9_000, 2, "de")
    (prediction,) = identify_languages(documents(spark, [(1, text)]), model).collect()
    assert (prediction.lang_pred, prediction.score) == (
        "de",
        pytest.approx(0.75, abs=0.01),
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [*EDGE_CASE_ROWS, (99, "12 3.4 ?! 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    expected_undetermined = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.lang_pred == "und") for row in predictions],
        expected_undetermined,
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_filter_drops_mixed_non_alphabetic_and_excluded_language_texts(spark, model):
    texts = [generate_text(50, 700, lang) for lang in SYLLABLES]
    docs = documents(spark, enumerate([*texts, " ".join(texts), "42", None]))
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs, model, languages=["de"]), docs.filter("doc_id = 1")
    )


@pytest.mark.parametrize(
    "labelled, answer",
    [([], ("und", 0.0)), ([(1, "1" * 9_000 + " a", "en")], ("en", 1.0))],
)
def test_handles_zero_or_one_training_language(spark, labelled, answer):
    model = fit(documents(spark, labelled))
    docs = documents(spark, [(1, "word"), (2, "")])
    assert_same_rows(identify_languages(docs, model), [(1, *answer), (2, "und", 0.0)])
    assert_same_rows(filter_by_language(docs, model), docs.filter("doc_id = 1"))


def test_training_sample_is_independent_of_ids_order_and_duplicates(spark):
    reordered = [(None, text, lang) for _, text, lang in LABELLED[::-1] * 2]
    baseline_model, reordered_model = [
        fit(documents(spark, rows), documents_per_language=5)
        for rows in (LABELLED, reordered)
    ]
    assert np.array_equal(baseline_model.weights, reordered_model.weights)


def test_fit_rejects_too_many_distinct_labels(spark):
    with pytest.raises(Refusal):
        fit(documents(spark, [(doc_id, "word", str(doc_id)) for doc_id in range(201)]))


def test_classifies_held_out_documents_without_label_leakage(spark, folders, tmp_path):
    docs = spark.read.parquet(f"{folders['medium']}/documents.parquet")
    labels = dict(docs.select("doc_id", "lang").collect())
    predictions = document_languages(spark, folders["medium"]).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert_same_rows(
        [row[:2] for row in predictions],
        [(doc_id, doc_id in held_out_ids) for doc_id in labels],
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )

    relabelled = docs.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(F.col("lang")),
    )
    relabelled.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(document_languages(spark, str(tmp_path)), predictions)
