"""Test language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from samefirm.llm import jobs, language
from samefirm.llm.language import fit_identifier, identify_languages
from samefirm.llm.svm import OneVsOneClassifier, fit_binary_svm
from tests.comparing import rows
from tests.llm.corpus import (
    LANGUAGES,
    make_edge_case_docs,
    make_doc,
    assign_fold,
    make_docs_df,
    generate_prose,
    read_table,
)


@pytest.fixture(scope="module")
def identifier(spark):
    docs = [
        make_doc(n, generate_prose(n, 40, lang), lang)
        for n, lang in enumerate([*LANGUAGES, "en"] * 60)
    ]
    return fit_identifier(
        make_docs_df(spark, docs + make_edge_case_docs()), sample_size=200
    )


def test_predicts_language_of_held_out_documents(spark, sample_data):
    source_dir = str(sample_data / "sf0.01")
    labels = {doc["doc_id"]: doc["lang"] for doc in read_table(source_dir).to_pylist()}
    predictions = jobs.language_id(spark, source_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: assign_fold(n, 4) == 2 for n in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_distinguishes_languages_within_a_family(identifier):
    classes_by_family = {
        family: classifier.classes for family, classifier in identifier.within.items()
    }
    assert classes_by_family == {
        "germanic": ["de", "en", "nl"],
        "romance": ["es", "fr"],
    }
    labels = [*LANGUAGES] * 20
    unseen_texts = pa.array(
        [generate_prose(f"new{n}", 15, lang) for n, lang in enumerate(labels)]
    )
    assert identifier.predict(unseen_texts)["lang_pred"].to_pylist() == labels


def test_fit_covers_every_language_or_rejects_sample_size(spark):
    # Each synthetic language uses a unique character.
    texts = {f"l{n:03}": f"{chr(0x4E00 + 67 * n) * 3} " * 5 for n in range(140)}
    docs = [make_doc(n, text, lang) for n, (lang, text) in enumerate(texts.items())]
    docs_df = make_docs_df(
        spark,
        docs + docs[:1] * 200 + [make_doc(n, "123", "l139") for n in range(200, 400)],
    )
    families = {f"f{i}": list(texts)[i::12] for i in range(12)}
    model = fit_identifier(docs_df, sample_size=140, families=families)
    assert model.predict(pa.array(texts.values()))["lang_pred"].to_pylist() == list(
        texts
    )
    with pytest.raises(ValueError, match="more languages"):
        fit_identifier(docs_df, sample_size=139)


def test_prediction_uses_full_text_and_is_independent_of_batching(
    identifier, monkeypatch
):
    texts = pa.array(
        [
            "é",
            generate_prose(1, 300, "en") + generate_prose(2, 3000, "fr"),
            generate_prose(3, 9, "de"),
        ]
    )
    batch_predictions = identifier.predict(texts)
    assert batch_predictions["lang_pred"].to_pylist()[1:] == ["fr", "de"]
    monkeypatch.setattr(language, "_WINDOW_BYTES", 7)
    individual_scores = [
        identifier.predict(texts.slice(i, 1))["score"][0].as_py() for i in range(3)
    ]
    assert batch_predictions["score"].to_pylist() == pytest.approx(
        individual_scores, abs=1e-5
    )


def test_binary_svm_minimises_loss():
    rng = np.random.default_rng(1)
    labels = np.repeat([1, -1], 100)
    features = rng.normal(labels[:, None] * 0.1, 0.3, (200, 5)).astype(np.float32)
    weights = fit_binary_svm(features, labels, passes=300, tolerance=1e-5)
    gradient = (
        weights
        - 2 * (labels * np.maximum(0, 1 - labels * (features @ weights))) @ features
    )
    assert np.abs(gradient).max() < 1e-2


def test_tie_resolves_to_first_class():
    labels, probabilities = OneVsOneClassifier(["a", "b"], np.zeros((1, 2))).predict(
        np.ones((1, 2))
    )
    assert (labels[0], probabilities[0]) == ("a", 0.5)


def test_returns_prediction_for_every_edge_case_row(spark, identifier):
    docs = [*make_edge_case_docs(), make_doc(1, "12 + 3 = 15 😀")]
    predictions = identify_languages(make_docs_df(spark, docs), identifier).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc["doc_id"] for doc in docs
    )
    undetermined = {
        row.doc_id: row.score for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == dict.fromkeys([1, 1000, 1001, 1002], 0)


def test_predicts_undetermined_without_training_data(spark, no_docs):
    empty_model = fit_identifier(no_docs)
    assert identify_languages(no_docs, empty_model).isEmpty()
    assert rows(
        identify_languages(make_docs_df(spark, [make_doc(1, "text")]), empty_model)
    ) == [(1, "und", 0, None)]
