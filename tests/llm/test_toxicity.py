"""Test the toxicity grammar and model training. The abusive sentences are synthetic test data."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from samefirm.llm import grammar, jobs
from samefirm.llm.grammar import CASCADE, Grammar, Role
from samefirm.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_edge_case_docs,
    make_doc,
    assign_fold,
    make_docs_df,
    generate_prose,
    read_table,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("A fine day, thank you.", 0),
        ("What an IDIOT!", 1),
        ("What a total idiot", grammar.INTENSIFIER_WEIGHT),
        ("You are an idiot.", grammar.TARGET_WEIGHT),
        ("You aren’t an idiot.", grammar.TARGET_WEIGHT * grammar.NEGATION_WEIGHT),
        ("Not now. Idiot!\nNo\nmoron", 2),
        ("She said that he is an idiot.", grammar.REPORTED_SPEECH_WEIGHT),
        ('The word "idiot" is rude, idiot.', grammar.REPORTED_SPEECH_WEIGHT + 1),
        ("Then kill the process.", grammar.BARE_VIOLENCE),
        ("I will kill you.", grammar.THREAT + 1),
        ("I will never hurt you.", (grammar.THREAT + 1) * grammar.NEGATION_WEIGHT),
        ("Idiotypes bind antibodies.", 0),
    ],
)
def test_word_weight_depends_on_clause_context(text, weight):
    _, weights = ToxicityModel().match(pa.array(["you said not", text, "you"]))
    assert weights == pytest.approx([0, weight, 0])


def test_composed_transducer_matches_sequential_cascade():
    rng, composed = Random(8), Grammar.compile()
    for _ in range(500):
        roles = rng.choices([role for role in Role if role != Role.HIT], k=12)
        tape, weights = list(roles), [1.0] * 12
        for transducer in CASCADE:
            state = transducer.start
            for i, role in enumerate(tape):
                state, tape[i], weight = transducer.arc(state, role)
                weights[i] *= weight
        expected = sum(
            weight for role, weight in zip(tape, weights) if role == Role.HIT
        )
        assert composed.weigh(roles, [1.0] * 12) == pytest.approx(expected)


def test_learns_insults_but_not_benign_words_from_near_duplicates(spark):
    rng, insults = Random(6), [f"zorb{suffix}" for suffix in ("a", "el", "ik", "um")]
    insults += ["quux", "frob", "wibble"]
    texts = [
        f"{generate_prose(n, 50, 'de')} {' '.join(rng.sample(insults, 3))}"
        for n in range(60)
    ]
    texts += [f"gardening tulips {' '.join(insults)} variant{n}" for n in range(30)]
    texts += [generate_prose(n, 50, "de") for n in range(100, 500)]
    labels = [(n, int(n < 90)) for n in range(len(texts))] + [
        (1, None),
        (None, 1),
        (1000, 0),
    ]
    docs = [make_doc(n, text) for n, text in enumerate(texts)] + make_edge_case_docs()
    model = fit_toxicity(
        make_docs_df(spark, docs), spark.createDataFrame(labels * 2, LABEL_SCHEMA)
    )

    eval_docs = [
        make_doc(-1, "Zorbissimo, quux und frob"),
        make_doc(-2, generate_prose("long", 60_000) + "you stupid idiot"),
        make_doc(-3, "gardening tulips, and more gardening"),
    ]
    scored = score_toxicity(
        make_docs_df(spark, eval_docs + make_edge_case_docs()), model
    ).collect()
    assert sorted(row.doc_id for row in scored if row.score >= 0.5) == [-2, -1]
    assert Counter(row.doc_id for row in scored) == Counter(
        doc["doc_id"] for doc in eval_docs + make_edge_case_docs()
    )
    assert len({row.score for row in scored}) == 3


def _fit_model(spark, toxic_texts, **options):
    texts = toxic_texts + [generate_prose(n, 400, "de") for n in range(1000, 1400)]
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))], LABEL_SCHEMA
    )
    docs_df = make_docs_df(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    return fit_toxicity(docs_df, labels_df, **options)


@pytest.mark.parametrize("reordered", [False, True])
def test_learns_insults_despite_many_variants_of_long_toxic_text(spark, reordered):
    rng = Random(3)
    tokens = ["".join(rng.choices("bcdfhjklmp", k=10)) for _ in range(1500)]
    variants = [
        rng.sample(tokens, len(tokens)) if reordered else tokens for _ in range(30)
    ]
    toxic_texts = [f"{' '.join(variant)} {n}" for n, variant in enumerate(variants)]
    model = _fit_model(
        spark,
        toxic_texts + [f"{generate_prose(n, 50, 'de')} quux wibble" for n in range(20)],
    )

    assert {"quux", "wibble"} <= model.insults.keys()
    # Reordered texts are not near-duplicates, so the model needs a few of their words to cover them.
    assert reordered or len(model.insults) == 2
    eval_df = make_docs_df(
        spark,
        [
            make_doc(1, "Quux und wibble"),
            make_doc(2, generate_prose("unseen", 50, "de")),
        ],
    )
    assert [
        row.doc_id
        for row in score_toxicity(eval_df, model).collect()
        if row.score > 0.5
    ] == [1]


def test_fit_uses_words_from_all_near_duplicates_regardless_of_batch_size(spark):
    rng = Random(4)
    insults = ["zorba", "zorbel", "zorbik", "quux", "frob"]
    toxic_texts = [
        f"{generate_prose(n, 50, 'de')} {' '.join(rng.sample(insults, 2))}"
        for n in range(30)
    ]
    suffixes = ["wibble", "der", "die", "und", "das", "ist", "von", "mit"]
    toxic_texts += [
        f"{generate_prose(n, 100, 'de')} {suffix}"
        for n in range(100, 105)
        for suffix in suffixes
    ]
    baseline_model = _fit_model(spark, toxic_texts)
    assert baseline_model.insults["wibble"] == pytest.approx(5 / 6)
    assert _fit_model(spark, toxic_texts, batch_size=2) == baseline_model


def test_predicts_held_out_labels(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, folder).collect()
    }
    assert all(
        row.held_out == (assign_fold(doc_id, 5) == 0)
        for doc_id, row in predictions.items()
    )
    labels = [
        label
        for label in read_table(folder, "labels").to_pylist()
        if not assign_fold(label["doc_id"], 5)
    ]
    positive_rates = {
        toxic: np.mean(
            [
                predictions[label["doc_id"]].predicted
                for label in labels
                if label["toxic"] == toxic
            ]
        )
        for toxic in (0, 1)
    }
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_fit_without_labels_returns_default_model(spark, no_docs):
    model = fit_toxicity(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert model == ToxicityModel()
    assert score_toxicity(no_docs, model).isEmpty()
