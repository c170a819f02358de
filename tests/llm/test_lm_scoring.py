"""Test unigram scores against reference SQL and the recurrent network against its equations."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from samefirm.llm import jobs, recurrent
from samefirm.llm.batches import lengths_to_offsets
from samefirm.llm.lm_scoring import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from samefirm.llm.recurrent import EOS_ID, Network, Trainer
from tests.llm.corpus import (
    make_edge_case_docs,
    make_doc,
    assign_fold,
    make_docs_df,
    lowercase_words,
    read_table,
    run_statement,
)


@pytest.fixture
def network():
    small_network = Network.initial(np.arange(12.0, 0, -1), inputs=3, hidden=4)
    small_network.vector = np.random.default_rng(2).normal(
        0, 0.6, len(small_network.vector)
    )
    return small_network


def reference_log_likelihood(network, symbols):
    weights = network.view(network.vector)
    state = np.zeros(network.hidden)
    total = 0.0
    for prev_symbol, symbol in zip([EOS_ID, *symbols], symbols):
        input_proj = np.split(weights.from_input @ weights.embedding[prev_symbol], 3)
        state_proj = np.split(weights.from_state @ state, 3)
        reset, update = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + state_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * state_proj[2]
        )
        class_id = np.searchsorted(network.class_starts, symbol, "right") - 1
        class_scores = np.exp(weights.class_weights @ state + weights.class_bias)
        symbol_scores = np.exp(weights.symbol_weights @ state + weights.symbol_bias)
        start, end = network.class_starts[class_id : class_id + 2]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol]
            / symbol_scores[start:end].sum()
        )
    return total


def test_hidden_state_persists_across_windows_and_resets_per_document(
    network, monkeypatch
):
    monkeypatch.setattr(recurrent, "_SCORED_AT_ONCE", 10)
    monkeypatch.setattr(recurrent, "_SCORING_LANES", 4)
    rng = np.random.default_rng(1)
    sequences = [
        [*rng.integers(1, 12, length), EOS_ID] for length in (0, 3, 200, 3, 17, 0, 41)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), lengths_to_offsets([*map(len, sequences)])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    window = rng.integers(0, 12, (7, 5))
    state = rng.normal(0, 0.5, (4, 5))
    loss, gradient, _ = network.gradient(window, state)
    for i, derivative in enumerate(gradient):
        network.vector[i] += 1e-7
        assert (network.gradient(window, state)[0] - loss) / 1e-7 == pytest.approx(
            derivative, abs=1e-4
        )
        network.vector[i] -= 1e-7


def test_training_learns_long_range_dependency():
    sequences = [[first, 3, 3, 3, first, EOS_ID] for first in (1, 2)]
    trainer = Trainer(Network.initial(np.ones(4), inputs=4, hidden=8), rate=0.03)
    trainer.learn(np.random.default_rng(0).choice(sequences, 9000).ravel(), lanes=8)
    eval_symbols = np.array([*sequences[0], 1, 3, 3, 3, 2, EOS_ID])
    matched_prob, mismatched_prob = np.exp(
        trainer.network.log_likelihoods(eval_symbols, np.array([0, 6, 12]))
    )
    assert matched_prob > 0.35 and mismatched_prob < 0.02


def test_unigram_baseline_matches_sql_and_network_outperforms_it(spark, corpus):
    docs = read_table(corpus)
    held_out = pa.array(
        [assign_fold(doc_id, 5) == 1 for doc_id in docs["doc_id"].to_pylist()]
    )
    expected = run_statement(
        "unigram_scores", documents=docs.append_column("held_out", held_out)
    )
    actual = jobs.lm_scores(spark, corpus).toArrow().sort_by("doc_id")
    assert actual.schema.types[:6] == expected.schema.types
    for name in expected.column_names:
        assert actual[name].to_pylist() == pytest.approx(
            expected[name].to_pylist(), rel=1e-9
        )
    held_out_rows = actual.filter(actual["held_out"])
    assert (
        np.mean(
            held_out_rows["score"].to_numpy() > held_out_rows["base_score"].to_numpy()
        )
        > 0.8
    )


def test_edge_case_scores_match_full_text_log_probability(spark):
    docs = [*make_edge_case_docs(), make_doc(1, "words never SEEN before")]
    config = LanguageModelConfig(
        own_symbols=5, ending_symbols=7, listed_words=20, warm_up_tokens=500
    )
    model = fit_language_model(make_docs_df(spark, docs[:-1]), config)
    assert len(model.scorer.listed) <= 20

    word_counts = Counter(
        word for doc in docs[:-1] for word in lowercase_words(doc["text"])
    )
    all_words = [*word_counts, *lowercase_words(docs[-1]["text"])]
    symbol_by_word = dict(
        zip(all_words, model.scorer.alphabet.of_words(pa.array(all_words)).tolist())
    )
    symbol_totals = Counter(dict.fromkeys(range(6, 13), 0.5))
    for word, count in word_counts.items():
        symbol_totals[symbol_by_word[word]] += count + 0.5

    def compute_expected_score(words):
        log_likelihood = reference_log_likelihood(
            model.scorer.network, [*map(symbol_by_word.get, words), EOS_ID]
        )
        emission_probs = [
            (word_counts[word] + 0.5) / symbol_totals[symbol_by_word[word]]
            for word in words
        ]
        return log_likelihood / math.log(10) + sum(map(math.log10, emission_probs))

    actual = score_documents(make_docs_df(spark, docs), model).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc["doc_id"] for doc in docs
    )
    expected = sorted(
        compute_expected_score(lowercase_words(doc["text"])) for doc in docs
    )
    assert sorted(row.score for row in actual) == pytest.approx(expected, rel=1e-4)


def test_untrained_model_treats_all_tokens_as_unknown(spark, no_docs):
    model = fit_language_model(no_docs)
    assert score_documents(no_docs, model).isEmpty()
    row = score_documents(
        make_docs_df(spark, [make_doc(1, "two words")]), model
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0
