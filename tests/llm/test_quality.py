"""Test the quality rules against reference SQL, the distance formula and synthetic junk text."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from samefirm.llm import jobs
from samefirm.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_reference_profiles,
)
from tests.llm import corpus as made_up
from tests.llm.corpus import make_doc, make_docs_df, generate_prose, words

CLEAN_DOCS = [
    make_doc(n, generate_prose(n, 60 + 9 * n, lang), lang)
    for n, lang in enumerate(["en", "fr"] * 20)
]
# Deliberately low-quality text for the tests.
JUNK_DOCS = [
    make_doc(100, generate_prose("shouted").upper()),
    make_doc(101, generate_prose("symbols").replace(" ", "$$$ ")),
    make_doc(
        102,
        " ".join(
            word for word in words(generate_prose("keywords", 900)) if len(word) > 5
        ),
    ),
    make_doc(103, " ".join(f"{n} the {n * n}" for n in range(99))),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_reference_profiles(make_docs_df(spark, CLEAN_DOCS + JUNK_DOCS * 50))


def test_quality_metrics_match_reference_sql(spark, corpus):
    expected = made_up.run_statement(
        "quality_measures", documents=made_up.read_table(corpus)
    )
    made_up.assert_same_rows(jobs.quality_rules(spark, corpus), expected)


def test_jensen_shannon_distance_matches_formula(spark):
    cases = [
        ([2, 6], [0.25, 0.75]),
        ([5, 0], [0.0, 1.0]),
        ([4, 0], [0.5, 0.5]),
        ([0], [1.0]),
    ]
    actual = (
        spark.range(1)
        .select(*[jensen_shannon_distance(F.lit(c), F.lit(q)) for c, q in cases])
        .first()
    )
    mixture_entropy = -0.75 * math.log2(0.75) - 0.25 * math.log2(0.25)
    assert list(actual) == pytest.approx([0, 1, math.sqrt(mixture_entropy - 0.5), None])


def test_rejects_junk_and_keeps_prose_even_with_unknown_language(spark, references):
    unknown_lang_docs = [
        make_doc(200, generate_prose("a", lang="fr"), None),
        make_doc(201, generate_prose("b", lang="en"), "xx"),
    ]
    results = evaluate_quality(
        make_docs_df(spark, CLEAN_DOCS + JUNK_DOCS + unknown_lang_docs), references
    ).collect()
    assert not any(row.base_failed for row in results)
    assert sorted(row.doc_id for row in results if not row.kept) == [100, 101, 102, 103]
    reference_langs = {row.doc_id: row.reference_lang for row in results}
    assert (reference_langs[200], reference_langs[201]) == ("fr", "en")


def test_fits_one_profile_per_language_at_high_cardinality(spark):
    docs = [make_doc(n, generate_prose(n, 60), f"l{n // 5}") for n in range(1500)]
    references = fit_reference_profiles(make_docs_df(spark, docs))
    assert len(references) == 300
    results = sorted(
        evaluate_quality(make_docs_df(spark, docs[::5]), references).collect()
    )
    assert [row.reference_lang for row in results] == [doc["lang"] for doc in docs[::5]]


def test_tagged_language_without_profile_uses_only_base_rules(spark, references):
    # Synthetic prose in Greek letters, and a deliberately low-quality uppercase text.
    greek_text = (
        generate_prose("rare")
        .lower()
        .translate({ord("a") + i: ord("α") + i for i in range(26)})
    )
    uppercase_text = generate_prose("shouted").upper()
    docs = [make_doc(1, greek_text, "el"), make_doc(2, greek_text[:99], "el")]
    docs += [make_doc(3, uppercase_text, None), make_doc(4, uppercase_text, "")]
    docs_df = make_docs_df(spark, docs)
    made_up.assert_docs_equal(drop_low_quality(docs_df, references), docs_df, docs[:1])


def test_filter_decisions_match_labels(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    evaluated_df = (
        jobs.quality_rules(spark, folder)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_base_rule_thresholds_apply_without_profiles(spark, no_docs):
    def make_text(repeated, total):
        return " ".join(
            ["again"] * repeated + [f"w{n}" for n in range(total - repeated)]
        )

    assert fit_reference_profiles(no_docs) == []
    assert evaluate_quality(no_docs, []).isEmpty()
    docs = [
        make_doc(1, make_text(0, 49)),
        make_doc(2, make_text(0, 50)),
        make_doc(3, make_text(25, 50)),
        make_doc(4, make_text(26, 50)),
    ]
    docs_df = make_docs_df(spark, docs)
    made_up.assert_docs_equal(drop_low_quality(docs_df, []), docs_df, docs[1:3])


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda first_col, *other_cols: F.length(first_col).cast("long") - 2,
    )
    distinct_words = " ".join(map(str, range(500)))
    texts = [
        distinct_words,
        f"{distinct_words} 9 10 11 12",
        "a bc d a b cd",
        "a a a a",
        "a a",
    ]
    evaluated_df = evaluate_quality(
        make_docs_df(
            spark, [make_doc(*id_and_text) for id_and_text in enumerate(texts)]
        ),
        [],
    )
    assert [row.n_repeat_words for row in sorted(evaluated_df.collect())] == [
        0,
        8,
        0,
        4,
        0,
    ]


def test_edge_case_rows_are_evaluated_independently(spark):
    docs = CLEAN_DOCS + made_up.make_edge_case_docs()
    docs_df = make_docs_df(spark, docs)
    references = fit_reference_profiles(docs_df)
    results = evaluate_quality(docs_df, references).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc["doc_id"] for doc in docs
    )
    assert [row.word_distance for row in results if not row.n_words] == [None] * 3
    expected_docs = [
        doc for doc in docs if doc in CLEAN_DOCS or len(words(doc["text"])) >= 120
    ]
    made_up.assert_docs_equal(
        drop_low_quality(docs_df, references), docs_df, expected_docs
    )
