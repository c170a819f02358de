"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from samefirm.llm import jaccard, jobs
from samefirm.llm.jaccard import drop_near_duplicates, find_near_duplicates
from samefirm.llm.shingles import SortedSets, label_components, find_similar_pairs
from tests.llm import corpus as made_up
from tests.llm.corpus import make_doc, make_docs_df, generate_prose


def make_near_duplicate_docs():
    """Build edited, truncated and extended variants, a chain, exact ties and boilerplate texts."""
    rng, texts = Random(5), []
    for cluster_id in range(12):
        original = generate_prose(cluster_id, rng.choice([8, 30, 90, 400])).split()
        for _ in range(40 if cluster_id < 2 else 6):
            variant = original[
                : len(original) - rng.choice([0, 0, 1, len(original) // 6])
            ]
            for _ in range(rng.choice([0, 1, 1, 3])):
                variant[rng.randrange(len(variant))] = rng.choice(
                    ["EDIT", "edit", "other"]
                )
            texts.append(variant)
    unique_tokens = [f"n{n}" for n in range(400)]
    texts += [unique_tokens[start : start + 100] for start in range(0, 200, 8)]
    texts += [unique_tokens[300 : 304 + size] for size in (3, 4, 5, 39, 40, 50)]
    texts += [
        f"{generate_prose('licence', 60)} {generate_prose(n, n)}".split()
        for n in range(1, 30)
    ]
    rng.shuffle(texts)
    return [make_doc(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def brute_force_jaccard_join(docs, width, percent):
    """Return the expected join rows and the connected components as sets of row indices."""
    shingle_sets = []
    for doc in docs:
        words = made_up.lowercase_words(doc["text"])
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edge_counts = Counter()
    components = [frozenset([i]) for i in range(len(docs))]
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap):
            edge_counts.update([a, b])
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    doc_ids = [doc["doc_id"] for doc in docs]
    component_ids = [
        min({doc_ids[i] for i in members} - {None}, default=None)
        for members in components
    ]
    degrees = [edge_counts[i] for i in range(len(doc_ids))]
    return Counter(zip(doc_ids, map(len, shingle_sets), component_ids, degrees)), set(
        components
    )


def test_job_matches_reference_sql(spark, corpus):
    expected = made_up.run_statement(
        "jaccard_join", documents=made_up.read_table(corpus)
    )
    made_up.assert_same_rows(jobs.jaccard_join(spark, corpus), expected)


@pytest.mark.parametrize(("width", "percent", "strip_sets"), [(5, 80, 7), (2, 55, 256)])
def test_counts_each_similar_pair_exactly_once(spark, width, percent, strip_sets):
    docs = make_near_duplicate_docs() + made_up.make_edge_case_docs()
    docs_df = make_docs_df(spark, docs)
    result_df = find_near_duplicates(
        docs_df, width=width, percent=percent, strip_sets=strip_sets
    )
    assert (
        Counter(map(tuple, result_df.collect()))
        == brute_force_jaccard_join(docs, width, percent)[0]
    )


def test_components_are_complete_without_link_counting(spark):
    docs = make_near_duplicate_docs() + made_up.make_edge_case_docs()
    result_df = find_near_duplicates(
        make_docs_df(spark, docs), strip_sets=1, count_links=False
    )
    expected = [row[:3] for row in brute_force_jaccard_join(docs, 5, 80)[0].elements()]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_large_near_duplicate_cluster_uses_few_tiles_per_document(spark, monkeypatch):
    num_docs = 4000
    tile_row_counts = []
    original_tiles = jaccard._tiles

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "_tiles", spy_tiles)
    template = generate_prose(1, 100)
    docs_df = make_docs_df(
        spark, [make_doc(doc_id, f"{template} n{doc_id}") for doc_id in range(num_docs)]
    )
    result_df = find_near_duplicates(docs_df, strip_sets=20, count_links=False)
    assert result_df.groupBy("component_id").count().collect() == [(0, num_docs)]
    assert num_docs <= sum(tile_row_counts) <= 4 * num_docs


def test_keeps_one_row_per_component(spark):
    docs = make_near_duplicate_docs() + made_up.make_edge_case_docs()
    expected_docs = [
        min(
            (docs[i] for i in members),
            key=lambda doc: (doc["doc_id"] is None, doc["doc_id"]),
        )
        for members in brute_force_jaccard_join(docs, 5, 80)[1]
    ]
    docs_df = make_docs_df(spark, docs)
    made_up.assert_docs_equal(drop_near_duplicates(docs_df), docs_df, expected_docs)


def test_signatures_prune_most_intersections_without_false_negatives(monkeypatch):
    rng = np.random.default_rng(3)
    hash_pools = rng.integers(-(2**63), 2**63 - 1, (10, 110))
    hash_sets = [
        np.sort(rng.choice(hash_pools[n % 10], 97, replace=False)) for n in range(80)
    ]
    intersected = []
    original_overlaps = SortedSets.overlaps

    def spy_overlaps(sets, index, candidates):
        intersected.extend(candidates)
        return original_overlaps(sets, index, candidates)

    monkeypatch.setattr(SortedSets, "overlaps", spy_overlaps)
    adjacency = find_similar_pairs(
        SortedSets.of(pa.array(hash_sets)), np.triu(np.ones((80, 80), bool), 1), 80
    )
    for (a, set_a), (b, set_b) in combinations(enumerate(map(set, hash_sets)), 2):
        assert adjacency[a, b] == (100 * len(set_a & set_b) >= 80 * len(set_a | set_b))
    assert 0 < adjacency.sum() / 2 <= len(intersected) <= 10 * 28
    assert set(label_components(adjacency) % 10 == np.arange(80) % 10) == {True}


def test_spanning_mode_finds_same_components_with_fewer_edges():
    starts = np.random.default_rng(4).integers(0, 600, 150)
    sets = SortedSets.of(pa.array([np.arange(start, start + 100) for start in starts]))
    candidate_mask = np.triu(np.ones((150, 150), bool), 1)
    all_edges, spanning_edges = (
        find_similar_pairs(sets, candidate_mask, 80, spanning=flag)
        for flag in (False, True)
    )
    assert (
        spanning_edges <= all_edges
    ).all() and spanning_edges.sum() < all_edges.sum()
    assert (
        label_components(spanning_edges).tolist()
        == label_components(all_edges).tolist()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()
