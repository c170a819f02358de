"""Compare similarity joins with brute force on synthetic names that produce oversized buckets."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from samefirm.operators import similarity
from tests.comparing import rows


def levenshtein(a, b):
    distances = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, distances[0] = distances[0], i
        for j, y in enumerate(b, 1):
            min_cost = min(distances[j] + 1, distances[j - 1] + 1, diagonal + (x != y))
            diagonal, distances[j] = distances[j], min_cost
    return distances[-1]


def jaccard(a, b):
    x, y = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b))
    return Fraction(len(x & y), len(x | y) or 1)


def generate_misspelled_texts(alphabet, lengths, seed):
    rng, texts = random.Random(seed), set()
    for length in lengths:
        original = rng.choices(alphabet, k=length)
        for _ in range(14):
            chars = list(original)
            for _ in range(rng.randrange(4)):
                pos = rng.choice([0, len(chars), rng.randint(0, len(chars))])
                chars[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.add("".join(chars))
    return sorted(texts - {""})


@pytest.mark.parametrize("crowd", [2, 1000])
def test_edit_distance_join_matches_brute_force(spark, crowd):
    groups = {
        seed: generate_misspelled_texts("ab é商🏢", [1, 2, 3, 5, 9, 14, 30], seed)
        for seed in (1, 2)
    }
    groups[3] = sorted(
        f"aa store {text} ltd"
        for text in generate_misspelled_texts("a1 d", [0, 2, 4, 6], 3)
    )
    records = [(group, text) for group, texts in groups.items() for text in texts]
    texts_df = spark.createDataFrame(records, "g int, text string")
    actual = rows(similarity.edit_distance_self_join(texts_df, ["g"], 2, crowd))
    expected = [
        (group, a, b, distance)
        for group, texts in groups.items()
        for a, b in combinations(texts, 2)
        if (distance := levenshtein(a, b)) <= 2
    ]
    assert (
        sorted((group, *sorted((a, b)), distance) for group, a, b, distance in actual)
        == expected
    )


@pytest.mark.parametrize("crowd", [1, 1000])
def test_trigram_join_matches_brute_force(spark, crowd):
    repetitive_texts = generate_misspelled_texts("ab", [2, 3, 4, 6, 8, 10, 12], seed=1)
    varied_texts = generate_misspelled_texts(
        "abcdefghijklmnopqrstuvwxyz0189", [6, 11, 20, 66, 67, 200], seed=2
    )
    texts = sorted({*repetitive_texts, *varied_texts})
    texts_df = spark.createDataFrame([(text,) for text in texts], "text string")
    expected = [
        (a, b, float(score))
        for a, b in combinations(texts, 2)
        if (score := jaccard(a, b)) >= Fraction(4, 5)
    ]
    assert (
        rows(similarity.trigram_similarity_self_join(texts_df, Fraction(4, 5), crowd))
        == expected
    )


@pytest.fixture
def candidates(monkeypatch):
    """Record the number of candidate pairs in each similarity join, excluding self-pairs."""
    counts, fan_out_join = [], similarity.fan_out_join

    def fan_out_join_spy(*args, **kwargs):
        pairs_df = fan_out_join(*args, **kwargs)
        key = "id" if "id_a" in pairs_df.columns else "text"
        counts.append(pairs_df.filter(f"{key}_a != {key}_b").count())
        return pairs_df

    monkeypatch.setattr(similarity, "fan_out_join", fan_out_join_spy)
    return counts


def test_common_suffix_does_not_explode_candidate_count(spark, candidates):
    name_col = F.concat(
        F.substring(F.sha1(F.hex("id")), 1, 9), F.lit(" trading limited")
    )
    texts_df = spark.range(5000).select(F.lit(1).alias("g"), name_col.alias("text"))
    similarity.edit_distance_self_join(texts_df, ["g"], 2)
    assert candidates[0] < 5000 * 200


@pytest.mark.parametrize("length", [14, 120])
def test_trigram_candidate_count_scales_at_most_linearly(spark, candidates, length):
    # An eight-character alphabet has few trigrams, so even a small input overfills every bucket.
    hash_col = F.translate(F.sha2(F.hex("id"), 512), "89abcdef", "01234567")
    name_col = F.concat(F.left(hash_col, F.lit(length)), F.lit("limited")).alias("text")
    num_names = 80_000 // length
    for count in (num_names, 2 * num_names):
        similarity.trigram_similarity_self_join(
            spark.range(count).select(name_col), Fraction(4, 5), crowd=4
        )
    assert candidates[1] < 2.2 * candidates[0]
