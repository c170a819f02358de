"""Unsupervised probabilistic record linkage.

Implements the Fellegi-Sunter model ("A theory for record linkage", 1969). The u-probabilities
(field agreement among non-matches) are estimated from random pairs or, for an exact match, from the
relative frequency of the value. The m-probabilities (agreement among matches) and the number of
matches are estimated by expectation maximisation (EM) on the candidate pairs. Spark aggregates the
pairs to counts per agreement pattern and power-of-two frequency bucket, so the driver collects at
most a few thousand rows regardless of input size.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One agreement level per field, such as 'same' or 'different'; None if either record lacks the field.
AgreementPattern = tuple[str | None, ...]
# The exact-match level, whose u-probability is the relative frequency of the value.
EQUAL = "equal"

_EM_ITERATIONS = 50
# Additive smoothing, so that unobserved levels have a small nonzero probability.
_SMOOTHING = 0.5


def _collect_pair_counts(pairs: DataFrame, *keys: Column | str) -> list[tuple]:
    return sorted(map(tuple, pairs.groupBy(*keys).count().collect()), key=str)


def _pattern_likelihoods(
    weights: Mapping[AgreementPattern, float], patterns: Sequence[AgreementPattern]
) -> list[float]:
    """Estimate each pattern's likelihood from weighted counts, assuming independent fields."""
    level_weights = Counter()
    non_null_weights = Counter()
    for pattern, weight in weights.items():
        for field, level in enumerate(pattern):
            level_weights[field, level] += weight
            non_null_weights[field] += 0 if level is None else weight
    return [
        prod(
            (level_weights[field, level] + _SMOOTHING)
            / (non_null_weights[field] + 2 * _SMOOTHING)
            for field, level in enumerate(pattern)
            if level is not None
        )
        for pattern in patterns
    ]


def estimate_match_odds(
    candidate_counts: Mapping[tuple[AgreementPattern, float], int],
    non_match_counts: Mapping[AgreementPattern, int],
    possible_pairs: float,
) -> dict[AgreementPattern, float]:
    """Estimate the match odds of each pattern with EM, before term frequency adjustment.

    `candidate_counts` holds pair counts keyed by pattern and joint frequency of the equal values.
    """
    patterns = list(dict.fromkeys(pattern for pattern, _ in candidate_counts))
    masked_patterns = [
        tuple(None if level == EQUAL else level for level in pattern)
        for pattern in patterns
    ]
    expected_non_matches = [
        possible_pairs * u_prob
        for u_prob in _pattern_likelihoods(non_match_counts, masked_patterns)
    ]
    odds: dict[AgreementPattern, float] = {}
    for _ in range(_EM_ITERATIONS):
        expected_matches = Counter()
        for (pattern, frequency), pair_count in candidate_counts.items():
            pattern_odds = odds.get(pattern, frequency)
            expected_matches[pattern] += (
                pair_count * pattern_odds / (pattern_odds + frequency)
            )
        m_probs = _pattern_likelihoods(expected_matches, patterns)
        odds = {
            pattern: expected_matches.total() * m_prob / non_matches
            for pattern, m_prob, non_matches in zip(
                patterns, m_probs, expected_non_matches, strict=True
            )
        }
    return odds


def with_match_probability(
    candidates: DataFrame,
    random_pairs: DataFrame,
    fields: Sequence[str],
    possible_pairs: float,
) -> DataFrame:
    """Add `match_probability` to candidates that have an agreement level per field and a `frequency`."""
    frequency_bucket = F.pow(2.0, F.round(F.log2("frequency")))
    odds_by_pattern = estimate_match_odds(
        {
            (row[:-2], row[-2]): row[-1]
            for row in _collect_pair_counts(candidates, *fields, frequency_bucket)
        },
        {row[:-1]: row[-1] for row in _collect_pair_counts(random_pairs, *fields)},
        possible_pairs,
    )
    odds_lookup = candidates.sparkSession.createDataFrame(
        list(odds_by_pattern.items()), "pattern array<string>, odds double"
    )
    with_pattern = candidates.withColumn("pattern", F.array(*fields))
    with_odds = with_pattern.join(F.broadcast(odds_lookup), "pattern")
    probability = F.col("odds") / (F.col("odds") + F.col("frequency"))
    return with_odds.select(*candidates.columns, probability.alias("match_probability"))
