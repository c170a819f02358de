"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The grammar is fixed; see `grammar`. Two things are learned from labels: additional insults, as
words or stems in any language, and the mapping from total clause weight to a probability.

During training, a cluster of near-duplicates with the same label counts as a single document
containing the union of their words. The `family` column holds the cluster id.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from samefirm.llm.batches import TokenizedTexts, slice_batches, split_words
from samefirm.llm.grammar import ROLE_WORDS, Grammar, Role
from samefirm.llm.jaccard import find_near_duplicates
from samefirm.llm.steps import steps
from samefirm.operators.joins import semi_join
from samefirm.sources.scratch import Materializer

# A pattern is either a whole word or a stem of one of these lengths followed by a `*` wildcard.
STEM_LENGTHS = range(3, 9)
# Maximum matches counted per pattern in a labelled document. Each match is a distinct word.
MATCHES_PER_DOCUMENT = 4
# Minimum number of toxic documents containing a pattern, and minimum share of its matches in them.
MIN_TOXIC_DOCUMENTS = 2
MIN_PRECISION = 0.6
# Expected number of benign patterns that pass the significance test by chance.
EXPECTED_SPURIOUS_PATTERNS = 10
# A toxic document stops supporting new patterns once this many of its words are covered.
WORD_COVERAGE_THRESHOLD = 5


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words and single symbols, treating line breaks as full stops."""
    lowered = pc.replace_substring(pc.utf8_lower(texts), "\n", ".")
    lowered = pc.replace_substring(lowered, "’", "'")
    return split_words(pc.replace_substring_regex(lowered, r"[^\pL\pM\pN' ]", r" \0 "))


def _extract_patterns(words: pa.Array) -> list[pa.Array]:
    """Return the patterns matching each word: the word itself and any stems shorter than it."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater(lengths, length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    return [words, *stems]


def _look_up(words: pa.Array, table: Mapping[str, float], default: float) -> np.ndarray:
    indices = pc.index_in(words, pa.array(table.keys(), words.type)).fill_null(
        len(table)
    )
    return np.array([*table.values(), default])[indices.to_numpy()]


def _default_roles() -> dict[str, int]:
    return {
        word: int(role) for role, words in ROLE_WORDS.items() for word in words.split()
    }


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and its lexicon. The defaults detect plain English abuse without training.

    Attributes:
        insults: Additional insult patterns, each mapped to a strength of at most 1.
        bias: The log odds of a document without a matched clause.
        slope: The coefficient of log1p(total clause weight) in the log odds.
        roles: The role of each known word.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    bias: float = -3.0
    slope: float = 5.0
    roles: Mapping[str, int] = field(default_factory=_default_roles)
    grammar: Grammar = field(default_factory=Grammar.compile)

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of matched clauses and their total weight for each text."""
        tokens = _tokenize(texts)
        roles = _look_up(tokens.distinct, self.roles, Role.OTHER).astype(np.int8)
        pattern_strengths = [
            _look_up(patterns, self.insults, 0.0)
            for patterns in _extract_patterns(tokens.distinct)
        ]
        learned_strengths = np.max(pattern_strengths, axis=0)
        is_learned = (roles == Role.OTHER) & (learned_strengths > 0)
        roles[is_learned] = Role.INSULT
        roles, strengths = roles[tokens.codes], np.where(
            is_learned, learned_strengths, 1.0
        )

        bounds = np.union1d(np.flatnonzero(roles == Role.CLAUSE_END), tokens.offsets)
        # The grammar can only match clauses that contain one of these roles.
        triggers = np.flatnonzero((roles == Role.INSULT) | (roles == Role.VIOLENCE))
        clauses = np.unique(np.searchsorted(bounds, triggers, "right") - 1)
        weights = [
            self.grammar.weigh(
                roles[start:end].tolist(), strengths[tokens.codes[start:end]]
            )
            for start, end in zip(bounds[clauses], bounds[clauses + 1])
        ]
        rows = np.searchsorted(tokens.offsets, bounds[clauses], "right") - 1
        counts, totals = (
            np.bincount(rows, values, len(texts)) for values in (None, weights)
        )
        return counts, totals.astype(float)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1), matched `n_clauses` and their total `weight`.

    The score depends only on the text, and every clause is considered. Null and empty texts score
    the same as texts with no match, and equal weights give equal scores. Null or duplicate ids get
    no special handling. Empty input produces empty output.
    """
    matched = _match_clauses(docs.select("doc_id", "text"), model)
    score = 1 / (1 + F.exp(-model.bias - model.slope * F.log1p("weight")))
    return matched.select("doc_id", score.alias("score"), "n_clauses", "weight")


def _match_clauses(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts, weights = map(pa.array, model.match(batch["text"]))
            passthrough = batch.drop_columns("text")
            yield passthrough.append_column("n_clauses", counts).append_column(
                "weight", weights
            )

    schema = f"{texts.drop('text').schema.toDDL()}, n_clauses long, weight double"
    return texts.mapInArrow(match_batches, schema)


def _iter_pattern_occurrences(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, pa.DictionaryArray, pa.Array]]:
    """Yield matches as (row indices, patterns, words) for whole words and for each stem length."""
    tokens = _tokenize(texts)
    row_word_keys = np.sort(tokens.rows() << 32 | tokens.codes)
    rows, word_codes = np.divmod(
        row_word_keys[np.diff(row_word_keys, prepend=-1) > 0], 1 << 32
    )
    for patterns in _extract_patterns(tokens.distinct):
        encoded = patterns.dictionary_encode()
        pattern_codes = encoded.indices.fill_null(-1).to_numpy()[word_codes]
        order = np.argsort(keys := rows << 32 | pattern_codes, kind="stable")
        lagged_keys = np.concatenate([np.full(MATCHES_PER_DOCUMENT, -1), keys[order]])[
            : len(order)
        ]
        selected = order[keys[order] > lagged_keys]
        matched_words = pa.DictionaryArray.from_arrays(
            word_codes[selected], tokens.distinct
        )
        yield rows[selected], encoded.take(word_codes[selected]), matched_words


def _count_patterns(examples: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(examples):
        labels = batch["toxic"].to_numpy()
        for rows, occurrences, _ in _iter_pattern_occurrences(batch["text"]):
            patterns = occurrences.dictionary
            codes = occurrences.indices.to_numpy()
            is_toxic = labels[rows] == 1
            is_first = np.diff(rows << 32 | codes, prepend=-1) > 0
            count = partial(np.bincount, minlength=len(patterns))
            yield pa.record_batch(
                {
                    "pattern": patterns,
                    "matches": count(codes),
                    "toxic": count(codes[is_toxic]),
                    "toxic_documents": count(codes[is_toxic & is_first]),
                }
            )


def _match_pattern_batches(
    examples: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(examples):
        for rows, patterns, words in _iter_pattern_occurrences(batch["text"]):
            yield pa.record_batch(
                {
                    "pattern": patterns.dictionary_decode(),
                    "family": batch["family"].take(rows),
                    "toxic": batch["toxic"].take(rows),
                    "word": words.dictionary_decode(),
                }
            )


def _find_pattern_matches(examples: DataFrame) -> DataFrame:
    return examples.mapInArrow(
        _match_pattern_batches, "pattern string, family long, toxic int, word string"
    )


def _group_matches_by_cluster(matches: DataFrame) -> DataFrame:
    """Collect up to `MATCHES_PER_DOCUMENT` distinct `words` per pattern, cluster and label."""
    words = F.slice(F.sort_array(F.collect_set("word")), 1, MATCHES_PER_DOCUMENT)
    return matches.groupBy("pattern", "family", "toxic").agg(words.alias("words"))


def _find_candidate_patterns(
    examples: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the patterns that are significantly overrepresented in toxic documents.

    Each has a `precision`, a smoothed false-positive count (`misses`) and a gain per newly covered
    match (`worth`).
    """
    schema = "pattern string, matches long, toxic long, toxic_documents long"
    cluster_counts = _group_matches_by_cluster(
        _find_pattern_matches(examples.filter("members > 1"))
    ).select(
        "pattern",
        F.size("words").alias("matches"),
        (F.size("words") * F.col("toxic")).alias("toxic"),
        F.col("toxic").alias("toxic_documents"),
    )
    partial_counts = (
        examples.filter("members = 1")
        .mapInArrow(_count_patterns, schema)
        .union(cluster_counts)
    )
    matches, toxic = F.col("matches"), F.col("toxic")
    sum_exprs = [F.sum(name).alias(name) for name in partial_counts.columns[1:]]
    counts = materializer(
        partial_counts.groupBy("pattern")
        .agg(*sum_exprs)
        .filter(matches > MIN_TOXIC_DOCUMENTS)
    )
    n_patterns, n_matches, n_toxic, _ = (
        n or 0 for n in counts.agg(F.count("*"), *sum_exprs).first()
    )
    base_rate = (n_toxic + 1) / (n_matches + 2)
    # By the Chernoff bound, such a share occurs by chance with probability below
    # exp(-log_likelihood_ratio).
    log_likelihood_ratio = sum(
        F.zeroifnull(count * F.log(count / matches / expected_rate))
        for count, expected_rate in (
            (toxic, base_rate),
            (matches - toxic, 1 - base_rate),
        )
    )
    precision = toxic / (matches + 1)
    candidates = counts.filter(
        (F.col("toxic_documents") >= MIN_TOXIC_DOCUMENTS)
        & (precision >= max(MIN_PRECISION, base_rate))
        & (
            log_likelihood_ratio
            >= math.log(max(n_patterns / EXPECTED_SPURIOUS_PATTERNS, 20))
        )
    )
    return candidates.select(
        "pattern",
        precision.alias("precision"),
        (toxic * (1 / precision - 1)).alias("misses"),
        (precision**2).alias("worth"),
    )


def _filter_uncovered_matches(
    matches: DataFrame, covered_words: Mapping[int, set[str]]
) -> DataFrame:
    """Return matches of uncovered words in clusters still below the coverage threshold."""
    coverage = matches.sparkSession.createDataFrame(
        pa.table(
            {
                "family": pa.array(covered_words.keys(), pa.int64()),
                "found": pa.array(
                    map(list, covered_words.values()), pa.list_(pa.string())
                ),
            }
        )
    )
    is_uncovered = (F.size("found") < WORD_COVERAGE_THRESHOLD) & ~F.array_contains(
        "found", F.col("word")
    )
    joined = matches.join(F.broadcast(coverage), "family", "left")
    return joined.filter(F.isnull("found") | is_uncovered).drop("found")


def _candidate_sort_key(
    candidate: Row, n_uncovered: int
) -> tuple[float, bool, int, str]:
    """Return a key that sorts by descending gain, breaking ties by the most specific pattern."""
    pattern = candidate.pattern
    return -n_uncovered * candidate.worth, pattern.endswith("*"), -len(pattern), pattern


def _get_top_candidates(
    candidates: DataFrame, matches: DataFrame, limit: int
) -> list[Row]:
    """Return the top candidates still supported by `matches`, ordered by `_candidate_sort_key`."""
    pattern = F.col("pattern")
    n_uncovered = F.col("news")
    counts = (
        matches.groupBy("pattern")
        .agg(F.count("*").alias("news"))
        .join(candidates, "pattern")
    )
    eligible = counts.filter(
        n_uncovered >= MIN_PRECISION * (n_uncovered + F.col("misses"))
    )
    sort_keys = (
        -n_uncovered * F.col("worth"),
        pattern.endswith("*"),
        -F.length(pattern),
        pattern,
    )
    return eligible.orderBy(*sort_keys).limit(limit).collect()


def _select_covering_patterns(
    batch: list[Row],
    next_best: Row | None,
    matches: DataFrame,
    covered_words: dict[int, set[str]],
) -> Iterator[Row]:
    """Greedily select patterns that cover toxic documents not yet covered by other patterns.

    This excludes the benign words of a toxic text that was labelled in many variants. Updates each
    cluster's `covered_words` in place, and stops once `next_best`, the best candidate outside the
    batch, could outrank all remaining candidates in it.
    """
    patterns = matches.sparkSession.createDataFrame(
        pa.table({"pattern": [r.pattern for r in batch]})
    )
    grouped = matches.join(F.broadcast(patterns), "pattern").groupBy("pattern")
    matches_by_pattern = dict(
        grouped.agg(F.collect_list(F.struct("family", "word"))).collect()
    )
    heap = sorted(
        (_candidate_sort_key(candidate, candidate.news), candidate)
        for candidate in batch
    )
    while heap and (
        next_best is None or heap[0][0] < _candidate_sort_key(next_best, next_best.news)
    ):
        old_priority, candidate = heapq.heappop(heap)
        uncovered = [
            (cluster_id, word)
            for cluster_id, word in matches_by_pattern[candidate.pattern]
            if len(covered := covered_words.get(cluster_id, ()))
            < WORD_COVERAGE_THRESHOLD
            and word not in covered
        ]
        if len(uncovered) < MIN_PRECISION * (len(uncovered) + candidate.misses):
            continue
        if (priority := _candidate_sort_key(candidate, len(uncovered))) > old_priority:
            heapq.heappush(heap, (priority, candidate))
            continue
        for cluster_id, word in uncovered:
            covered_words.setdefault(cluster_id, set()).add(word)
        yield candidate


def _learn_insult_patterns(
    examples: DataFrame, batch_size: int, materializer: Materializer
) -> dict[str, float]:
    """Select insult patterns from all candidates, recounting uncovered matches for each batch."""
    candidates = materializer(_find_candidate_patterns(examples, materializer))
    toxic_matches = _group_matches_by_cluster(
        semi_join(
            _find_pattern_matches(examples.filter("toxic = 1")), candidates, ["pattern"]
        )
    )
    matches = materializer(
        toxic_matches.select("pattern", "family", F.explode("words").alias("word"))
    )
    insults = {}
    covered_words = {}
    uncovered = matches
    while batch := _get_top_candidates(candidates, uncovered, batch_size + 1):
        next_best = batch.pop() if len(batch) > batch_size else None
        for selected in _select_covering_patterns(
            batch, next_best, uncovered, covered_words
        ):
            insults[selected.pattern] = selected.precision
        if next_best is None:
            break
        uncovered = _filter_uncovered_matches(matches, covered_words)
    return insults


def _with_duplicate_clusters(texts: DataFrame, materializer: Materializer) -> DataFrame:
    """Add each text's near-duplicate cluster id (`family`) and its size per label (`members`)."""
    duplicates = find_near_duplicates(
        texts.select(F.col("key").alias("doc_id"), "text"), count_links=False
    )
    components = (
        duplicates.select("doc_id", "component_id").toDF("key", "family").distinct()
    )
    assignments = materializer(
        texts.select("key", "toxic").join(F.broadcast(components), "key")
    )
    sizes = assignments.groupBy("family", "toxic").agg(F.count("*").alias("members"))
    clusters = materializer(assignments.join(F.broadcast(sizes), ["family", "toxic"]))
    return texts.join(F.broadcast(clusters), ["key", "toxic"])


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit bias and slope by Newton's method, regularized towards the model's current values."""
    log_weight = F.round(F.log1p("weight"), 2)
    bins = (
        _match_clauses(examples, model)
        .groupBy(log_weight, "toxic", "members")
        .count()
        .collect()
    )
    log_weights, labels, cluster_sizes, text_counts = (
        np.array(sorted(bins), float).reshape(-1, 4).T
    )
    counts = text_counts / cluster_sizes
    inputs = np.stack([np.ones_like(log_weights), log_weights])
    prior = [model.bias, model.slope]
    reg_param = 0.5
    coefs = np.zeros(2)
    for _ in range(25):
        probs = (1 + np.tanh(coefs @ inputs / 2)) / 2
        gradient = inputs @ (counts * (probs - labels)) + reg_param * (coefs - prior)
        hessian = (
            inputs * counts * probs * (1 - probs)
        ) @ inputs.T + reg_param * np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient).clip(-2, 2)
    return replace(model, bias=float(coefs[0]), slope=max(float(coefs[1]), 0.0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 30_000,
    batch_size: int = 5_000,
) -> ToxicityModel:
    """Learn additional insult patterns and calibrate the score.

    Args:
        docs: Rows with `doc_id` and `text`. Exact and near-duplicates sharing a label count once.
        labels: Rows with `doc_id` and `toxic` (1 or 0). Other values and null ids are dropped.
        sample_size: Maximum number of labelled rows to train on. Also bounds the label broadcast.
        batch_size: Maximum number of candidate patterns per batch. Does not affect the result.
    """
    if batch_size < 1:
        raise ValueError("A batch needs at least one candidate")
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    sample = valid_labels.orderBy(F.xxhash64("doc_id"), "toxic").limit(sample_size)
    with steps(docs.sparkSession) as materializer:
        texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        distinct_texts = materializer(
            texts.select(F.xxhash64("text").alias("key"), "toxic", "text").distinct()
        )
        examples = _with_duplicate_clusters(distinct_texts, materializer)
        return _calibrate(
            ToxicityModel(_learn_insult_patterns(examples, batch_size, materializer)),
            examples,
        )
