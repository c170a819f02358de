"""Document quality filtering based on distribution divergence.

Prose in a given language has a stable distribution of character classes and common words. Keyword
lists, all-caps text, tables and symbol noise do not. Each document's two histograms are compared
with its language's reference using Jensen-Shannon distance (0 if identical, 1 if disjoint).

Evaluation requires no shuffle and takes O(n log n) time for a text of n words.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.columns import text_or_empty, row_struct, split_on_whitespace
from samefirm.llm.steps import split_by_bitmap_filter, steps
from samefirm.operators.ordering import top_n_per_group

SYMBOLS = "#*$%&|<>"
REPEAT_NGRAM_SIZE = 3
# A common word must occur at least once per this many words, which bounds the candidate count.
COMMON_WORD_INVERSE_FREQUENCY = 1000
# Prose of n words is expected to have at least n ** LEXICAL_DIVERSITY_EXPONENT distinct words.
LEXICAL_DIVERSITY_EXPONENT = 0.75

# Uppercase letters, caseless letters and marks, digits, markup symbols and punctuation. Each
# character is counted in the first class it matches.
_RARE_CHAR_CLASSES = (r"\p{Lu}", r"\p{L}\p{M}", r"\p{N}", SYMBOLS, r"\p{P}")
# Histogram order: whitespace, lowercase letters, the classes above, then all other characters.
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

# Each word n-gram is packed into a long: its hash in the high bits, its start in these low bits.
_START_BITS = 31
_START_MASK = (1 << _START_BITS) - 1

_REFERENCES_TYPE = (
    "array<struct<lang:string, class_shares:array<double>,"
    " common_words:array<string>, word_shares:array<double>>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count. Shorter documents fail, as their histograms are unreliable.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
        max_class_distance: Maximum character class distance for a long document.
        max_word_distance: Maximum common word distance for a long document.
        noise_allowance: Tolerance for sampling noise in short texts. The squared distance
            thresholds increase by this multiple of the divergence expected at the text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.2
    max_word_distance: float = 0.3
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class ReferenceProfile:
    """Expected character class and word distributions for prose in one language.

    `word_shares` holds the proportions of words with no letters, uncommon words, and each common
    word, in that order.
    """

    lang: str | None
    class_shares: list[float]
    common_words: list[str]
    word_shares: list[float]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so it is evaluated only once, even if `body` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the base-2 distance between a histogram and a distribution; null if counts total 0."""

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(x) for x in (p, q)
        )
        return sum(kl_terms) / 2

    def divergence_terms(histogram: Column) -> Column:
        return _let(
            _sum(histogram),
            lambda n: F.zip_with(
                histogram, probabilities, lambda c, q: divergence(F.try_divide(c, n), q)
            ),
        )

    return F.sqrt(F.abs(_sum(_let(counts, divergence_terms))))


def _with_char_class_counts(
    docs: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Tokenize `text` into `words` and add `class_counts` and the `letterless` word count."""
    text, skeleton = F.col("text"), F.col("skeleton")
    # Collapse each run of lowercase words to one letter so the later regexes scan less text.
    collapsed = F.regexp_replace(text, r"\p{Ll}(?:[\p{Ll}\s]*\p{Ll})?", "a")
    tokenized = docs.select(*passthrough_cols, "lang", text_or_empty().alias("text"))
    tokenized = tokenized.withColumns(
        {"words": split_on_whitespace(text), "skeleton": collapsed}
    )
    remainder = F.regexp_replace(skeleton, r"[a\s]+", "")
    # Strip each class in turn; the decrease in length is the count for that class.
    lengths = [F.length(text), F.length(F.concat_ws("", "words")), F.length(remainder)]
    for char_class in _RARE_CHAR_CLASSES:
        remainder = F.regexp_replace(remainder, f"[{char_class}]+", "")
        lengths.append(F.length(remainder))
    chars_left = F.col("left")
    return tokenized.withColumn("left", F.array(*lengths, F.lit(0))).withColumns(
        {
            "class_counts": F.array(
                *[chars_left[i] - chars_left[i + 1] for i in range(_NUM_CHAR_CLASSES)]
            ),
            "n_chars": chars_left[0],
            "word_chars": chars_left[1].cast("long"),
            "n_words": F.size("words").cast("long"),
            "letterless": F.regexp_count(skeleton, F.lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")),
        }
    )


def _is_reference_eligible(words: Column, min_words: int) -> Column:
    """Check whether a text has enough length and lexical diversity to contribute to a reference."""
    is_diverse = (
        F.size(F.array_distinct(words)) >= F.size(words) ** LEXICAL_DIVERSITY_EXPONENT
    )
    return (F.size(words) >= max(min_words, 1)) & is_diverse


def _build_text_profiles(texts: DataFrame, min_words: int) -> DataFrame:
    """Profile each distinct text: `copies`, word count, and class and letterless word `shares`."""
    shares = [
        F.try_divide(F.col("class_counts")[i], "n_chars")
        for i in range(_NUM_CHAR_CLASSES)
    ]
    shares.append(F.try_divide("letterless", "n_words"))
    # Rounding to about 1,000 distinct values bounds the aggregation state of the exact median.
    rounded_shares = F.array(*[F.round(share, 3) for share in shares]).alias("shares")
    n_alpha_words = (F.col("n_words") - F.col("letterless")).alias("lettered")
    is_eligible = _is_reference_eligible(F.col("words"), min_words).alias("teaches")
    profiles = _with_char_class_counts(texts, "key").select(
        "key", "lang", n_alpha_words, is_eligible, rounded_shares
    )
    return profiles.groupBy(*profiles.columns).agg(F.count("*").alias("copies"))


def _has_language() -> Column:
    """Check whether a row's `lang` is neither null nor empty."""
    return (F.length("lang") > 0).eqNullSafe(True)


def _find_common_words(
    texts: DataFrame, languages: DataFrame, top_n: int, max_length: int
) -> DataFrame:
    """Return the most frequent short words and their counts per `language`, as `common`."""
    language_ids = F.broadcast(
        languages.select(F.col("lang").alias("name"), "language")
    )
    matched_texts = texts.join(language_ids, F.col("lang").eqNullSafe(F.col("name")))
    word = F.explode(split_on_whitespace(text_or_empty())).alias("word")
    short_words = matched_texts.select("language", word).filter(
        F.length("word") <= max_length
    )
    counts = (
        short_words.groupBy("language", "word")
        .count()
        .filter(F.col("word").rlike(r"\p{L}"))
    )
    counts = counts.join(
        F.broadcast(languages.select("language", "lettered")), "language"
    )
    frequent_words = counts.filter(
        F.col("count") * COMMON_WORD_INVERSE_FREQUENCY >= F.col("lettered")
    )
    top_words = top_n_per_group(
        frequent_words, ["language"], [F.desc("count"), "word"], top_n
    )
    return top_words.groupBy("language").agg(
        F.collect_list(F.struct("word", "count")).alias("common")
    )


def fit_reference_profiles(
    docs: DataFrame,
    *,
    common_words: int = 16,
    max_word_length: int = 5,
    min_words: int = QualityRules.min_words,
    min_documents: int = 5,
) -> list[ReferenceProfile]:
    """Fit a reference profile per language from all distinct texts of at least `min_words` words.

    Texts are deduplicated, those with low lexical diversity are excluded, and class shares are
    medians, so neither junk nor duplicates skew a profile. The common words are function words:
    the most frequent words that contain a letter and have at most `max_word_length` characters.
    Longer words would reflect the topic more than the language.

    Every named language with at least `min_documents` eligible texts gets a profile, with no cap
    on the number of languages. Texts with a null or empty language are used only as a fallback
    when no named language qualifies.
    """
    if not 0 < common_words < 128:
        raise ValueError("A reference has from 1 to 127 common words")
    texts = docs.select("lang", "text", F.xxhash64("lang", "text").alias("key"))
    with steps(docs.sparkSession) as materialize:
        profiles = materialize(_build_text_profiles(texts, min_words))
        medians = [F.median(F.col("shares")[i]) for i in range(_NUM_CHAR_CLASSES + 1)]
        eligible_profiles = profiles.filter("teaches")
        language_stats = eligible_profiles.groupBy("lang").agg(
            F.count("*").alias("texts"),
            F.sum("lettered").alias("lettered"),
            F.array(*medians).alias("medians"),
        )
        language_stats = materialize(
            language_stats.withColumn("language", F.monotonically_increasing_id())
        )
        named_languages = language_stats.filter(
            _has_language() & (F.col("texts") >= min_documents)
        )
        languages = (
            language_stats.filter(~_has_language())
            if named_languages.isEmpty()
            else named_languages
        )
        flagged_texts, valid_texts = split_by_bitmap_filter(
            texts, profiles.filter("copies > 1 OR NOT teaches"), "key"
        )
        is_eligible = _let(
            split_on_whitespace(F.col("text")),
            lambda words: _is_reference_eligible(words, min_words),
        )
        cleaned_texts = flagged_texts.distinct().withColumn(
            "text", F.when(is_eligible, F.col("text"))
        )
        top_words = _find_common_words(
            valid_texts.union(cleaned_texts), languages, common_words, max_word_length
        )
        language_rows = languages.join(top_words, "language", "left").collect()

    references = []
    for row in sorted(
        language_rows, key=lambda row: (-row.texts, row.lang is not None, row.lang)
    ):
        common_counts = dict(
            sorted(row.common or [], key=lambda entry: (-entry["count"], entry["word"]))
        )
        *class_medians, letterless_share = row.medians
        other_counts = [
            letterless_share * row.lettered,
            row.lettered - sum(common_counts.values()),
        ]
        word_shares = _to_proportions([*other_counts, *common_counts.values()])
        references.append(
            ReferenceProfile(
                row.lang, _to_proportions(class_medians), [*common_counts], word_shares
            )
        )
    return references


def _to_proportions(values: Sequence[float]) -> list[float]:
    return [value / (sum(values) or 1) for value in values]


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return _let(
        nonblank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _packed_ngram_hashes(words: Column) -> Column:
    """Return a packed (hash, start) value per word n-gram, sorted so equal hashes are adjacent."""

    def pack_ngram(first_word: Column, start: Column) -> Column:
        next_words = [
            F.get(words, start + offset) for offset in range(1, REPEAT_NGRAM_SIZE)
        ]
        return F.shiftleft(F.xxhash64(first_word, *next_words), _START_BITS).bitwiseOR(
            start
        )

    n_ngrams = F.greatest(F.size(words) - (REPEAT_NGRAM_SIZE - 1), F.lit(0))
    return F.sort_array(F.slice(F.transform(words, pack_ngram), 1, n_ngrams))


def _adjacent_duplicates(
    sorted_items: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Return both elements of every adjacent pair that satisfies `is_match`."""

    def pair_if_match(left: Column, right: Column) -> Column:
        return F.when(is_match(left, right), F.array(left, right)).otherwise(F.array())

    return F.flatten(
        F.zip_with(
            sorted_items, F.slice(sorted_items, 2, F.size(sorted_items)), pair_if_match
        )
    )


def _candidate_duplicate_ngrams(words: Column, packed_hashes: Column) -> Column:
    """Return the `wording` and `start` of n-grams that share a hash, with duplicates adjacent."""

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_START_MASK).cast("int")
        ngram_text = F.concat_ws(
            " ", *[F.get(words, start + i) for i in range(REPEAT_NGRAM_SIZE)]
        )
        ngram_hash = F.shiftright(packed, _START_BITS)
        return F.struct(
            ngram_hash.alias("hash"), ngram_text.alias("wording"), start.alias("start")
        )

    candidates = _adjacent_duplicates(
        packed_hashes, lambda left, right: left.bitwiseOR(_START_MASK) >= right
    )
    return F.sort_array(F.transform(F.array_distinct(candidates), unpack_ngram))


def _count_repeated_words(candidates: Column) -> Column:
    duplicates = _adjacent_duplicates(
        candidates, lambda left, right: left["wording"] == right["wording"]
    )
    positions = F.transform(
        duplicates["start"],
        lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1),
    )
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")


def _word_histogram(words: Column, common_words: Column) -> Column:
    """Build a word histogram with the same bins as a reference's `word_shares`.

    Only words short enough to be common are looked up, and each is encoded as a single character.
    """

    def encode_words(max_bytes: Column) -> Column:
        short_words = F.filter(words, lambda word: F.octet_length(word) <= max_bytes)
        codes = F.transform(
            short_words, lambda word: F.char(F.array_position(common_words, word))
        )
        return F.concat_ws("", codes)

    def count_codes(codes: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, i: F.octet_length(codes)
            - F.octet_length(F.replace(codes, F.char(i + 1))),
        )

    def prepend_other_bins(counts: Column) -> Column:
        n_uncommon = F.size(words) - F.col("letterless") - _sum(counts).cast("int")
        return F.concat(F.array("letterless", n_uncommon), counts)

    max_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    return _let(_let(_let(max_bytes, encode_words), count_codes), prepend_other_bins)


def _with_language_reference(docs: DataFrame, references: Column) -> DataFrame:
    """Add an `own` column with the references for the row's language, or null if there are none."""
    exploded = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(references).alias("one")
    )
    references_by_lang = exploded.groupBy(F.col("one.lang").alias("lang")).agg(
        F.collect_list("one").alias("own")
    )
    return docs.join(F.broadcast(references_by_lang), "lang", "left")


def _nearest_reference(references: Column) -> Column:
    def compute_distances(reference: Column) -> Column:
        word_counts = _word_histogram(F.col("words"), reference["common_words"])
        return F.struct(
            jensen_shannon_distance(word_counts, reference["word_shares"]).alias(
                "words"
            ),
            jensen_shannon_distance(
                F.col("class_counts"), reference["class_shares"]
            ).alias("classes"),
            reference["lang"].alias("lang"),
            F.size(reference["word_shares"]).alias("bins"),
        )

    return F.array_min(F.transform(references, compute_distances))


def _apply_quality_rules(
    docs: DataFrame,
    key: Column,
    references: Sequence[ReferenceProfile],
    rules: QualityRules,
) -> DataFrame:
    words, nearest = F.col("words"), F.col("nearest")
    all_references = F.from_json(
        F.lit(json.dumps([asdict(ref) for ref in references])), _REFERENCES_TYPE
    )
    texts = _with_language_reference(
        docs.select(key.alias("key"), "lang", "text"), all_references
    )
    base_metrics = _with_char_class_counts(texts, "key", "own").select(
        "key",
        "n_words",
        "word_chars",
        F.col("class_counts")[2 + _RARE_CHAR_CLASSES.index(SYMBOLS)]
        .cast("long")
        .alias("n_symbols"),
        _count_duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        words,
        _packed_ngram_hashes(words).alias("windows"),
        _nearest_reference(F.coalesce("own", all_references)).alias("nearest"),
        (F.isnotnull("own") | ~_has_language()).alias("comparable"),
    )
    with_candidates = base_metrics.withColumn(
        "windows", _candidate_duplicate_ngrams(words, F.col("windows"))
    )
    with_repeats = with_candidates.drop("words").withColumn(
        "n_repeat_words", _count_repeated_words(F.col("windows"))
    )
    # The generator blocks predicate pushdown, which would compute each metric several times.
    metrics = with_repeats.select(
        F.inline(F.array(F.struct(*with_repeats.drop("windows").columns)))
    )

    def exceeds_threshold(
        distance: Column, threshold: float, degrees_of_freedom: Column | int
    ) -> Column:
        sampling_noise = F.try_divide(
            F.lit(degrees_of_freedom) / (8 * math.log(2)), "n_words"
        )
        return (
            distance**2 > threshold**2 + rules.noise_allowance * sampling_noise
        ).eqNullSafe(True)

    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    is_class_outlier = exceeds_threshold(
        nearest["classes"], rules.max_class_distance, _NUM_CHAR_CLASSES - 1
    )
    is_word_outlier = exceeds_threshold(
        nearest["words"], rules.max_word_distance, nearest["bins"] - 1
    )
    return metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(
                base_failed
                | (F.col("comparable") & (is_class_outlier | is_word_outlier))
            ),
            "reference_lang": nearest["lang"],
            "class_distance": nearest["classes"],
            "word_distance": nearest["words"],
        }
    ).drop("nearest", "comparable")


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics and a `kept` flag for each row of `doc_id`, `text` and `lang`.

    The metrics cover the full text, regardless of length: `n_words`; `word_chars`, the characters
    in words; `n_symbols`; `n_dup_lines`, the non-blank lines that duplicate an earlier line;
    `n_repeat_words`, the words covered by repeated trigrams; and `class_distance` and
    `word_distance` to `reference_lang`. `base_failed` flags texts that are too short or repetitive.

    A document with a null or empty language is checked against the nearest reference. If a named
    language has no reference, distances to the nearest one are still reported, but only the base
    rules apply, since good prose need not resemble another language. With no references at all,
    the distances are null and only the base rules apply. A null text is treated as empty, has null
    distances and fails. Rows are evaluated independently, even if their ids are null or duplicated.
    """
    return _apply_quality_rules(
        docs, F.col("doc_id"), references, rules
    ).withColumnRenamed("key", "doc_id")


def drop_low_quality(
    docs: DataFrame,
    references: Sequence[ReferenceProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    return (
        _apply_quality_rules(docs, row_struct(), references, rules)
        .filter("kept")
        .select("key.*")
    )
