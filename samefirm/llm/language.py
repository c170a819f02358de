"""Two-stage language identification: first the family, then the language within it.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. Each family's classifier is trained
only on that family's languages, so its weights focus on separating closely related languages.
Fitting uses a bounded sample; prediction reads each text once, in full, and needs no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.batches import build_list_array, get_bytes_and_offsets, slice_batches
from samefirm.llm.columns import lot
from samefirm.llm.svm import OneVsOneClassifier

UNDETERMINED = "und"

# ISO 639-1 codes of related, easily confused languages. Any other language is its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

FEATURE_BITS = 12
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_BYTES = (2, 3)

_WINDOW_BYTES = 1 << 18
# Maps non-letter ASCII characters to a space.
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32
)
# The prime nearest to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed n-gram relative frequencies."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padding = max(NGRAM_BYTES) - 1
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", lowercased, " " * padding, "")
    )
    counts = np.zeros(len(texts) * NUM_FEATURES, np.float32)
    for start in range(0, len(data) - padding, _WINDOW_BYTES):
        window = _LETTERS_ONLY[data[start : start + _WINDOW_BYTES + padding]]
        length = len(window) - padding
        text_lengths = np.diff(offsets.clip(start, start + length))
        first_row = np.flatnonzero(text_lengths)[0]
        row_offsets = np.repeat(
            np.arange(len(texts) - first_row) * NUM_FEATURES, text_lengths[first_row:]
        )
        ngrams = window[:length]
        is_blank = (window[:length] == 32) & (window[1 : length + 1] == 32)
        for size in range(2, padding + 2):
            ngrams = ngrams << 8 | window[size - 1 : size - 1 + length]
            if size in NGRAM_BYTES:
                buckets = (ngrams * _HASH_MULTIPLIER) >> (32 - FEATURE_BITS)
                window_counts = np.bincount((row_offsets + buckets)[~is_blank])
                counts[first_row * NUM_FEATURES :][
                    : len(window_counts)
                ] += window_counts
    counts = counts.reshape(-1, NUM_FEATURES)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language family classifier, plus one language classifier per family."""

    family: OneVsOneClassifier
    within: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return the `lang_pred`, `score` and `family` of each text."""
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        families = np.full(len(texts), None, object)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        indices = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.within and len(indices):
            features = _extract_features(texts.filter(has_letter))
            families[indices], scores[indices] = self.family.predict(features)
            for family, classifier in self.within.items():
                in_family = families[indices] == family
                languages[indices[in_family]], language_scores = classifier.predict(
                    features[in_family]
                )
                scores[indices[in_family]] *= language_scores
        return {
            "lang_pred": pa.array(languages, pa.string()),
            "score": pa.array(scores),
            "family": pa.array(families, pa.string()),
        }


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, row_bytes=NUM_FEATURES):
        features = build_list_array(
            np.arange(len(batch) + 1) * NUM_FEATURES,
            _extract_features(batch["text"]).ravel(),
        )
        yield batch.drop_columns("text").append_column("features", features)


def fit_identifier(
    docs: DataFrame,
    *,
    sample_size: int = 2048,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageIdentifier:
    """Train an identifier on rows with a non-null `lang` and at least one letter in `text`.

    Every language in those rows is included, however rare. The identifier uses 16 kB per pair of
    families and per pair of languages within a family.

    Args:
        docs: Rows with `doc_id`, `text` and `lang`. The id is used only for sampling.
        sample_size: Maximum number of training documents, split evenly across languages. Each is
            read in full and reduced to a 16 kB feature vector.
        families: Mapping from each family to its languages.

    Raises:
        ValueError: If the sample is too small to include one document per language.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), lot("doc_id", "text").alias("lot"), "text"
    )
    labelled = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    stats_df = labelled.groupBy("lang").agg(
        F.count("*").alias("size"), F.min("lot").alias("lowest")
    )
    lang_stats = stats_df.limit(sample_size + 1).toArrow()
    if len(lang_stats) > sample_size:
        raise ValueError(
            f"There are more languages than a sample_size of {sample_size} can hold"
        )
    # Approximate rank in a random order within each language. The first document is always sampled.
    rank = F.when(
        F.col("lot") > F.col("lowest"), F.col("lot") * F.col("size")
    ).otherwise(0.0)
    candidates = (
        labelled.join(
            F.broadcast(docs.sparkSession.createDataFrame(lang_stats)), "lang"
        )
        .select("lang", rank.alias("place"), "text")
        .filter(F.col("place") < sample_size / max(len(lang_stats), 1))
        .distinct()
    )
    featurized = candidates.mapInArrow(
        _featurize_batches, "lang string, place double, features array<float>"
    )
    sample = featurized.orderBy("place", "lang").limit(sample_size).toArrow()

    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    languages = np.array(sample["lang"].to_pylist(), object)
    family_by_lang = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = np.array(
        [family_by_lang.get(language, language) for language in languages], object
    )
    classifiers = {
        family: OneVsOneClassifier.fit(
            features, languages, sorted(set(languages[family_labels == family]))
        )
        for family in sorted(set(family_labels))
    }
    return LanguageIdentifier(
        OneVsOneClassifier.fit(features, family_labels, list(classifiers)), classifiers
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` (up to 1) and `family`.

    Predictions use the full text and nothing else. A text that is null or has no letters gets
    `und` with a score of 0, as does every text if the training set was empty. Ties go to the label
    that sorts first. Rows with null or duplicate ids are treated like any other.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, row_bytes=NUM_FEATURES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **identifier.predict(batch["text"])}
            )

    id_ddl = docs.select("doc_id").schema.toDDL()
    schema = f"{id_ddl}, lang_pred string, score double, family string"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
