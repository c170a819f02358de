"""Document scoring with a gated recurrent language model trained on the corpus.

Tokens are ASCII-lowercased words, plus one end-of-sequence (EOS) token per document. Each frequent
word has a dedicated symbol in the network. Every other word is bucketed by the hash of its suffix
and shares that bucket's probability in proportion to its corpus count. The network's size is thus
fixed, while the vocabulary is open, grows with the corpus and stays in a distributed table.

Training warms up on a bounded sample in a single task, then makes one pass over all documents:
each task trains a replica of the network on its own partition, and the parameters are averaged
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefirm.llm.batches import (
    TokenizedTexts,
    build_list_array,
    lengths_to_offsets,
    slice_batches,
    split_words,
)
from samefirm.llm.columns import lot
from samefirm.llm.recurrent import EOS_ID, Network, Trainer
from samefirm.llm.steps import steps
from samefirm.operators.joins import skew_join
from samefirm.sources.scratch import materialize

# Additive smoothing applied to every count, including that of unknown words.
SMOOTHING = 0.5
SUFFIX_LENGTH = 3

_SLICE_BYTES = 4 << 20
# Parameters are averaged as integer multiples of this step, so summation order does not matter.
_QUANTIZATION_STEP = 2.0**-20


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training settings.

    Attributes:
        own_symbols: Number of most frequent words that get a dedicated symbol.
        ending_symbols: Number of suffix hash buckets shared by the remaining words.
        inputs: Embedding size.
        hidden: Hidden state size.
        listed_words: Maximum number of word counts sent to every task. The rest are joined in.
        warm_up_tokens: Approximate number of tokens to train on during warm-up.
        warm_up_passes: Maximum number of warm-up passes if the corpus has fewer tokens than that.
        averagings: Number of parameter averaging rounds during the pass over all documents.
    """

    own_symbols: int = 1023
    ending_symbols: int = 1024
    inputs: int = 16
    hidden: int = 24
    listed_words: int = 1 << 17
    warm_up_tokens: int = 600_000
    warm_up_passes: int = 2
    averagings: int = 2


@dataclass(frozen=True)
class Alphabet:
    """Maps words to symbols: first EOS, then the `frequent` words, then the suffix buckets."""

    frequent: pa.Array
    # The symbol for each suffix hash bucket.
    endings: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        """Return the symbol of each word."""
        suffixes = pc.utf8_slice_codeunits(words, -SUFFIX_LENGTH).dictionary_encode()
        hashes = [
            zlib.crc32(suffix)
            for suffix in suffixes.dictionary.cast(pa.large_binary()).to_pylist()
        ]
        suffix_symbols = self.endings[np.array(hashes, np.int64) % len(self.endings)]
        word_symbols = (
            pc.index_in(words, self.frequent.cast(words.type)).fill_null(-1).to_numpy()
            + 1
        )
        return np.where(
            word_symbols > 0, word_symbols, suffix_symbols[suffixes.indices.to_numpy()]
        ).astype(np.uint16)

    def spell(
        self, words: TokenizedTexts, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts as concatenated EOS-terminated symbol sequences, with their offsets."""
        encoded = np.insert(symbols[words.codes], words.offsets[1:], EOS_ID)
        return encoded, words.offsets + np.arange(len(words.offsets))


@dataclass(frozen=True)
class Scorer:
    """The part of the model sent to every task. Its size is bounded by the config."""

    alphabet: Alphabet
    network: Network
    # The `word` and `count` of the most frequent words.
    listed: pa.Table
    # The total smoothed count of the words mapped to each symbol.
    symbol_counts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, with its training counts of `documents`, `tokens` and `distinct` tokens."""

    scorer: Scorer
    unlisted: DataFrame
    documents: int
    tokens: int
    distinct: int


def _tokenize(batch: pa.RecordBatch) -> TokenizedTexts:
    return split_words(pc.ascii_lower(batch["text"]))


def _count_words(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch, representing each document's EOS token as the empty string."""
    for batch in slice_batches(texts, _SLICE_BYTES):
        words = _tokenize(batch)
        counts = np.bincount(words.codes, minlength=len(words.distinct))
        yield pa.record_batch({"word": words.distinct, "count": counts})
        yield pa.record_batch(
            {"word": pa.array([""], words.distinct.type), "count": [len(batch)]}
        )


def _find_min_word_count(word_counts: DataFrame, max_words: int) -> int:
    """Return the lowest count threshold that at most `max_words` words reach."""
    histogram = word_counts.groupBy(F.col("count").alias("times")).count()
    top_bins = histogram.orderBy(F.desc("times")).limit(max_words + 1).toArrow()
    excluded_counts = top_bins["times"].to_numpy()[
        np.cumsum(top_bins["count"].to_numpy()) > max_words
    ]
    return int(excluded_counts[0]) + 1 if len(excluded_counts) else 0


def _init_scorer(
    word_counts: DataFrame,
    top_words: pa.Table,
    n_docs: int,
    config: LanguageModelConfig,
) -> Scorer:
    frequent = top_words.slice(0, config.own_symbols)
    n_buckets = config.ending_symbols
    bucket = F.crc32(F.right("word", F.lit(SUFFIX_LENGTH))) % n_buckets
    bucket_counts = np.full(n_buckets, SMOOTHING)
    for bucket_id, n_tokens, n_distinct in (
        word_counts.groupBy(bucket).agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_counts[bucket_id] += n_tokens + SMOOTHING * n_distinct
    frequent_words = frequent["word"].combine_chunks()
    frequent_counts = frequent["count"].to_numpy() + SMOOTHING
    suffix_alphabet = Alphabet(frequent_words.slice(0, 0), np.arange(n_buckets))
    bucket_counts -= np.bincount(
        suffix_alphabet.of_words(frequent_words), frequent_counts, n_buckets
    )

    bucket_order = np.argsort(-bucket_counts, kind="stable")
    symbol_counts = np.concatenate(
        [[n_docs + SMOOTHING], frequent_counts, bucket_counts[bucket_order]]
    )
    suffix_symbols = 1 + len(frequent_counts) + np.argsort(bucket_order)
    alphabet = Alphabet(
        pa.array(frequent_words.to_pylist(), pa.string()), suffix_symbols
    )
    network = Network.initial(symbol_counts, config.inputs, config.hidden)
    return Scorer(alphabet, network, top_words, symbol_counts)


def _train_partition(
    alphabet: Alphabet,
    network: Network,
    rate: float,
    lanes: int,
    texts: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    trainer, n_tokens = Trainer(network, rate), 0
    for batch in slice_batches(texts, _SLICE_BYTES):
        words = _tokenize(batch)
        symbols, _ = alphabet.spell(words, alphabet.of_words(words.distinct))
        trainer.learn(symbols, lanes)
        n_tokens += len(symbols)
    if n_tokens:
        quantized = np.rint(trainer.network.vector / _QUANTIZATION_STEP).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "tokens": [n_tokens],
                "vector": build_list_array([0, len(quantized)], quantized),
            }
        )


def _train_and_average(
    scorer: Scorer, texts: DataFrame, rate: float, lanes: int
) -> Scorer:
    """Train one replica per partition and average them, weighted by token count in thousands."""
    train = partial(_train_partition, scorer.alphabet, scorer.network, rate, lanes)
    replicas = texts.select("text").mapInArrow(train, "tokens long, vector array<int>")
    weight = F.ceil(F.col("tokens") / 1000)
    mean = (F.sum(weight * F.col("col")) / F.sum(weight) * _QUANTIZATION_STEP).cast(
        "float"
    )
    means = (
        replicas.select("tokens", F.posexplode("vector"))
        .groupBy("pos")
        .agg(mean)
        .toArrow()
    )
    if not len(means):
        return scorer
    vector = means.sort_by("pos")[1].to_numpy()
    return replace(scorer, network=replace(scorer.network, vector=vector))


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Count tokens and train the network on all rows of `doc_id` and `text`.

    Null texts are treated as empty, and duplicate rows are each counted. Frequency ties go to the
    word that sorts first. Empty input leaves the network untrained.
    """
    if config.own_symbols + config.ending_symbols >= 1 << 16:
        raise ValueError("A network has fewer than 65,536 symbols")
    with steps(docs.sparkSession):
        partial_counts = docs.select("text").mapInArrow(
            _count_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
    eos_count = F.sum(F.when(F.col("word") == "", F.col("count")))
    totals = counts.agg(eos_count, F.sum("count"), F.count("*")).first()
    n_docs, n_tokens, n_distinct = (total or 0 for total in totals)
    word_counts = counts.filter(F.col("word") != "")
    is_listed = F.col("count") >= _find_min_word_count(word_counts, config.listed_words)
    sort_keys = [("count", "descending"), ("word", "ascending")]
    top_words = (
        word_counts.filter(is_listed).toArrow().sort_by(sort_keys).combine_chunks()
    )
    scorer = _init_scorer(word_counts, top_words, n_docs, config)

    epochs = min(config.warm_up_tokens / max(n_tokens, 1), config.warm_up_passes)
    epoch_indices = F.sequence(F.lit(0), F.lit(math.ceil(epochs) - 1))
    epoch_docs = docs.select("doc_id", "text", F.explode(epoch_indices).alias("turn"))
    candidates = epoch_docs.withColumn(
        "place", F.col("turn") + lot("turn", "doc_id", "text")
    )
    # Duplicate rows get the same sampling key, so deduplicate to keep the sample bounded.
    warm_up = (
        candidates.filter(F.col("place") < epochs).select("place", "text").distinct()
    )
    scorer = _train_and_average(
        scorer, warm_up.repartition(1).sortWithinPartitions("place"), 0.02, 64
    )
    for round_index in range(config.averagings):
        round_docs = docs.filter(
            F.floor(lot("doc_id") * config.averagings) == round_index
        )
        scorer = _train_and_average(scorer, round_docs, 0.01 / (1 + round_index), 512)
    return LanguageModel(
        scorer, word_counts.filter(~is_listed), n_docs, n_tokens, n_distinct
    )


def _score_batches(
    scorer: Scorer, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score each text, treating all of its `unlisted` words as unknown."""
    for batch in slice_batches(docs, _SLICE_BYTES):
        words = _tokenize(batch)
        top_words = scorer.listed["word"].cast(words.distinct.type)
        indices = pc.index_in(words.distinct, top_words).fill_null(-1).to_numpy()
        counts = np.append(scorer.listed["count"].to_numpy(), 0)[indices]
        symbols = scorer.alphabet.of_words(words.distinct)
        log_likelihoods = scorer.network.log_likelihoods(
            *scorer.alphabet.spell(words, symbols)
        )
        log_counts = words.totals(np.log10(counts + SMOOTHING))
        emission_log_probs = log_counts - words.totals(
            np.log10(scorer.symbol_counts[symbols])
        )
        is_unlisted = (indices < 0)[words.codes]
        unlisted = words.distinct.take(words.codes[is_unlisted])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_listed": words.totals(indices >= 0).astype(np.int64),
                "log_counts": log_counts,
                "score": log_likelihoods / math.log(10) + emission_log_probs,
                "unlisted": build_list_array(
                    lengths_to_offsets(is_unlisted)[words.offsets], unlisted
                ),
            }
        )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the log10 probability of the full text including EOS, with the hidden state carried
    through texts of any length. `base_score` is the same under smoothed unigram counts alone, and
    `n_known` counts the tokens seen in training. A null or empty text has only the EOS token. Rows
    are scored independently, even with null or duplicate ids. Empty input gives empty output.
    """
    schema = (
        f"{docs.select('doc_id').schema.toDDL()}, n_words long, n_listed long,"
        " log_counts double, score double, unlisted array<string>"
    )
    with steps(docs.sparkSession) as persist:
        scored = docs.select("doc_id", "text").mapInArrow(
            partial(_score_batches, model.scorer), schema
        )
        scored = persist(scored.withColumn("row", F.monotonically_increasing_id()))
        unlisted = scored.select("row", F.explode("unlisted").alias("word"))
        correction = F.log10(F.col("count") / SMOOTHING + 1)
        # Use fixed-point integers so that the sum does not depend on row order.
        corrections = model.unlisted.select(
            "word", (correction * 2.0**32).cast("long").alias("gain")
        )
        matched = skew_join(unlisted, corrections, ["word"]).groupBy("row")
        matched = matched.agg(
            F.count("*").alias("n_found"), (F.sum("gain") / 2.0**32).alias("gain")
        )
        doc_totals = materialize(
            scored.drop("unlisted").join(matched, "row", "left").drop("row")
        )

    n_tokens = F.col("n_words") + 1
    correction = F.zeroifnull("gain")
    log_counts = (
        F.col("log_counts") + correction + math.log10(model.documents + SMOOTHING)
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    score = F.col("score") + correction
    return doc_totals.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_listed") + F.zeroifnull("n_found") + min(model.documents, 1)).alias(
            "n_known"
        ),
        (log_counts - n_tokens * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )
