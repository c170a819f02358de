"""Jobs that run each operator with its production settings on a folder of `<table>.parquet`.

Jobs that train a model exclude one fold of the documents and flag it as `held_out`, so that their
output shows how well the model performs on unseen texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefirm.llm.columns import fold_index, single_spaced, text_or_empty
from samefirm.llm.exact_dedup import find_exact_duplicates
from samefirm.llm.jaccard import find_near_duplicates
from samefirm.llm.language import fit_identifier, identify_languages
from samefirm.llm.lm_scoring import fit_language_model, score_documents
from samefirm.llm.mixing import cyclic_weights, mix_sources
from samefirm.llm.pieces import Vocabulary, encode_documents
from samefirm.llm.quality import evaluate_quality, fit_reference_profiles
from samefirm.llm.sharding import assign_shards
from samefirm.llm.toxicity import fit_toxicity, score_toxicity
from samefirm.llm.warc import describe_pages, read_records, write_archives
from samefirm.sources.scratch import shared_folder

SHARDS = 8


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 1, 2, 3."""
    docs = _table(spark, folder)
    allocation = mix_sources(docs, cyclic_weights(docs)).allocation
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = _table(spark, folder)
    held_out = (fold_index(4) == 2).eqNullSafe(True)
    predictions = identify_languages(docs, fit_identifier(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def piece_encoding(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    return encode_documents(_table(spark, folder), Vocabulary.load(model_file))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read them back."""
    with shared_folder(spark).temporary_child("archives") as temp_dir:
        archives = write_archives(_table(spark, folder, "pages"), temp_dir.path)
        return describe_pages(read_records(archives))


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on four of five folds."""
    docs = _table(spark, folder)
    held_out = (fold_index(5) == 1).eqNullSafe(True)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics and whether it resembles prose in its language."""
    docs = _table(spark, folder)
    return evaluate_quality(docs, fit_reference_profiles(docs))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, with whitespace normalized."""
    digest = F.sha2(single_spaced(text_or_empty()), 256).alias("text_sha256")
    duplicates = find_exact_duplicates(_table(spark, folder), carry=[digest])
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", "carried.text_sha256"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's near-duplicate links and connected component by shingle similarity."""
    return find_near_duplicates(_table(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, training on four of five label folds."""
    docs = _table(spark, folder)
    held_out = (fold_index(5) == 0).eqNullSafe(True)
    model = fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses", "weight"
    )


def sharding(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, keeping identical texts together."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    return assign_shards(_table(spark, folder), shards, carry=[checksum]).select(
        "doc_id",
        "size",
        "carried.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
