"""Build a filtered, deduplicated, mixed and tokenized training set from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage is materialized as Parquet, so losing an executor only recomputes part of one stage.
Every stage except the last returns input rows and preserves all columns, regardless of their names.
Null and empty texts fail the quality rules; if passed directly to a later stage, they are handled
as documented by its operator. Deduplication keeps one copy of duplicate rows and breaks ties by
smallest id. Texts are never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from samefirm.llm.exact_dedup import drop_exact_duplicates
from samefirm.llm.jaccard import drop_near_duplicates
from samefirm.llm.mixing import cyclic_weights, mix_sources
from samefirm.llm.pieces import Vocabulary, encode_documents
from samefirm.llm.quality import drop_low_quality, fit_reference_profiles
from samefirm.llm.steps import steps
from samefirm.session import build_session
from samefirm.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules."""
    return drop_low_quality(docs, fit_reference_profiles(docs))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts match after whitespace normalization."""
    return drop_exact_duplicates(docs)


def keep_one_of_similars(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, based on shingle similarity."""
    return drop_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times."""
    return mix_sources(docs, cyclic_weights(docs)).documents


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, validated by a round-trip decode."""
    return encode_documents(docs, Vocabulary.load())


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", keep_prose),
    ("exact_dedup", keep_one_of_equals),
    ("jaccard_join", keep_one_of_similars),
    ("source_mix", mix_by_source),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`; the ids go to `output` if it is named."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with steps(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        result = final_stage(spark, docs, sf_dir)
        if output_path is None:
            return materialize(result)
        result.write.parquet(output_path)
    return spark.read.parquet(output_path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)
