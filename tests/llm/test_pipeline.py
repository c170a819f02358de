"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.comparing import column
from tests.llm.corpus import make_edge_case_docs, make_doc, make_docs_df, generate_prose


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        make_doc(n, generate_prose(n, 200), source="b" if n < 4 else "a")
        for n in range(40)
    ]
    # Synthetic bad records: a low-quality text, an exact duplicate and a near duplicate.
    bad_docs = [
        make_doc(50, generate_prose("junk").upper().replace(" ", "### ")),
        make_doc(51, generate_prose(1, 200).replace(" ", "  ")),
        make_doc(52, generate_prose(2, 200) + "the end"),
    ]
    docs_df = make_docs_df(
        spark,
        clean_docs
        + bad_docs
        + [doc for doc in make_edge_case_docs() if doc["doc_id"] != 1006],
    )
    input_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(column(docs_df, "doc_id"))

    deduplicated_ids = Counter([*range(40), 1008, 1009, 1009, None, None])
    assert ids_by_stage["quality_rules"] == deduplicated_ids + Counter(
        [51, 52, 1008, 1008, None, None]
    )
    assert ids_by_stage["exact_dedup"] == deduplicated_ids + Counter([52])
    assert ids_by_stage["jaccard_join"] == deduplicated_ids
    assert ids_by_stage["source_mix"].keys() < deduplicated_ids.keys()
    assert [ids_by_stage["source_mix"][doc_id] for doc_id in range(4)] == [3] * 4
    assert ids_by_stage["piece_encoding"] == ids_by_stage["source_mix"]
    assert set(column(docs_df, "round_trip")) == {True}


@pytest.mark.parametrize("texts", [[], [generate_prose("long", 60_000), None]])
def test_run_handles_empty_input_and_very_long_texts(spark, tmp_path, texts):
    docs_df = make_docs_df(spark, [make_doc(n, text) for n, text in enumerate(texts)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = str(tmp_path / "ids") if texts else None
    assert column(run(spark, str(tmp_path), output_dir), "doc_id") == [0][: len(texts)]
