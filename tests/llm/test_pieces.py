"""Test encoding against the SentencePiece library and verify the encode/decode round trip."""

import os
from collections import Counter
from itertools import cycle, islice
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from samefirm.llm import jobs, viterbi
from samefirm.llm.pieces import (
    DEFAULT_MODEL,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from tests.comparing import column
from tests.llm.corpus import (
    make_edge_case_docs,
    make_doc,
    make_docs_df,
    generate_prose,
    read_table,
)

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(MODEL_FILE))


def generate_random_texts(vocabulary):
    """Generate synthetic texts from random pieces, whitespace and out-of-vocabulary characters."""
    rng, pieces = Random(2), sorted(vocabulary.ids)
    fillers = [" ", " " * 21, "\r\n", "=" * 19, "a" * 9, "𓀀", "\0", "<s>", "<0x41>"]
    return [
        "".join(
            rng.choice(rng.choice([pieces, pieces, fillers]))
            for _ in range(length % 30)
        )
        for length in range(900)
    ]


def test_job_token_ids_match_sentencepiece(spark, corpus, library):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table(corpus).to_pylist()}
    actual = jobs.piece_encoding(spark, corpus).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.ids for row in actual} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in actual)


def test_step_cache_eviction_does_not_change_token_ids(
    vocabulary, library, monkeypatch
):
    monkeypatch.setattr(viterbi, "MAX_REMEMBERED_STEPS", 100)
    segmenter = vocabulary.segmenter()
    for text in filter(None, generate_random_texts(vocabulary)):
        assert list(segmenter.encode(f" {text}")) == library.encode(text)


def test_unigram_path_scores_match_sentencepiece(vocabulary, tmp_path):
    # Reuse the BPE model's pieces with synthetic scores that sum without rounding error.
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    rng = Random(4)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(64, 999) / 64 if piece.type == piece.NORMAL else 0
    (path := tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(str(path))
    segmenter = Vocabulary.load(str(path)).segmenter()
    for text in [
        generate_prose(1, 500),
        *filter(None, generate_random_texts(vocabulary)),
    ]:
        token_ids = list(segmenter.encode(f" {text}"))
        assert processor.decode(token_ids) == text
        assert sum(map(processor.get_score, token_ids)) == sum(
            map(processor.get_score, processor.encode(text))
        )


@pytest.mark.parametrize(
    "pattern", ["a", "ab", " ", "without" * 2 + "anyblanks", generate_prose(1)]
)
def test_encodes_infinite_stream_with_bounded_lookahead(vocabulary, pattern):
    chars_read = Counter()
    max_piece_length = max(map(len, vocabulary.ids))

    def stream_characters():
        for character in cycle(pattern):
            chars_read["ahead"] += 1
            yield character

    for token_id in islice(vocabulary.segmenter().encode(stream_characters()), 3000):
        chars_read["ahead"] -= len(vocabulary.surfaces[token_id])
        assert chars_read["ahead"] <= 3 * max_piece_length


def test_edge_case_rows_round_trip(spark, vocabulary, no_docs):
    docs = [*make_edge_case_docs(), make_doc(1, " a▁b ▁ "), make_doc(2, "</s>�")]
    decoded_df = decode_documents(
        encode_documents(make_docs_df(spark, docs), vocabulary), vocabulary
    )
    expected = Counter((doc["doc_id"], doc["text"] or "") for doc in docs)
    assert Counter(map(tuple, decoded_df.collect())) == expected
    assert decode_documents(encode_documents(no_docs, vocabulary), vocabulary).isEmpty()


def test_decodes_null_special_and_invalid_token_ids(spark, vocabulary):
    word_id = vocabulary.ids[" the"]
    invalid_byte_id = vocabulary.byte_ids[0xFF]
    id_sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, 10**6],
        [invalid_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        enumerate(id_sequences), "doc_id long, ids array<int>"
    )
    texts = column(decode_documents(encoded_df, vocabulary), "text")
    assert texts == ["", "", "the the", "the ⁇  ⁇ ", "�"]


def test_rejects_model_with_lossy_normalisation(tmp_path):
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (path := tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        Vocabulary.load(str(path))
