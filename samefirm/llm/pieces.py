"""SentencePiece encoding and decoding, with no shuffle and bounded memory per task.

The ids match those of the SentencePiece library, with one exception that makes round trips
lossless: a literal U+2581 in the text is encoded as bytes instead of being treated as a space.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from samefirm.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_batches,
)
from samefirm.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
# Represents a space within a piece in the model file.
SPACE_MARKER = "▁"

_SPACE = ord(" ")
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The parts of a SentencePiece model needed for encoding and decoding.

    Attributes:
        ids: The id of each normal piece, with space markers replaced by spaces.
        scores: The score of each normal piece.
        byte_ids: The 256 byte fallback ids used to encode unknown characters.
        surfaces: The bytes that each id decodes to.
        unknown_id: The replacement for out-of-vocabulary ids.
        by_merging: True for a byte-pair encoding (BPE) model, False for a unigram model.
        leading_space: Whether a space is prepended to each text.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    by_merging: bool
    leading_space: bool

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a model file, by default from TOKENIZER_DIR. Executors do not need the file.

        Raises:
            ValueError: If the model is lossy or has pieces that the segmenter does not support.
        """
        from sentencepiece.sentencepiece_model_pb2 import ModelProto

        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = ModelProto.FromString(Path(path).read_bytes())
        trainer = model.trainer_spec
        normalizer = model.normalizer_spec
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces:
            raise ValueError(
                f"{path} normalises its input, so texts would not come back"
            )
        if not trainer.byte_fallback or trainer.model_type not in (
            trainer.UNIGRAM,
            trainer.BPE,
        ):
            raise ValueError(
                f"{path} is no unigram or byte-pair model with byte fallback"
            )

        ids = {}
        scores = {}
        byte_ids = [trainer.unk_id] * 256
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            piece = entry.piece.replace(SPACE_MARKER, " ")
            if entry.type == entry.USER_DEFINED or " " in piece.lstrip(" "):
                raise ValueError(
                    f"{path} has a user-defined or multi-word piece: {piece!r}"
                )
            if entry.type == entry.NORMAL:
                ids[piece], scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                byte_ids[byte := int(piece.strip("<>"), 16)] = piece_id
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    trainer.unk_surface.encode() if piece_id == trainer.unk_id else b""
                )
        is_bpe = trainer.model_type == trainer.BPE
        leading_space = normalizer.add_dummy_prefix
        return cls(
            ids, scores, byte_ids, surfaces, trainer.unk_id, is_bpe, leading_space
        )

    def segmenter(self) -> Segmenter:
        """Create a segmenter that encodes character streams with this vocabulary."""
        return Segmenter(self.ids, self.scores, self.byte_ids, self.by_merging)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, segmenter: Segmenter
) -> pa.ListArray:
    """Encode texts, segmenting each distinct word once as no piece spans the start of a space run."""
    data, offsets = get_bytes_and_offsets(texts)
    has_text = np.diff(offsets) > 0
    if vocabulary.leading_space:
        data = np.insert(data, offsets[:-1][has_text], _SPACE)
        offsets = offsets + lengths_to_offsets(has_text)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    words = _to_binary_array(data, word_starts).dictionary_encode()

    ids, id_offsets = [], [0]
    for word in words.dictionary.to_numpy(zero_copy_only=False):
        ids += segmenter.encode(word.decode(errors="replace"))
        id_offsets.append(len(ids))
    ids_by_word = build_list_array(np.array(id_offsets), np.array(ids, np.int32)).take(
        words.indices
    )
    return build_list_array(
        ids_by_word.offsets.to_numpy()[np.searchsorted(word_starts, offsets)],
        ids_by_word.values,
    )


def _decode(ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.surfaces)),
        flat_ids,
        vocabulary.unknown_id,
    )
    data, offsets = get_bytes_and_offsets(
        pa.array(vocabulary.surfaces, pa.large_binary()).take(flat_ids)
    )
    text_offsets = offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    prefix = b" " * vocabulary.leading_space
    raw_texts = _to_binary_array(data, text_offsets).to_pylist()
    texts = [text.removeprefix(prefix).decode(errors="replace") for text in raw_texts]
    return pa.array(texts, pa.string())


def _encode_batches(
    vocabulary: Vocabulary, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segmenter = vocabulary.segmenter()
    for batch in slice_batches(docs, _SLICE_BYTES):
        ids = _encode(batch["text"], vocabulary, segmenter)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
                "round_trip": pc.equal(
                    _decode(ids, vocabulary), batch["text"].fill_null("")
                ),
            }
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's text, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` says whether decoding restores the text; it is false only for invalid UTF-8. Texts
    are encoded without truncation or BOS/EOS tokens. Null and empty texts have no ids. Tied merges
    are applied leftmost first. Rows are encoded independently, even if `doc_id` is null or
    duplicated. Empty input gives empty output.
    """
    id_ddl = docs.select("doc_id").schema.toDDL()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, vocabulary),
        f"{id_ddl}, ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    Null lists, empty lists and control ids decode to the empty string. Null or out-of-range ids
    decode to the model's unknown token, and invalid UTF-8 bytes to U+FFFD.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = _decode(batch["ids"], vocabulary)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    id_ddl = encoded.select("doc_id").schema.toDDL()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{id_ddl}, text string")
