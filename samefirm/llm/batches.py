"""Helpers for processing text in Arrow record batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Working memory is roughly 20 times this size.
SLICE_BYTES = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    row_bytes: int = 16,
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices of about `target_bytes`, with `row_bytes` overhead per row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes + row_bytes) // target_bytes)) + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offset of each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per distinct word."""
        return np.bincount(
            self.rows(), values[self.codes], len(self.offsets) - 1
        ).astype(float)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)
