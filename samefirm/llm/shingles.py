"""Build word shingle sets and compare them within one tile of a similarity join."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from samefirm.llm.batches import lengths_to_offsets, split_words

# The odd number nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 4


def _combine_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes + word_hashes) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of `width` words.

    Only ASCII letters are lowercased. A text with fewer than `width` words has one shingle, and a
    text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero padding stops shingles from crossing text boundaries and completes those of short texts.
    offsets = words.offsets + np.arange(len(words.offsets)) * width
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.rows() * width] = word_hashes[
        words.codes
    ]
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        hashes = _combine_hashes(hashes, padded[shift : shift + len(hashes)])
    for start, end in pairwise(offsets.tolist()):
        n_words = end - start - width
        n_shingles = max(n_words - width + 1, min(n_words, 1))
        shingles = np.sort(hashes[start : start + n_shingles].view(np.int64))
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


class SortedSets(NamedTuple):
    """Sorted integer sets in a flat array: set `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def bitmaps(self, bit_indices: np.ndarray, n_words: int) -> np.ndarray:
        """Build a bitmap of `n_words` 64-bit words per set, setting each value's given bit."""
        sizes = self.sizes()
        bits = np.zeros((len(sizes), 64 * n_words), bool)
        bits[np.repeat(np.arange(len(sizes)), sizes), bit_indices] = True
        return np.packbits(bits, axis=1).view(np.uint64)

    def signatures(self) -> np.ndarray:
        """Return hashed bitmaps wide enough that even the largest set leaves most bits unset."""
        n_words = -(-_BITS_PER_SHINGLE * int(self.sizes().max()) // 64)
        return self.bitmaps(self.values % (64 * n_words), n_words)

    def overlaps(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's exact intersection size with the query. No set may be empty."""
        query_values = self.values[
            self.offsets[query_idx] : self.offsets[query_idx + 1]
        ]
        starts = self.offsets[candidates]
        ends = self.offsets[candidates + 1]
        candidate_values = np.concatenate(
            [self.values[start:end] for start, end in zip(starts, ends)]
        )
        is_match = (
            query_values.take(
                np.searchsorted(query_values, candidate_values), mode="clip"
            )
            == candidate_values
        )
        return np.add.reduceat(
            is_match, lengths_to_offsets(ends - starts)[:-1], dtype=np.int64
        )


def find_similar_pairs(
    sets: SortedSets,
    candidate_mask: np.ndarray,
    min_percent: int,
    *,
    spanning: bool = False
) -> np.ndarray:
    """Return the adjacency matrix of candidate pairs with Jaccard similarity >= `min_percent`.

    Each bit that differs between two signatures implies at least one value found in only one set.
    This gives an upper bound on the overlap, which prunes pairs before the exact intersection.
    With `spanning`, sets already connected through earlier pairs are not compared.
    """
    sizes = sets.sizes()
    signatures = sets.signatures()

    def meets_threshold(
        overlap: np.ndarray, i: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= min_percent * (sizes[i] + sizes[candidates] - overlap)

    adjacency = np.zeros_like(candidate_mask)
    components = np.arange(len(candidate_mask))
    for i in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[i] & (components != components[i]))
        hamming_dist = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            1, dtype=np.int64
        )
        candidates = candidates[
            meets_threshold(
                (sizes[i] + sizes[candidates] - hamming_dist) // 2, i, candidates
            )
        ]
        if len(candidates):
            adjacency[i, candidates] = meets_threshold(
                sets.overlaps(i, candidates), i, candidates
            )
            if spanning:
                components[np.isin(components, components[adjacency[i]])] = components[
                    i
                ]
    return adjacency | adjacency.T


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels, (src, dst) = np.arange(len(adjacency)), np.nonzero(adjacency)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels
