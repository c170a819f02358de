"""An exact self-join on the Jaccard similarity of word shingles.

1. Deduplicate identical shingle sets.
2. Prefilter on a sketch of each set, which rules out any match for most sets.
3. Block the remaining candidates by their rarest shingles, so any two similar sets share a block.
4. Split blocks by size band into tiles of bounded size. Within a tile, bitmap signatures give an
   upper bound on each pair's overlap, and the pairs that pass are intersected as sorted arrays.
5. Emit link counts and a spanning forest per tile instead of all pairs, then merge the forests.

Within a block, sets are grouped into buckets (the `lane` column), which are hash-partitioned into
chunks (the `strip` column). A tile is a pair of chunks to compare.

Counting links requires every tile of a block. Finding only the connected components takes far
fewer: a few tiles per chunk connect most of a large cluster, and only sets outside that core are
compared with all others.

No step drops a true link; the only approximation is that shingles are compared by 64-bit hashes.
The prefix filter follows Bayardo, Ma and Srikant, "Scaling up all pairs similarity search"
(2007), and the bitmap bound follows Sandes, Teodoro and Melo, "Bitmap filter" (2020).
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefirm.llm.batches import build_list_array, lengths_to_offsets, slice_batches
from samefirm.llm.columns import row_struct
from samefirm.llm.shingles import (
    SortedSets,
    label_components,
    shingle_sets,
    find_similar_pairs,
)
from samefirm.llm.steps import split_by_bitmap_filter, steps
from samefirm.operators.graph import connected_components
from samefirm.operators.joins import semi_join, skew_join, union_by_name
from samefirm.operators.ordering import first_row_per_group
from samefirm.sources.scratch import Materializer, materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Approximate limits on the sets and shingles in a chunk. Each tile compares two chunks.
SETS_PER_CHUNK = 256
SHINGLES_PER_CHUNK = 1 << 20

# Maps a chunk index and a bucket's chunk count to the indices in that bucket to compare against.
ChunkPairing = Callable[[Column, Column], Column]


def _with_document_key(docs: DataFrame, column: Column | str) -> DataFrame:
    """Add a `document` key that distinguishes texts even when ids are null or duplicated."""
    document_key = F.concat_ws(
        "/", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    )
    return docs.select("doc_id", document_key.alias("document"), column)


def _min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of shingles needed to reach `percent` of `size`."""
    return F.ceil(size * percent / 100)


def _sketch_batches(
    width: int, percent: int, docs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(docs):
        sets = list(shingle_sets(batch["text"], width))
        sketches = [hashes[: -(-len(hashes) * percent // 100)] for hashes in sets]
        yield pa.record_batch(
            {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "size": pa.array(map(len, sets), pa.int64()),
                "shingles": build_list_array(
                    lengths_to_offsets([*map(len, sketches)]), np.concatenate(sketches)
                ),
            }
        )


def _compute_sketches(texts: DataFrame, width: int, percent: int = 100) -> DataFrame:
    """Compute each shingle set's `digest`, `size` and the lowest `percent` of its hashes."""
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, digest binary, size long, shingles array<long>"
    return texts.mapInArrow(partial(_sketch_batches, width, percent), schema)


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Deduplicate by `digest`, counting `copies` and keeping the first `set_id` and `document`."""
    first = F.min(F.struct("set_id", "document")).alias("first")
    set_counts = sketches.groupBy("digest", "size").agg(
        first, F.count("*").alias("copies")
    )
    return set_counts.select("digest", "size", "copies", "first.*")


def _find_candidate_sets(
    sketches: DataFrame, distinct_sets: DataFrame, percent: int, sketch_percent: int
) -> DataFrame:
    """Filter `distinct_sets` to those that may be similar to another set.

    A sketch holds the lowest `sketch_percent` percent of a set's hashes. Two similar sets share at
    least `percent` of the larger set, and their sketches omit at most 100 - `sketch_percent` percent
    of it, so the remaining overlap appears in both sketches. A set whose sketch shares fewer hashes
    with other sketches cannot match. Counting the hashes unique to one sketch avoids a join and
    lets frequent shingles be aggregated map-side before the shuffle.
    """
    maybe_duplicates, unique_sketches = split_by_bitmap_filter(
        sketches, distinct_sets.filter("copies > 1"), "digest"
    )
    unique_shingle_counts = (
        union_by_name(
            [
                unique_sketches,
                first_row_per_group(maybe_duplicates, ["digest"], ["set_id"]),
            ]
        )
        .select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("set_id")
        .count()
    )
    size = F.col("size")
    shared_count = _min_overlap(size, sketch_percent) - F.zeroifnull("count")
    is_candidate = (size > 0) & (
        shared_count >= _min_overlap(size, percent + sketch_percent - 100)
    )
    candidates = distinct_sets.join(unique_shingle_counts, "set_id", "left").filter(
        is_candidate
    )
    return candidates.select("document", "set_id", "copies")


def _compute_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Compute the candidates' full shingle sets. Only prefiltered texts are shuffled, once each."""
    candidate_texts, _ = split_by_bitmap_filter(
        texts.drop("doc_id"), candidates, "document"
    )
    distinct_texts = first_row_per_group(candidate_texts, ["document"], ["document"])
    return _compute_sketches(
        distinct_texts.join(candidates, "document").drop("document"), width
    )


def _assign_blocking_keys(
    sets: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Assign blocking keys (`blocks`) to each `set_id` so that similar sets share at least one.

    With shingles ordered by ascending frequency, similar sets share a shingle in their prefixes.
    A shingle's blocking key is the minimum hashed id of the sets that contain it. The many shingles
    of a cluster therefore map to a few blocks, which avoids replicating a large set per shingle.
    """
    set_shingles = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = set_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min(F.xxhash64("set_id")).alias("block")
    )
    # Both sides are direct table scans, so AQE can split skewed partitions for frequent shingles.
    shared_shingles = set_shingles.join(
        keep(frequencies.filter("holders > 1")), "shingle"
    )
    sorted_shingles = shared_shingles.groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("holders", "block"))).alias("shared")
    )
    # Shingles unique to a set sort first and count towards its prefix length.
    prefix_length = F.size("shared") - _min_overlap(F.col("size"), percent) + 1
    blocks = F.array_distinct(F.slice("shared.block", 1, prefix_length.cast("int")))
    candidates = sorted_shingles.join(sets.select("set_id", "size"), "set_id").filter(
        prefix_length > 0
    )
    return candidates.select("set_id", "size", F.sort_array(blocks).alias("blocks"))


def _assign_size_bands(blocks: DataFrame, percent: int) -> DataFrame:
    """Explode to one row per set and `block`, adding its size `band` and `core` set to false.

    Sizes within a band differ by less than the threshold allows, so similar sets fall in the same
    or adjacent bands.
    """
    band = F.floor(F.log("size") / math.log(1.001 * 100 / percent))
    return blocks.withColumns(
        {"block": F.explode("blocks"), "band": band, "core": F.lit(False)}
    )


def _bucket_key() -> Column:
    """Build a set's bucket key from its size band and `core` flag (1 or 0)."""
    return F.array("band", F.col("core").cast("long"))


def _compute_bucket_sizes(members: DataFrame, strip_sets: int) -> DataFrame:
    """Compute the set count (`members`) and chunk count (`strips`) per block and bucket."""
    num_chunks = F.ceil(
        F.greatest(F.count("*") / strip_sets, F.sum("size") / SHINGLES_PER_CHUNK)
    )
    return members.groupBy("block", "band", _bucket_key().alias("lane")).agg(
        F.count("*").alias("members"), F.least(num_chunks, F.count("*")).alias("strips")
    )


def _assign_chunks(members: DataFrame, strip_sets: int) -> DataFrame:
    """Return each `set_id` with its `blocks` and chunk assignments (`seats`).

    An assignment pairs the set's chunk with a bucket to compare against. A set has at most six per
    block, regardless of block size. Core buckets are not compared with each other.
    """
    band = F.col("band")
    entry = F.struct("lane", "strips")
    adjacent_buckets = (
        _compute_bucket_sizes(members, strip_sets)
        .withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
        .groupBy("block", "band")
        .agg(
            F.map_from_entries(F.collect_list(entry)).alias("strips"),
            F.sum("members").alias("members"),
        )
        .filter("members > 1")
    )
    chunk_index = F.pmod(F.xxhash64("set_id", "block"), F.col("strips")[_bucket_key()])
    return (
        skew_join(members, adjacent_buckets, ["block", "band"])
        .withColumn("strip", F.array_append(_bucket_key(), chunk_index))
        .select("*", F.explode("strips").alias("lane", "count"))
        .filter(~F.col("core") | (F.col("lane")[1] == 0))
        .groupBy("set_id", "blocks")
        .agg(F.collect_list(F.struct("block", "strip", "lane", "count")).alias("seats"))
    )


def _all_chunks(number: Column, count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _tree_neighbours(number: Column, count: Column) -> Column:
    """Return a chunk and its binary-tree parent and children. With two chunks, this covers both."""
    neighbours = F.array_distinct(
        F.array(F.shiftright(number, 1), number, 2 * number, 2 * number + 1)
    )
    return F.filter(neighbours, lambda index: index < count)


def _tiles(sets: DataFrame, seats: DataFrame, partners: ChunkPairing) -> DataFrame:
    """Replicate each set to every `tile` (chunk pair) it belongs to, tagged with its `side`."""
    candidate_sets, _ = split_by_bitmap_filter(sets, seats, "set_id")
    set_columns = "set_id", "copies", "blocks", "shingles"
    chunk = F.col("strip")
    other_chunk = F.array_append("lane", F.col("number"))
    tile = F.concat(F.least(chunk, other_chunk), F.greatest(chunk, other_chunk))
    side = (chunk > other_chunk).cast("int") - (chunk < other_chunk).cast("int")
    return (
        seats.join(candidate_sets, "set_id")
        .select(*set_columns, F.inline("seats"))
        .withColumn("number", F.explode(partners(chunk[2], F.col("count"))))
        .select(*set_columns, "block", tile.alias("tile"), side.alias("side"))
    )


def _compare_tile(percent: int, count_links: bool, tile: pa.Table) -> pa.Table:
    """Return the component root and linked document count for each matched set in a tile."""
    set_ids, sides, copies = (
        tile[name].to_numpy() for name in ("set_id", "side", "copies")
    )
    candidate_mask = np.triu(sides[:, None] == -sides, 1)
    # A pair that shares several blocks is compared only in the one with the lowest key.
    blocks = SortedSets.of(tile["blocks"])
    block_keys, block_indices = np.unique(blocks.values, return_inverse=True)
    lower_blocks = np.flatnonzero(block_keys < tile["block"][0].as_py())
    row_indices = np.repeat(np.arange(len(set_ids)), blocks.sizes())
    for block_index in lower_blocks[np.bincount(block_indices)[lower_blocks] > 1]:
        members = row_indices[block_indices == block_index]
        candidate_mask[np.ix_(members, members)] = False
    adjacency = find_similar_pairs(
        SortedSets.of(tile["shingles"]),
        candidate_mask,
        percent,
        spanning=not count_links,
    )
    roots = set_ids[label_components(adjacency)]
    result = pa.table({"set_id": set_ids, "root": roots, "links": adjacency @ copies})
    return result.filter(adjacency.any(axis=1))


def _merge_forests(forests: DataFrame) -> DataFrame:
    """Merge the spanning forests and return the connected `component` of each linked `set_id`."""
    components = connected_components(forests.select("set_id", "root"))
    return components.select(F.col("node").alias("set_id"), "component")


def _mark_core_members(members: DataFrame, families: DataFrame) -> DataFrame:
    """Flag the members of each block's largest known connected component as `core`."""
    with_components = members.join(families, "set_id", "left")
    component_sizes = (
        with_components.dropna(subset="component").groupBy("block", "component").count()
    )
    largest = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    is_core = (F.col("component") == F.col("largest.component")).eqNullSafe(True)
    flagged = skew_join(with_components, largest, ["block"], "left").withColumn(
        "core", is_core
    )
    return flagged.select(*members.columns)


def _build_spanning_forests(
    sets: DataFrame,
    percent: int,
    strip_sets: int,
    count_links: bool,
    keep: Materializer,
) -> DataFrame:
    """Run `_compare_tile` on all tiles if counting links, else on enough to find the components."""

    def compare_chunks(members: DataFrame, partners: ChunkPairing) -> DataFrame:
        tiles = _tiles(
            sets, keep(_assign_chunks(members, strip_sets)), partners
        ).groupBy("block", "tile")
        schema = "set_id long, root long, links long"
        return keep(
            tiles.applyInArrow(
                lambda tile: _compare_tile(percent, count_links, tile), schema
            )
        )

    members = _assign_size_bands(
        keep(_assign_blocking_keys(sets, percent, keep)), percent
    )
    if count_links:
        return compare_chunks(members, _all_chunks)
    initial_forests = compare_chunks(members, _tree_neighbours)
    large_blocks = keep(
        _compute_bucket_sizes(members, strip_sets)
        .filter("strips > 2")
        .select("block")
        .distinct()
    )
    if large_blocks.isEmpty():
        return initial_forests
    large_block_members = keep(
        _mark_core_members(
            semi_join(members, large_blocks, ["block"]), _merge_forests(initial_forests)
        )
    )
    return initial_forests.union(compare_chunks(large_block_members, _all_chunks))


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    strip_sets: int = SETS_PER_CHUNK,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `percent`.
    `n_links` counts a document's links, and `component_id` is the smallest id in its connected
    component. Texts are never truncated. Null and empty texts have no shingles and no links. Rows
    with null or duplicate ids are treated as separate documents, and null ids sort last. Empty
    input produces empty output.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        width: Number of words per shingle.
        percent: Inclusive similarity threshold, as a percentage.
        strip_sets: Target number of sets per chunk. Bounds tile size without changing the result.
        count_links: Whether to return `n_links`. If false, the components are the same, but the
            cost of a dense cluster is linear rather than quadratic in its size.
    """
    members = _cluster_documents(docs, width, percent, strip_sets, count_links)
    min_ids = members.groupBy("family").agg(F.min("doc_id").alias("first_id"))
    component_id = F.coalesce("first_id", "doc_id").alias("component_id")
    with_min_ids = skew_join(members, min_ids, ["family"], "left")
    result = with_min_ids.select("doc_id", "n_shingles", component_id, "n_links")
    return result if count_links else result.drop("n_links")


def _cluster_documents(
    docs: DataFrame, width: int, percent: int, strip_sets: int, count_links: bool
) -> DataFrame:
    """Return each row's `n_shingles`, `n_links` and cluster id (`family`, null if it has no words).

    If `count_links` is false, `n_links` only indicates whether the document has any links.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    sketch_percent = min(100, (100 - percent) * 3 // 2 + (percent > 98))
    texts = _with_document_key(docs, "text")
    with steps(docs.sparkSession) as checkpoint:
        sketches = _compute_sketches(texts, width, sketch_percent)
        sketches = checkpoint(
            sketches.withColumn("set_id", F.monotonically_increasing_id())
        )
        distinct_sets = checkpoint(_deduplicate_sets(sketches))
        candidates = checkpoint(
            _find_candidate_sets(sketches, distinct_sets, percent, sketch_percent)
        )
        sets = checkpoint(_compute_full_shingle_sets(texts, candidates, width))
        forests = _build_spanning_forests(
            sets, percent, strip_sets, count_links, checkpoint
        )
        link_counts = forests.groupBy("set_id").agg(F.sum("links").alias("links"))
        linked_sets = link_counts.join(_merge_forests(forests), "set_id")
        set_clusters = distinct_sets.drop("document").join(
            linked_sets, "set_id", "left"
        )
        has_words = F.col("size") > 0
        num_links = F.zeroifnull("links") + F.col("copies") - 1
        members = skew_join(
            sketches.drop("set_id", "size"), set_clusters, ["digest"]
        ).select(
            "doc_id",
            "document",
            F.col("size").alias("n_shingles"),
            F.when(has_words, F.coalesce("component", "set_id")).alias("family"),
            F.when(has_words, num_links).otherwise(0).alias("n_links"),
        )
        return materialize(members)


def drop_near_duplicates(
    docs: DataFrame, *, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row with the smallest id per `find_near_duplicates` component, with all columns."""
    linked_docs = _cluster_documents(
        docs, width, percent, SETS_PER_CHUNK, count_links=False
    ).filter("n_links > 0")
    clusters = linked_docs.select("document", "family").distinct()
    candidates, unique_docs = split_by_bitmap_filter(
        _with_document_key(docs, row_struct()), clusters, "document"
    )
    with_clusters = skew_join(candidates, clusters, ["document"], "left")
    order_by = [F.asc_nulls_last("doc_id"), "document"]
    deduplicated = first_row_per_group(
        with_clusters.filter(F.isnotnull("family")), ["family"], order_by
    )
    return union_by_name(
        [unique_docs, with_clusters.filter(F.isnull("family")), deduplicated]
    ).select("row.*")
