"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

A fingerprint is embedded as the popcount of each of its segments. Flipping one bit changes one count
by one, so the Manhattan distance between embeddings is a lower bound on the Hamming distance. The
range join partitions that space with several grids, each on a different subset of the axes, so that
any two points in range share a cell in at least one grid. Candidate pairs in a cell are filtered by
the lower bound, then verified by exact Hamming distance.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    lengths_to_bounds,
    changes,
    to_list_array,
    concat_ranges,
    slice_batches,
    split_words,
)
from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    attach_results,
    normalize_documents,
    num_partitions_for,
    store,
)
from chargetally.operators.graphs import connected_components
from chargetally.operators.lookups import look_up

_SEED = 42
_SEGMENTS = 32
_LOW_BIT_OF_SEGMENTS = 0x5555555555555555
_SHINGLES_PER_STEP = 1 << 15
_ROWS_PER_BUCKET = 1 << 16
# Probability that two unrelated fingerprints have the same popcount in a two-bit segment.
_EQUAL_COUNT_PROBABILITY = 3 / 8
# Approximate cost of shuffling one row, measured in within-cell comparisons.
_COMPARISONS_PER_ROW = 100
# Real fingerprints cluster, so coarser grids would produce skewed cells.
_MIN_GROUPS = 3


def _simhash_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_bounds = split_words(pc.ascii_lower(texts))
    n_words = np.diff(word_bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    starts = concat_ranges(word_bounds[:-1], n_shingles)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    votes = np.zeros((len(texts), 4, 16), np.int64)
    for offset in range(0, len(starts), _SHINGLES_PER_STEP):
        start = starts[offset : offset + _SHINGLES_PER_STEP]
        text_idx = text_indices[offset : offset + _SHINGLES_PER_STEP]
        size = np.minimum(n_words[text_idx], shingle_words)
        shingles = pc.binary_join(
            to_list_array(
                words.take(concat_ranges(start, size)), lengths_to_bounds(size)
            ),
            " ",
        ).cast(pa.binary())
        hash_iter = map(
            xxhash.xxh64_intdigest,
            shingles.to_numpy(zero_copy_only=False),
            repeat(_SEED),
        )
        hashes = np.fromiter(hash_iter, np.uint64, len(start))
        text_starts = np.flatnonzero(changes(text_idx))
        # Count four bit positions per sum in 16-bit lanes. The step size is too small to overflow a lane.
        for bit in range(16):
            lanes = np.add.reduceat(
                hashes >> np.uint64(bit) & np.uint64(0x0001000100010001), text_starts
            )
            votes[text_idx[text_starts], :, bit] += (
                lanes.astype("<u8").view("<u2").reshape(-1, 4)
            )
    majority = 2 * votes.reshape(-1, 64) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's document key and 64-bit `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are space-joined words with ASCII letters lowercased. A text shorter than `shingle_words` is a
    single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield batch.select(DOCUMENT_KEY).append_column(
                "fingerprint", _simhash_texts(batch["text"], shingle_words)
            )

    return normalize_documents(docs).mapInArrow(
        fingerprint_batches, "doc_id long, version long, fingerprint long"
    )


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each of the 32 two-bit segments with its popcount, unary-encoded as 00, 01 or 11.

    With this encoding, the Manhattan distance between two embeddings equals their Hamming distance.
    """
    low = fingerprint.bitwiseAND(_LOW_BIT_OF_SEGMENTS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BIT_OF_SEGMENTS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low).bitwiseOR(high)


def grid_masks(max_distance: int, groups_per_grid: int) -> list[int]:
    """Return a bitmask of each grid's axes. Points in range match on all but at most `max_distance` axis groups."""
    n_groups = max_distance + groups_per_grid
    if max_distance < 0 or groups_per_grid < 1 or n_groups > _SEGMENTS:
        raise ValueError(
            f"max_distance from 0 and groups_per_grid from 1 may add up to at most {_SEGMENTS}"
        )
    group_masks = [
        sum(0b11 << 2 * axis for axis in range(group, _SEGMENTS, n_groups))
        for group in range(n_groups)
    ]
    masks = [sum(subset) for subset in combinations(group_masks, groups_per_grid)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def choose_groups_per_grid(n_points: int, max_distance: int) -> int:
    """Choose the cheapest group count. More groups mean more shuffling but fewer comparisons; recall is unaffected."""

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _SEGMENTS * n_groups / (max_distance + n_groups)
        )
        return comb(max_distance + n_groups, n_groups) * (
            _COMPARISONS_PER_ROW + points_per_cell / 2
        )

    return min(
        range(_MIN_GROUPS, _SEGMENTS - max_distance + 1), key=estimate_cost, default=1
    )


def _union_trees(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge each pair's union-find trees in place, compressing all paths to the smallest node of each tree."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def _spanning_edges(points: pa.Table, max_distance: int) -> pa.Table:
    """Compare the points within each tile and return spanning forest edges that connect those in range.

    Rows flagged `guest` come from another slice of a skewed cell and are compared only with non-guest rows.
    """
    points = points.sort_by([("tile", "ascending"), ("guest", "ascending")])
    tile, embeddings, fingerprints, is_guest = (
        points[name].to_numpy()
        for name in ("tile", "embedding", "fingerprint", "guest")
    )
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))

    tile_starts = np.flatnonzero(changes(tile))
    tile_sizes = np.diff(tile_starts, append=len(tile))
    guests_per_tile = np.add.reduceat(is_guest.astype(np.int64), tile_starts)
    stop = np.repeat(tile_starts + tile_sizes, tile_sizes)
    n_guests = np.repeat(guests_per_tile, tile_sizes)
    left = np.flatnonzero(~is_guest)
    right = np.where(n_guests[left] > 0, stop[left] - n_guests[left], left + 1)
    while (in_tile := right < stop[left]).any():
        left, right = left[in_tile], right[in_tile]
        in_range = (
            np.bitwise_count((embeddings[left] ^ embeddings[right]).view(np.uint64))
            <= max_distance
        )
        candidate_left = left[in_range]
        candidate_right = right[in_range]
        verified = (
            np.bitwise_count(
                (fingerprints[candidate_left] ^ fingerprints[candidate_right]).view(
                    np.uint64
                )
            )
            <= max_distance
        )
        _union_trees(
            root,
            node_idx[candidate_left[verified]],
            node_idx[candidate_right[verified]],
        )
        right = right + 1
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.table({"one": nodes[non_roots], "another": nodes[root[non_roots]]})


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, groups_per_grid: int | None, cell_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within `max_distance`.

    Cells with more than `cell_size` points are split into slices, and each pair of slices is compared in its own tile.
    """
    n_points = points.count()
    masks = grid_masks(
        max_distance, groups_per_grid or choose_groups_per_grid(n_points, max_distance)
    )
    cells = (
        points.withColumn("embedding", embed_fingerprint(F.col("fingerprint")))
        .select("*", F.explode(F.lit(masks).cast("array<long>")).alias("mask"))
        .withColumn(
            "cell", F.xxhash64("mask", F.col("embedding").bitwiseAND(F.col("mask")))
        )
    )
    skewed_cells = store(
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / cell_size).alias("slices"))
        .filter("slices > 1")
    )
    n_buckets = num_partitions_for(n_points * len(masks), _ROWS_PER_BUCKET)
    tiles = (
        look_up(cells, skewed_cells, ["cell"])
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), coalesce(slices, 1))"))
        .withColumn("other", F.expr("explode(sequence(0L, coalesce(slices, 1) - 1))"))
        .withColumn(
            "tile", F.expr("xxhash64(cell, least(own, other), greatest(own, other))")
        )
        .withColumn(
            "bucket", F.expr(f"if(slices IS NULL, pmod(tile, {n_buckets}), tile)")
        )
        .selectExpr(
            "bucket", "tile", "own > other AS guest", "embedding", "fingerprint"
        )
    )
    by_bucket = tiles.groupBy("bucket")
    return store(
        by_bucket.applyInArrow(
            lambda rows: _spanning_edges(rows, max_distance), "one long, another long"
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    groups_per_grid: int | None = None,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each row's document key, `fingerprint` and `component_id` (the minimum `doc_id` in its connected component).

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and blank texts are matched like
    any other, and texts are never truncated. Rows that share a `doc_id` each get the result for their own text.
    Rows with a null `doc_id` are also matched; `component_id` is null if no row in the component has an ID.
    Other columns are ignored, and empty input returns no rows.

    `groups_per_grid` and `cell_size` only affect performance. A higher `groups_per_grid` gives more grids with
    sparser cells; by default it grows with the number of distinct fingerprints.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_doc"))
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance, groups_per_grid, cell_size)
    )
    with_roots = look_up(distinct, roots, {"fingerprint": "node"}).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = look_up(
        with_roots,
        with_roots.groupBy("root").agg(F.min("least_doc").alias("component_id")),
        ["root"],
    )
    return look_up(
        fingerprints, components.select("fingerprint", "component_id"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep a single copy of the row with the minimum `doc_id` in each group from `group_near_duplicates`.

    If several texts in a group share that ID, or none has an ID, keep one row per distinct text.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representatives = store(
        groups.filter("doc_id <=> component_id").groupBy(*DOCUMENT_KEY).count()
    )
    unique_docs = attach_results(
        docs, representatives.filter("count = 1"), "left_semi"
    ).select("row.*")
    duplicate_keys = representatives.filter("count > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    row_num = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(
            F.to_json(F.col("row").dropFields("text"))
        )
    )
    return unique_docs.union(
        attach_results(docs, duplicate_keys, "left_semi")
        .withColumn("copy", row_num)
        .filter("copy = 1")
        .select("row.*")
    )
