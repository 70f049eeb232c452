"""Find and remove long byte strings shared across documents, using enhanced suffix arrays.

A suffix array and a longest common prefix (LCP) array are built for each shard of passages. A single
stack-based scan traverses the LCP interval tree bottom-up (Abouelhoda et al., "Replacing suffix trees
with enhanced suffix arrays", 2004). An interval whose suffixes are not all preceded by the same byte
(a left-diverse interval) is a maximal repeat, and its entries are all the occurrences.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    lengths_to_bounds,
    changes,
    encode,
    flatten_bytes,
    parent_indices,
    concat_ranges,
)
from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    num_partitions_for,
    store,
    total,
    join_results,
)
from chargetally.llm.passages import (
    HOME_KEY,
    Bytes,
    RepeatPrefilter,
    find_skewed_homes,
    assign_shards,
    find_passages,
    refine_passages,
)
from chargetally.llm.spans import SPAN_SCHEMA, remove_spans, to_document_spans
from chargetally.operators.lookups import look_up

# Symbols are byte values plus one, reserving zero as the end-of-passage sentinel. As a preceding symbol,
# the sentinel is treated as different from every symbol, including itself.
_BOUNDARY = 0


def build_suffix_array(
    symbols: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, sorting each suffix only up to its `remaining` symbols.

    Also returns IDs for each suffix's prefixes of length 1, 2, 4, ... IDs match if and only if the prefixes do.
    """
    dense_codes = np.cumsum(np.bincount(symbols) > 0) - 1
    prefix_ids = [dense_codes[symbols]]
    depth = 1
    bits = max(1, int(dense_codes[-1]).bit_length())
    # A prefix that can be bit-packed into one integer serves as its own ID, so no sort is needed.
    while 2 * depth * bits < 64:
        prefix_ids.append(
            prefix_ids[-1] << depth * bits
            | np.append(prefix_ids[-1], [0] * depth)[depth:]
        )
        depth *= 2
    suffix_array = np.argsort(prefix_ids[-1])
    rank = np.empty(len(symbols), np.int32)
    positions = np.arange(len(symbols))
    suffixes = suffix_array
    keys = prefix_ids.pop()[suffix_array]
    while True:
        is_group_start = changes(keys)
        group = np.maximum.accumulate(positions * is_group_start)
        rank[suffixes] = group
        prefix_ids.append(rank.copy())
        tied = ~(is_group_start & np.roll(is_group_start, -1)) & (
            remaining[suffixes] >= depth
        )
        if not tied.any():
            return suffix_array, prefix_ids
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = group[tied] << 32 | rank[suffixes + depth]
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        depth = depth * 2
        suffix_array[positions] = suffixes


def common_prefix_lengths(
    prefix_ids: list[np.ndarray],
    remaining: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return the length of the longest common prefix of each pair of suffixes."""
    length = np.zeros(len(left), np.int64)
    max_length = np.minimum(remaining[left], remaining[right])
    for level, ids in reversed(list(enumerate(prefix_ids))):
        matches = (ids[left + length] == ids[right + length]) & (
            length + (1 << level) <= max_length
        )
        length += matches * (1 << level)
    return length


@dataclass(slots=True)
class LcpInterval:
    """A suffix array range [`first`, `stop`) whose longest common prefix is exactly `length` bytes."""

    length: int
    first: int
    stop: int
    preceding: int
    least_doc: int


def left_diverse_intervals(
    lcp: Sequence[int],
    preceding: Sequence[int],
    doc_ids: Sequence[int],
    min_length: int,
) -> Iterator[LcpInterval]:
    """Yield maximal repeats, innermost first. `lcp` holds each suffix's LCP with the next one, or 0 for the last."""
    stack: list[LcpInterval] = []
    for position, length in enumerate(lcp):
        child = LcpInterval(
            0, position, position + 1, preceding[position], doc_ids[position]
        )
        while stack and stack[-1].length >= length:
            parent = stack.pop()
            parent.stop, parent.least_doc = position + 1, min(
                parent.least_doc, child.least_doc
            )
            if parent.preceding != child.preceding:
                parent.preceding = _BOUNDARY
            child = parent
            if parent.length > length and parent.preceding == _BOUNDARY:
                yield parent
        if length >= min_length:
            stack.append(
                LcpInterval(
                    length, child.first, child.stop, child.preceding, child.least_doc
                )
            )


class RepeatIndex:
    """Enhanced suffix array for one shard, pruned of ranges that cannot contain a maximal repeat.

    For each entry, `row` is the passage index and `offset` is the position within that passage. Passages
    are deduplicated before sorting. If they have `own_start` and `own_stop` columns, suffixes that start
    outside that range are used only as context.
    """

    def __init__(self, passages: pa.Table, min_length: int):
        content_ids, distinct_contents = encode(passages["content"].combine_chunks())
        data, bounds = flatten_bytes(distinct_contents)
        symbols = np.insert(data.astype(np.int64) + 1, bounds[1:], _BOUNDARY)
        bounds = bounds + np.arange(len(bounds))
        text_idx = parent_indices(bounds)
        remaining = bounds[text_idx + 1] - 1 - np.arange(len(symbols))
        order, prefix_ids = build_suffix_array(symbols, remaining.astype(np.int32))
        order = self._diverse_stretches(
            order[remaining[order] >= min_length], symbols, prefix_ids, min_length
        )

        counts = np.bincount(content_ids)
        suffix = np.repeat(order, counts[text_idx[order]])
        self.row = np.argsort(content_ids)[
            concat_ranges(
                lengths_to_bounds(counts)[text_idx[order]], counts[text_idx[order]]
            )
        ]
        self.offset = suffix - bounds[text_idx[suffix]]
        if "own_start" in passages.column_names:
            start, stop = (
                passages[name].to_numpy()[self.row]
                for name in ("own_start", "own_stop")
            )
            in_range = (start <= self.offset) & (self.offset < stop)
            suffix, self.row, self.offset = (
                suffix[in_range],
                self.row[in_range],
                self.offset[in_range],
            )

        lcp = np.zeros(len(suffix), np.int64)
        prefix_lengths = common_prefix_lengths(
            prefix_ids, remaining, suffix[:-1], suffix[1:]
        )
        lcp[:-1] = np.where(
            suffix[:-1] == suffix[1:], remaining[suffix[1:]], prefix_lengths
        )
        self._docs = passages["doc_id"].to_numpy()[self.row].tolist()
        intervals = left_diverse_intervals(
            lcp.tolist(), symbols[suffix - 1].tolist(), self._docs, min_length
        )
        self.repeats = list(intervals)

    @staticmethod
    def _diverse_stretches(
        order: np.ndarray, symbols: np.ndarray, prefix_ids: list, min_length: int
    ) -> np.ndarray:
        """Drop runs of suffixes that share a `min_length`-byte prefix and are all preceded by the same byte."""
        level = min(min_length.bit_length(), len(prefix_ids)) - 1
        is_run_start = changes(
            prefix_ids[level][order],
            prefix_ids[level][order + min_length - (1 << level)],
        )
        preceding = symbols[order - 1]
        run_ids = np.cumsum(is_run_start) - 1
        is_left_diverse = (changes(preceding) & ~is_run_start) | (
            preceding == _BOUNDARY
        )
        return order[np.bincount(run_ids, is_left_diverse)[run_ids] > 0]

    def shared_with_earlier(self) -> Iterator[int]:
        """For each entry, yield the length of the longest repeat shared with an earlier document, or 0 if none."""
        pending = sorted(
            self.repeats, key=lambda repeat: (repeat.first, repeat.length), reverse=True
        )
        enclosing: list[tuple[LcpInterval, int]] = []

        def get_match_length(doc_id: int) -> int:
            if not enclosing:
                return 0
            innermost, fallback_length = enclosing[-1]
            return innermost.length if innermost.least_doc < doc_id else fallback_length

        for position, doc_id in enumerate(self._docs):
            while enclosing and enclosing[-1][0].stop <= position:
                enclosing.pop()
            while pending and pending[-1].first == position:
                repeat = pending.pop()
                enclosing.append((repeat, get_match_length(repeat.least_doc)))
            yield get_match_length(doc_id)


def _build_prefilter(
    min_bytes: int, shard_bytes: int, block_bytes: int
) -> RepeatPrefilter:
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    anchor_length = max(1, min_bytes * 3 // 5)
    return RepeatPrefilter(
        Bytes,
        min_bytes,
        anchor_length,
        within_documents=False,
        part_size=shard_bytes,
        block_bytes=block_bytes,
    )


def _with_context(passages: DataFrame, docs: DataFrame, min_bytes: int) -> DataFrame:
    """Extend each passage with its preceding byte and the contiguous passages after it, so no repeat is truncated."""
    n_windows = F.col("size") - min_bytes + 1
    run_id = (
        F.col("start")
        + n_windows
        - F.sum(n_windows).over(Window.partitionBy(*DOCUMENT_KEY).orderBy("start"))
    )
    run_end = F.max(F.col("start") + F.col("size")).over(
        Window.partitionBy(*DOCUMENT_KEY, "unbroken")
    )
    left_context = F.least("start", F.lit(1))
    extent = {
        "start": F.col("start") - left_context,
        "size": run_end - F.col("start") + left_context,
    }
    extended = passages.withColumn("unbroken", run_id)
    extended = extended.withColumns(
        {**extent, "own_start": left_context, "own_stop": left_context + n_windows}
    )
    fields = F.struct(*HOME_KEY, "at_home", *extent, "own_start", "own_stop")
    passages_by_doc = extended.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(fields).alias("found")
    )
    return (
        join_results(deduplicate_documents(docs), passages_by_doc, "inner")
        .selectExpr(*DOCUMENT_KEY, "binary(text) AS content", "inline(found)")
        .withColumn("content", F.expr("substr(content, int(start) + 1, int(size))"))
    )


def _shard_passages(
    docs: DataFrame, prefilter: RepeatPrefilter, shard_bytes: int
) -> DataFrame:
    """Find passages and assign each a `shard`. Only passages with a skewed home need refining."""
    passages = find_passages(docs, prefilter)
    n_shards = num_partitions_for(total(passages, "size"), shard_bytes)
    skewed_homes = find_skewed_homes(passages, 4 * shard_bytes)
    if skewed_homes.isEmpty():
        return assign_shards(passages, skewed_homes, n_shards)
    refined = refine_passages(
        passages.join(skewed_homes, HOME_KEY, "left_semi"), prefilter
    )
    non_skewed = assign_shards(
        passages.join(skewed_homes, HOME_KEY, "left_anti"), skewed_homes, n_shards
    )
    return non_skewed.unionByName(
        assign_shards(refined, find_skewed_homes(refined, shard_bytes), n_shards)
    )


def find_maximal_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 18,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find maximal repeats of at least `min_bytes` shared by multiple documents, with one row per occurrence.

    Returns `repeat_id` (a digest of the bytes), `length`, `n_occurrences`, `first_doc_id`, and the
    occurrence's `doc_id` and byte offset `start`. Each shard reports the full length of repeats that start in its
    passages. A home is never split, so all occurrences of a repeat are co-located in one shard. Identical passages
    are deduplicated before sharding, regardless of frequency, and the results are joined back to every copy.
    See `remove_repeats` for edge cases and for `shard_bytes` and `block_bytes`.
    """

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = pa.Table.from_batches(batches)
        # Two copies are enough to detect that an entire passage repeats.
        passages = passages.take(
            np.repeat(
                np.arange(len(passages)), np.minimum(passages["count"].to_numpy(), 2)
            )
        )
        index = RepeatIndex(passages, min_bytes)
        contents = passages["content"].to_pylist()
        keys = passages["passage"].combine_chunks()
        for repeat in index.repeats:
            entries = slice(repeat.first, repeat.stop)
            offset = index.offset[repeat.first]
            digest = hashlib.sha256(
                contents[index.row[repeat.first]][offset : offset + repeat.length]
            ).hexdigest()
            constants = {"repeat_id": digest[:32], "length": repeat.length}
            columns = {
                name: pa.repeat(value, repeat.stop - repeat.first)
                for name, value in constants.items()
            }
            yield pa.record_batch(
                {
                    **columns,
                    "passage": keys.take(index.row[entries]),
                    "offset": index.offset[entries],
                }
            )

    prefilter = _build_prefilter(min_bytes, shard_bytes, block_bytes)
    passage_key = F.expr(
        "unhex(sha2(concat(binary(concat(own_start, ' ', own_stop, ' ')), content), 256))"
    )
    passages = _with_context(
        refine_passages(find_passages(docs, prefilter), prefilter), docs, min_bytes
    )
    passages = store(passages.withColumn("passage", passage_key))
    grouped = passages.groupBy(
        *HOME_KEY, "passage", "content", "size", "own_start", "own_stop"
    )
    deduplicated = store(
        grouped.agg(F.count("*").alias("count"), F.min("doc_id").alias("doc_id"))
    )
    n_shards = num_partitions_for(total(deduplicated, "size"), shard_bytes)
    shards = deduplicated.withColumn(
        "shard", F.pmod(F.hash(*HOME_KEY), F.lit(n_shards))
    ).groupBy("shard")
    repeats = shards.applyInArrow(
        find_occurrences, "repeat_id string, length long, passage binary, offset long"
    ).distinct()
    joined = passages.select("passage", "doc_id", "start").join(repeats, "passage")
    occurrences = store(
        joined.selectExpr(
            "repeat_id", "length", "doc_id", "start + offset AS start"
        ).distinct()
    )
    repeat_stats = occurrences.groupBy("repeat_id").agg(
        F.count("*").alias("n_occurrences"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return look_up(
        occurrences,
        repeat_stats.filter("first_doc_id < last_doc_id").drop("last_doc_id"),
        ["repeat_id"],
        "inner",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 18,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every occurrence of a maximal repeat of `min_bytes` or more, except in its first document.

    This is equivalent to removing every substring of `min_bytes` that also occurs in a document with a smaller
    `doc_id`, so a repeat that spans multiple passages can be removed from each independently, without context.
    Returns one row per input row: `doc_id`, `n_bytes`, `n_removed`, the removed `spans` as zero-based byte
    offsets, and the `kept` bytes, which may start or end in the middle of a multibyte character.

    Null text is treated as empty, and long texts are never truncated. Rows with the same `doc_id` are not
    deduplicated against each other, and each gets its own result; rows with a null `doc_id` are excluded
    from matching. Other columns are ignored, and empty input returns no rows. `shard_bytes` and `block_bytes`
    control task size and do not affect the result.
    """

    def find_duplicate_spans(passages: pa.Table) -> pa.Table:
        index = RepeatIndex(passages, min_bytes)
        length = np.fromiter(index.shared_with_earlier(), np.int64)
        is_duplicate = length > 0
        return to_document_spans(
            passages,
            index.row[is_duplicate],
            index.offset[is_duplicate],
            (index.offset + length)[is_duplicate],
        )

    shards = _shard_passages(
        docs, _build_prefilter(min_bytes, shard_bytes, block_bytes), shard_bytes
    ).groupBy("shard")
    return remove_spans(
        docs, shards.applyInArrow(find_duplicate_spans, SPAN_SCHEMA), Bytes
    ).withColumnRenamed("size", "n_bytes")
