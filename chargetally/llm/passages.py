"""Partition the repeated parts of a corpus into shards small enough for a single task to index.

A *window* is a fixed number of consecutive symbols (bytes or words). Its *anchor* is the minimum hash of
its k-grams (Schleimer et al., "Winnowing", 2003). Identical windows have identical anchors, so a window
with a unique anchor cannot repeat, and most of the corpus is filtered out with no false negatives.

The *home* of each remaining window is the first document part that contains its anchor. Consecutive
windows with the same home form a *passage*. Passages are partitioned by home, which co-locates all copies
of a window. Hashes are used only for partitioning; each shard detects repeats by comparing the symbols.

When the anchor is the hash of the entire window, the home contains the window's first occurrence. The passages
of a skewed home can then be salted across multiple shards, with the home's own passages replicated to each.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    lengths_to_bounds,
    changes,
    encode,
    flatten_bytes,
    to_list_array,
    concat_ranges,
    split_words,
)
from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    deduplicate_documents,
    num_partitions_for,
    store,
    total,
)
from chargetally.operators.lookups import look_up

HOME_KEY = ["home_doc", "home_part"]

_ANCHOR_SCHEMA = "bucket long, block long, anchor array<long>, doc array<long>, part array<int>, repeated array<boolean>"
_HOME_SCHEMA = "block long, anchor array<long>, doc array<long>, part array<int>"
_PASSAGE_SCHEMA = "doc_id long, version long, start long, size long, home_doc long, home_part int, at_home boolean"
_WINDOWS_PER_STEP = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C13


class Bytes:
    """Texts as sequences of UTF-8 bytes."""

    column_type = "binary"

    def __init__(self, texts: pa.Array):
        self.codes, self.bounds = flatten_bytes(texts)

    def texts(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Build texts from the bytes at `positions`."""
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(self.codes[positions]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


class Words:
    """Texts as sequences of words, ignoring the whitespace between them."""

    column_type = "string"

    def __init__(self, texts: pa.Array):
        self._words, self.bounds = split_words(texts)

    @property
    def codes(self) -> np.ndarray:
        word_ids, vocab = encode(self._words)
        hashes = map(
            xxhash.xxh3_64_intdigest,
            vocab.cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        return np.fromiter(hashes, np.uint64, len(vocab))[word_ids]

    def texts(self, positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Build texts by joining the words at `positions` with single spaces."""
        return pc.binary_join(to_list_array(self._words.take(positions), bounds), " ")


Alphabet = type[Bytes] | type[Words]


class _AnchorRuns(NamedTuple):
    """Runs of windows [`first`, `stop`) in a block that share the same occurrence of an anchor."""

    anchor: np.ndarray
    doc: np.ndarray
    part: np.ndarray
    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_MULTIPLIER, 2 * covered + 1, 1 << 64)) + right


def _first_occurrences(
    anchor: np.ndarray, doc: np.ndarray, part: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode the anchors, returning the codes, the distinct anchors, and each one's first document and part."""
    anchor_ids, distinct_anchors = encode(anchor)
    min_doc = np.full(len(distinct_anchors), np.iinfo(np.int64).max)
    np.minimum.at(min_doc, anchor_ids, doc)
    min_part = np.full(len(distinct_anchors), np.iinfo(np.int32).max, np.int32)
    in_min_doc = doc == min_doc[anchor_ids]
    np.minimum.at(min_part, anchor_ids[in_min_doc], part[in_min_doc])
    return anchor_ids, distinct_anchors.to_numpy(), min_doc, min_part


def _pack_by_key(key_name: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Group the columns into one row of lists per key. Lists are sorted by document to improve shuffle compression."""
    order = np.argsort(columns["doc"], kind="stable")
    order = order[
        np.argsort(
            keys[order].astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
        )
    ]
    group_starts = np.flatnonzero(changes(keys[order]))
    bounds = np.append(group_starts, len(order))
    packed = {
        name: to_list_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.table({key_name: keys[order[group_starts]], **packed})


def _unpack_columns(packed: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(packed[name]).to_numpy() for name in names]


@dataclass(frozen=True)
class RepeatPrefilter:
    """Executor-side steps that find candidate passages, whose windows of `length` symbols may repeat.

    Windows that repeat only within a single document are included if `within_documents` is set. Passages
    are split at every multiple of `part_size` windows in a document, which bounds the size of a home.
    """

    alphabet: Alphabet
    length: int
    anchor_length: int
    within_documents: bool
    part_size: int
    block_bytes: int

    def _runs(self, block: pa.Table, symbols: Bytes | Words) -> _AnchorRuns:
        codes = symbols.codes
        start = symbols.bounds[:-1]
        stop = symbols.bounds[1:] - self.length + 1
        is_boundary = np.zeros(len(codes) + 1, bool)
        for row in np.flatnonzero(stop > start):
            is_boundary[start[row] : stop[row] : self.part_size] = is_boundary[
                stop[row]
            ] = True

        n_kgrams = self.length - self.anchor_length + 1
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(codes) - self.length + 1, _WINDOWS_PER_STEP):
            chunk = codes[
                offset : offset + _WINDOWS_PER_STEP + self.length
            ] * np.uint64(_HASH_MULTIPLIER)
            hashes = _sliding_reduce(chunk, self.anchor_length, _combine_hashes)
            minima = _sliding_reduce(
                hashes, n_kgrams, lambda left, right, _: np.minimum(left, right)
            )
            # Another occurrence of the same anchor also starts a new run, so windows within a run are distinct.
            is_boundary[offset + 1 : offset + len(minima)] |= (
                minima[1:] != minima[:-1]
            ) | (minima[1:] == hashes[n_kgrams:])
            minima = minima[:_WINDOWS_PER_STEP]
            anchors.append(minima[is_boundary[offset : offset + len(minima)]])

        run_bounds = np.flatnonzero(is_boundary)
        row = np.searchsorted(symbols.bounds, run_bounds[:-1], "right") - 1
        valid_idx = np.flatnonzero(run_bounds[:-1] < stop[row])
        row = row[valid_idx]
        run_start = run_bounds[valid_idx]
        part = (
            block["start"].to_numpy()[row] + run_start - start[row]
        ) // self.part_size
        anchor = np.concatenate(anchors)[valid_idx].view(np.int64)
        return _AnchorRuns(
            anchor,
            block["doc_id"].to_numpy()[row],
            part.astype(np.int32),
            row,
            run_start,
            run_bounds[valid_idx + 1],
        )

    def _recurs(
        self, number: np.ndarray, doc: np.ndarray, min_doc: np.ndarray
    ) -> np.ndarray:
        if self.within_documents:
            return np.bincount(number) > 1
        return np.bincount(number[doc != min_doc[number]], minlength=len(min_doc)) > 0

    def report_anchors(self, block: pa.Table, buckets: int) -> pa.Table:
        runs = self._runs(block, self.alphabet(block["content"].combine_chunks()))
        anchor_ids, anchor, doc, part = _first_occurrences(
            runs.anchor, runs.doc, runs.part
        )
        repeated = self._recurs(anchor_ids, runs.doc, doc)
        packed = _pack_by_key(
            "bucket",
            (anchor >> 16) % buckets,
            anchor=anchor,
            doc=doc,
            part=part,
            repeated=repeated,
        )
        return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))

    def find_homes(self, bucket: pa.Table) -> pa.Table:
        anchor, doc, part, repeated_in_block = _unpack_columns(
            bucket, "anchor", "doc", "part", "repeated"
        )
        block = np.repeat(
            bucket["block"].to_numpy(),
            pc.list_value_length(bucket["anchor"]).to_numpy(),
        )
        anchor_ids, _, home_doc, home_part = _first_occurrences(anchor, doc, part)
        repeated = (
            (np.bincount(anchor_ids, repeated_in_block) > 0)
            | self._recurs(anchor_ids, doc, home_doc)
        )[anchor_ids]
        anchor_ids = anchor_ids[repeated]
        return _pack_by_key(
            "block",
            block[repeated],
            anchor=anchor[repeated],
            doc=home_doc[anchor_ids],
            part=home_part[anchor_ids],
        )

    def passages(self, block: pa.Table, homes: pa.Table) -> pa.Table:
        symbols = self.alphabet(block["content"].combine_chunks())
        runs = self._runs(block, symbols)
        anchor, home_doc, home_part = _unpack_columns(homes, "anchor", "doc", "part")
        home_idx = pc.index_in(runs.anchor, pa.array(anchor)).fill_null(-1).to_numpy()
        runs, home_idx = (
            _AnchorRuns(*(column[home_idx >= 0] for column in runs)),
            home_idx[home_idx >= 0],
        )
        home_doc = home_doc[home_idx]
        home_part = home_part[home_idx]

        is_passage_start = changes(runs.row, runs.part, home_doc, home_part)
        is_passage_start[1:] |= runs.first[1:] != runs.stop[:-1]
        row = runs.row[is_passage_start]
        start = runs.first[is_passage_start]
        size = runs.stop[np.roll(is_passage_start, -1)] - start + self.length - 1
        return pa.table(
            {
                "doc_id": runs.doc[is_passage_start],
                "version": block["version"].take(row),
                "start": block["start"].to_numpy()[row] + start - symbols.bounds[row],
                "size": size,
                "home_doc": home_doc[is_passage_start],
                "home_part": home_part[is_passage_start],
                "at_home": ((runs.doc == home_doc) & (runs.part == home_part))[
                    is_passage_start
                ],
                "content": symbols.texts(
                    concat_ranges(start, size), lengths_to_bounds(size)
                ),
            }
        )


def _split_into_passages(texts: DataFrame, prefilter: RepeatPrefilter) -> DataFrame:
    """Extract candidate passages from the texts.

    Each block emits an anchor only once, regardless of frequency, and is cogrouped with its repeated anchors' homes.
    """
    n_blocks = num_partitions_for(
        total(texts, F.octet_length("content")), prefilter.block_bytes
    )
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), F.lit(n_blocks))
    ).groupBy("block")
    anchors = blocks.applyInArrow(
        lambda block: prefilter.report_anchors(block, n_blocks), _ANCHOR_SCHEMA
    )
    homes = anchors.groupBy("bucket").applyInArrow(
        lambda bucket: prefilter.find_homes(bucket), _HOME_SCHEMA
    )
    cogrouped = blocks.cogroup(homes.groupBy("block"))
    schema = f"{_PASSAGE_SCHEMA}, content {prefilter.alphabet.column_type}"
    return store(
        cogrouped.applyInArrow(
            lambda block, block_homes: prefilter.passages(block, block_homes), schema
        )
    )


def find_passages(docs: DataFrame, prefilter: RepeatPrefilter) -> DataFrame:
    """Find and store passages (`start`, `size`, home key and `content`) for documents with a non-null `doc_id`."""
    content = F.col("text").cast(prefilter.alphabet.column_type).alias("content")
    return _split_into_passages(
        deduplicate_documents(docs).select(
            *DOCUMENT_KEY, F.expr("0L AS start"), content
        ),
        prefilter,
    )


def refine_passages(passages: DataFrame, prefilter: RepeatPrefilter) -> DataFrame:
    """Re-split passages using full-window hashes as anchors, so each window's home contains its first occurrence."""
    return _split_into_passages(
        passages.select(*DOCUMENT_KEY, "start", "content"),
        replace(prefilter, anchor_length=prefilter.length),
    )


def find_skewed_homes(passages: DataFrame, shard_size: int) -> DataFrame:
    """Return homes whose passages total over `shard_size` symbols, with the number of shards needed as `shares`."""
    shard_counts = passages.groupBy(*HOME_KEY).agg(
        F.ceil(F.sum("size") / shard_size).alias("shares")
    )
    return store(shard_counts.filter("shares > 1"))


def assign_shards(
    passages: DataFrame, skewed_homes: DataFrame, n_shards: int
) -> DataFrame:
    """Assign passages a `shard` in [0, `n_shards`). Passages with a skewed home are salted and must already be refined."""
    n_salts = F.coalesce("shares", F.lit(1))
    single_salt = F.array(F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), n_salts))
    salt = F.explode(
        F.when(F.col("at_home"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
            single_salt
        )
    )
    shard = F.pmod(F.hash(*HOME_KEY) + F.col("share"), F.lit(n_shards))
    sharded = (
        look_up(passages, skewed_homes, HOME_KEY)
        .withColumn("share", salt)
        .withColumn("shard", shard)
    )
    return sharded.drop(*HOME_KEY, "shares", "share")
