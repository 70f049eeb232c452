"""Pack tokenized documents into training sequences by best fit, splitting only those that are too long.

The packing plan is computed from a length histogram (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021), whose size depends only on the sequence length. The plan maps the n-th piece of each
length to a slot, and pieces are joined to it on their length and their rank within that length.
"""

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargetally.llm.arrays import lengths_to_bounds, concat_ranges, slice_batches
from chargetally.llm.corpus import DOCUMENT_KEY, normalize_documents, store
from chargetally.llm.encoding import Encoder
from chargetally.llm.sharing import CachedBroadcast
from chargetally.operators.rows import shuffle_partitions

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split the result into pieces of up to `max_length` tokens.

    Each row has the document key, the zero-based `piece` index, the `start` token offset in the document, the
    `length` in tokens, and the token `ids` as little-endian unsigned 32-bit integers. The tokenizer file is read
    on the submitting machine, by default from the directory in TOKENIZER_DIR.

    Null or empty text produces only `eos_token_id`. Every row is treated as a document, including duplicates and
    rows with a null `doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    encoder = CachedBroadcast(docs.sparkSession, Encoder(tokenizer))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", 4 << 20):
            ids, bounds = encoder.get().encode(batch["text"])
            ids = np.insert(ids, bounds[1:], eos_token_id).astype("<u4", copy=False)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // max_length)
            row, piece = np.repeat(np.arange(len(batch)), n_pieces), concat_ranges(
                np.zeros_like(n_pieces), n_pieces
            )
            length = np.minimum(n_tokens[row] - piece * max_length, max_length)
            buffers = [
                None,
                pa.py_buffer((4 * lengths_to_bounds(length)).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row) for name in DOCUMENT_KEY},
                    "piece": piece.astype(np.int32),
                    "start": piece * max_length,
                    "length": length,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), buffers),
                }
            )

    return normalize_documents(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, version long, piece int, start long, length long, ids binary",
    )


class SlotAllocation(NamedTuple):
    """Assignment of pieces of one `length`, starting at `first_rank`, to a contiguous range of sequences.

    Every sequence in the range receives `each` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_best_fit(
    histogram: Mapping[int, int], max_length: int
) -> list[SlotAllocation]:
    """Compute a best-fit decreasing bin packing plan, processing ranges of sequences with equal free capacity in bulk.

    The last step for each length splits a range into at most three, so the number of ranges is O(`max_length`).
    """
    if not all(0 < length <= max_length for length in histogram):
        raise ValueError(f"pieces must have between 1 and {max_length} tokens")
    plan = []
    capacities = []
    ranges_by_capacity = defaultdict(list)

    def add_free_range(capacity: int, first_sequence: int, n_sequences: int) -> None:
        if capacity and n_sequences:
            if not ranges_by_capacity[capacity]:
                insort(capacities, capacity)
            ranges_by_capacity[capacity].append((first_sequence, n_sequences))

    add_free_range(max_length, 0, sum(histogram.values()))
    for length, count in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < count:
            capacity = capacities[bisect_left(capacities, length)]
            first_sequence, n_available = ranges_by_capacity[capacity].pop()
            if not ranges_by_capacity[capacity]:
                capacities.remove(capacity)
            per_sequence = min(capacity // length, count - n_placed)
            n_used = min(n_available, (count - n_placed) // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    n_placed,
                    first_sequence,
                    n_used,
                    per_sequence,
                    max_length - capacity,
                )
            )
            add_free_range(capacity - per_sequence * length, first_sequence, n_used)
            add_free_range(capacity, first_sequence + n_used, n_available - n_used)
            n_placed += n_used * per_sequence
    return plan


def assign_slots(pieces: DataFrame, max_length: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_into_pieces`, packing contiguously from offset 0.

    Pieces of the same length are ranked in salted groups, so a very common length does not cause task skew.
    Ties are broken by document and piece. The plan is broadcast, since `max_length` bounds its size.
    """
    spark = pieces.sparkSession
    sort_cols = [*DOCUMENT_KEY, "piece"]
    salt = F.pmod(F.xxhash64(*sort_cols), F.lit(shuffle_partitions(spark))).alias(
        "salt"
    )
    salted = store(pieces).select(F.struct("*").alias("row"), "length", salt)
    group_counts = store(salted.groupBy("length", "salt").count())
    plan = plan_best_fit(
        dict(group_counts.groupBy("length").sum("count").collect()), max_length
    )
    columns = np.array(plan, np.int64).reshape(-1, len(SlotAllocation._fields)).T
    allocations = spark.createDataFrame(
        pa.table(dict(zip(SlotAllocation._fields, columns)))
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            *(f"row.{name}" for name in sort_cols)
        )
    )
    # Ranking already requires a shuffle by length and salt, so the join reuses that partitioning.
    ranked = salted.join(
        group_counts.withColumn("before", rank_offset).hint("shuffle_hash"),
        ["length", "salt"],
    ).select(
        "row",
        F.col("length").alias("tokens"),
        (F.col("before") + rank_in_group - 1).alias("rank"),
    )
    join_condition = F.expr(
        "tokens = length AND rank >= first_rank AND rank < first_rank + sequences * each"
    )
    return ranked.join(F.broadcast(allocations), join_condition).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents and assign each piece a sequence and offset. See `tokenize_into_pieces` for edge cases."""
    return assign_slots(
        tokenize_into_pieces(docs, tokenizer_file, max_length, eos_token_id), max_length
    ).drop("version")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
