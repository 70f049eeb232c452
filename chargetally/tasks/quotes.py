"""Compute a running total within each partition, avoiding the shuffle that a window function would require."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def count_flips(lines: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `in_block`, the cumulative sum of `flips` over preceding lines in the same `file` and `block`."""
    current_key, running_total = None, 0
    for batch in filter(len, lines):
        files = batch["file"]
        blocks = batch["block"].to_numpy()
        is_boundary = pc.not_equal(files[1:], files[:-1]).to_numpy(
            zero_copy_only=False
        ) | (np.diff(blocks) != 0)
        starts = np.flatnonzero(is_boundary) + 1
        counts = []
        for start, flips in zip(
            [0, *starts], np.split(batch["flips"].to_numpy(), starts)
        ):
            if (block_key := (files[start].as_py(), blocks[start])) != current_key:
                current_key, running_total = block_key, 0
            counts.append(running_total + np.cumsum(flips, dtype=np.int64) - flips)
            running_total += int(flips.sum())
        yield batch.append_column("in_block", pa.array(np.concatenate(counts)))
