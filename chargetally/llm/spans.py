"""Remove byte or word spans from documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    merge_spans,
    concat_ranges,
    slice_batches,
    segment_sums,
)
from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    normalize_documents,
    store,
    join_results,
)
from chargetally.llm.passages import Alphabet

SPAN_SCHEMA = "doc_id long, version long, start long, stop long"


def _remove_batch_spans(batch: pa.RecordBatch, alphabet: Alphabet) -> pa.RecordBatch:
    symbols = alphabet(batch["text"])
    flat_spans = batch["spans"].flatten()
    row = np.repeat(
        np.arange(len(batch)),
        pc.list_value_length(batch["spans"]).fill_null(0).to_numpy(),
    )
    row, start, stop = merge_spans_by_row(
        row, flat_spans.field("start").to_numpy(), flat_spans.field("stop").to_numpy()
    )
    span_bounds = np.searchsorted(row, np.arange(len(batch) + 1))

    keep_mask = np.ones(symbols.bounds[-1], bool)
    keep_mask[concat_ranges(symbols.bounds[row] + start, stop - start)] = False
    size = np.diff(symbols.bounds)
    n_removed = segment_sums(stop - start, span_bounds)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "size": size,
            "n_removed": n_removed,
            "spans": to_list_array(
                pa.StructArray.from_arrays([start, stop], ["start", "stop"]),
                span_bounds,
            ),
            "kept": symbols.texts(
                np.flatnonzero(keep_mask), lengths_to_bounds(size - n_removed)
            ),
        }
    )


def merge_spans_by_row(
    row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge spans independently within each row."""
    stride = stop.max(initial=0) + 1
    start, stop = merge_spans(row * stride + start, row * stride + stop)
    return start // stride, start % stride, stop % stride


def to_document_spans(
    passages: pa.Table, row: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> pa.Table:
    """Merge passage-relative spans and convert them to document offsets."""
    row, start, stop = merge_spans_by_row(row, start, stop)
    passage_offset = passages["start"].to_numpy()[row]
    key_columns = {name: passages[name].take(row) for name in DOCUMENT_KEY}
    return pa.table(
        {**key_columns, "start": start + passage_offset, "stop": stop + passage_offset}
    )


def remove_spans(docs: DataFrame, spans: DataFrame, alphabet: Alphabet) -> DataFrame:
    """Remove spans and return each row's `doc_id`, `size` and `n_removed` in symbols, merged `spans` and `kept` text."""

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_batch_spans(batch, alphabet)
            for batch in slice_batches(batches, "text")
        )

    spans_by_doc = store(
        spans.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
    )
    schema = "doc_id long, size long, n_removed long, spans array<struct<start: long, stop: long>>"
    return join_results(normalize_documents(docs), spans_by_doc).mapInArrow(
        remove_from_batches, f"{schema}, kept {alphabet.column_type}"
    )
