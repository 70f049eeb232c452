"""Detect benchmark contamination in training documents: retrieve candidates with BM25, then verify n-gram overlap.

Test items are indexed by word bigrams, which keeps common words from matching everything.
Each passage of each document is a query. Block-max WAND (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011) retrieves all entries at or above a fixed score threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.llm.arrays import (
    lengths_to_bounds,
    changes,
    encode,
    flatten_bytes,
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
    text_or_empty,
    total,
)
from chargetally.llm.sharing import CachedBroadcast
from chargetally.operators.rows import union_all

_K1, _B = 1.2, 0.75
_POSTINGS_PER_BLOCK = 16
_FLOAT_TOLERANCE = 1e-6
_BYTES_PER_SEARCH = 4 << 20
_BYTES_PER_INDEX = 8 << 20


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for deciding whether a test item has leaked into a document.

    Items are indexed in entries of up to `entry_words` words. Passages are twice that length and overlap
    by half, so a copied entry always fits within one passage. An entry is retrieved if it scores at least
    `min_score` times its self-score. An item's word overlaps if it is in a shared n-gram of `run_words` words.
    An item has leaked if both its question and answer reach `min_overlap`, or if one does with at least
    `min_words` overlapping words. Otherwise, `passage_words` consecutive overlapping words are a passage leak.
    """

    entry_words: int = 32
    min_score: float = 0.15
    run_words: int = 4
    min_overlap: float = 0.6
    min_words: int = 10
    passage_words: int = 13


def normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into case-folded alphanumeric words, returning the words and per-text offsets."""
    lowercased = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN\x00-\x7F]+", " ")
    )
    cleaned = np.array(
        [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)],
        np.uint8,
    )[data]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(cleaned)]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


@dataclass(frozen=True)
class TermStatistics:
    """Benchmark-wide BM25 statistics: entry count, total entry length and per-term document frequency (`holders`)."""

    n_entries: int
    total_length: int
    holders: np.ndarray


class InvertedIndex:
    """BM25 postings normalized by each entry's self-score, with per-term and per-block maximum scores."""

    def __init__(
        self, entry: np.ndarray, term: np.ndarray, stats: TermStatistics | None = None
    ):
        """Index term occurrences, given as zero-based entry and term ids. Pass global `stats` when indexing a shard."""
        self._end = int(entry.max(initial=0)) + 1
        self._keys, term_freq = np.unique(self._key(term, entry), return_counts=True)
        self.term, self.entry = np.divmod(self._keys, self._end + 1)
        entry_lengths = np.bincount(entry)
        doc_freq = np.bincount(self.term)
        stats = stats or TermStatistics(self._end, len(entry), doc_freq)
        idf = np.log1p((stats.n_entries - stats.holders + 0.5) / (stats.holders + 0.5))
        length_norm = _K1 * (
            1
            - _B
            + _B
            * entry_lengths[self.entry]
            * stats.n_entries
            / max(stats.total_length, 1)
        )
        weight = idf[self.term] * term_freq * (_K1 + 1) / (term_freq + length_norm)
        self.impact = weight / np.bincount(self.entry, weight)[self.entry]

        self._term_max = np.zeros(len(doc_freq))
        np.maximum.at(self._term_max, self.term, self.impact)
        is_block_start = (
            np.arange(len(self.term)) - lengths_to_bounds(doc_freq)[self.term]
        ) % _POSTINGS_PER_BLOCK == 0
        self._block_max = np.maximum.reduceat(
            self.impact, np.flatnonzero(is_block_start)
        )
        self._block_last = self._keys[np.roll(is_block_start, -1)]

    def _key(self, term: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return term * (self._end + 1) + entry

    def _seek(
        self, keys: np.ndarray, term: np.ndarray, target: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each term's first position in `keys` at or after `target`, and its entry (`_end` if exhausted)."""
        target_key = self._key(term, target)
        position = np.minimum(np.searchsorted(keys, target_key), len(keys) - 1)
        entry = keys[position] - self._key(term, 0)
        return position, np.where(
            keys[position] >= target_key, np.minimum(entry, self._end), self._end
        )

    def search(
        self, query: np.ndarray, term: np.ndarray, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query, entry, score) for every hit scoring at least `min_score`, given each query's distinct terms.

        Each (query, term) pair has its own cursor, and all queries advance together in vectorized steps.
        """
        threshold = min_score - _FLOAT_TOLERANCE
        posting, entry = self._seek(self._keys, term, 0)
        while len(query):
            order = np.argsort(self._key(query, entry), kind="stable")
            query = query[order]
            term = term[order]
            posting = posting[order]
            entry = entry[order]
            is_query_start = changes(query)
            starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first entry where the cumulative per-term upper bound reaches the threshold.
            cum_bound = np.append(0, np.cumsum(self._term_max[term]))
            pivot = np.minimum.reduceat(
                np.where(
                    cum_bound[1:] - cum_bound[starts][query_idx] >= threshold,
                    entry,
                    self._end,
                ),
                starts,
            )
            is_active = pivot[query_idx] < self._end
            leading = np.flatnonzero(is_active & (entry <= pivot[query_idx]))
            block, block_end = self._seek(
                self._block_last, term[leading], pivot[query_idx[leading]]
            )
            block_maxima = self._block_max[block] * (block_end < self._end)
            is_candidate = (
                np.bincount(query_idx[leading], block_maxima, len(starts)) >= threshold
            )

            is_aligned = is_candidate & (entry[starts] == pivot)
            score = np.bincount(
                query_idx[leading], self.impact[posting[leading]], len(starts)
            )
            hits = np.flatnonzero(is_aligned & (score >= threshold))
            yield from zip(
                query[starts[hits]].tolist(), pivot[hits].tolist(), score[hits].tolist()
            )

            # Skip blocks that cannot reach the threshold, up to the nearest block boundary or the next term's cursor.
            skip_to = np.minimum.reduceat(
                np.where(entry > pivot[query_idx], entry, self._end), starts
            )
            np.minimum.at(skip_to, query_idx[leading], block_end + 1)
            target = np.where(is_candidate, pivot + is_aligned, skip_to)
            posting[leading], entry[leading] = self._seek(
                self._keys, term[leading], target[query_idx[leading]]
            )
            is_active &= entry < self._end
            query = query[is_active]
            term = term[is_active]
            posting = posting[is_active]
            entry = entry[is_active]


class BenchmarkIndex:
    """Tokenized test items and an inverted index of their bigrams."""

    def __init__(
        self,
        items: pa.Table,
        criteria: LeakCriteria,
        fetch_stats: Callable[[pa.Array], TermStatistics] | None = None,
    ):
        """Index `items`. If they are one shard of a benchmark, `fetch_stats` supplies the global term statistics."""
        self._criteria = criteria
        self._ids = items["item_id"].combine_chunks()
        question = items["question"].combine_chunks()
        answer = items["answer"].combine_chunks()
        words, self._bounds = normalized_words(
            pc.binary_join_element_wise(question, answer, pa.scalar(" ", answer.type))
        )
        self._question_words = np.diff(normalized_words(question)[1])
        self._codes, self._vocabulary = encode(words)

        n_words = np.diff(self._bounds)
        n_bigrams = np.where(n_words >= criteria.run_words, n_words - 1, 0)
        n_entries = -(-n_bigrams // (criteria.entry_words - 1))
        starts = concat_ranges(self._bounds[:-1], n_bigrams)
        item = np.repeat(np.arange(len(items)), n_bigrams)
        entry = (
            lengths_to_bounds(n_entries)[item]
            + (starts - self._bounds[item]) * n_entries[item] // n_bigrams[item]
        )
        term, self._terms = encode(self._pairs(self._codes, starts))
        self._item_of = np.repeat(np.arange(len(items)), n_entries)
        self._postings = InvertedIndex(
            entry, term, fetch_stats(self._term_texts()) if fetch_stats else None
        )
        self._total_length = len(entry)

    def _term_texts(self) -> pa.Array:
        words = map(
            self._vocabulary.take,
            np.divmod(self._terms.to_numpy(), len(self._vocabulary)),
        )
        return pc.binary_join_element_wise(*words, " ")

    def counts(self) -> pa.RecordBatch:
        """Return one row with this index's partial counts for the global term statistics."""
        offsets = np.array([0, len(self._terms)])
        per_term = {
            "term": self._term_texts(),
            "holders": np.bincount(self._postings.term),
        }
        totals = {
            "n_entries": [len(self._item_of)],
            "total_length": [self._total_length],
        }
        return pa.record_batch(
            totals
            | {
                name: to_list_array(values, offsets)
                for name, values in per_term.items()
            }
        )

    def _pairs(self, word_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return word_ids[starts] * len(self._vocabulary) + word_ids[starts + 1]

    def _retrieve(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, float]]:
        """Return the candidate items for each text, with each item's best score across the text's passages."""
        in_vocabulary = np.append((word_ids[:-1] >= 0) & (word_ids[1:] >= 0), False)
        in_vocabulary[offsets[1:] - 1] = False
        starts = np.flatnonzero(in_vocabulary)
        term = (
            pc.index_in(self._pairs(word_ids, starts), self._terms)
            .fill_null(-1)
            .to_numpy()
        )
        starts, term = starts[term >= 0], term[term >= 0]

        stride = self._criteria.entry_words
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        passage_offsets = lengths_to_bounds(np.diff(offsets) // stride + 1)
        passage = passage_offsets[text_idx] + (starts - offsets[text_idx]) // stride
        packed_keys = np.append(
            passage, np.maximum(passage - 1, passage_offsets[text_idx])
        ) << 32 | np.tile(term, 2)
        packed_keys.sort()
        packed_keys = packed_keys[changes(packed_keys)]
        candidates: dict[int, dict[int, float]] = {}
        for query, entry, score in self._postings.search(
            packed_keys >> 32, packed_keys & 0xFFFFFFFF, self._criteria.min_score
        ):
            scores = candidates.setdefault(
                int(np.searchsorted(passage_offsets, query, "right")) - 1, {}
            )
            item = int(self._item_of[entry])
            scores[item] = max(score, scores.get(item, 0))
        return candidates

    def _runs(self, word_ids: np.ndarray) -> Iterator[tuple[int, ...]]:
        words = word_ids.tolist()
        return zip(*(words[shift:] for shift in range(self._criteria.run_words)))

    def _verify(
        self, item: int, doc_ngrams: set[tuple[int, ...]]
    ) -> tuple[float | None, float | None, str | None]:
        """Return the question and answer overlap ratios (None for a part with no words) and the leak type, if any."""
        word_ids = self._codes[self._bounds[item] : self._bounds[item + 1]]
        criteria = self._criteria
        matched = np.zeros(len(word_ids), bool)
        for start, ngram in enumerate(self._runs(word_ids)):
            if ngram in doc_ngrams:
                matched[start : start + criteria.run_words] = True
        parts = dict(
            zip(("question", "answer"), np.split(matched, [self._question_words[item]]))
        )
        overlap = {
            name: part.sum() / len(part) for name, part in parts.items() if len(part)
        }
        leaked = [
            name for name, ratio in overlap.items() if ratio >= criteria.min_overlap
        ]
        if len(leaked) < len(overlap):
            leaked = [
                name for name in leaked if parts[name].sum() >= criteria.min_words
            ]
        if not leaked and b"\1" * criteria.passage_words in matched.tobytes():
            leaked = ["passage"]
        return (
            overlap.get("question"),
            overlap.get("answer"),
            "_and_".join(leaked) or None,
        )

    def _verdicts(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item index, score and `_verify` result for each leak."""
        words, offsets = normalized_words(texts)
        word_ids = (
            pc.index_in(words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for text_idx, scores in self._retrieve(word_ids, offsets).items():
            doc_ngrams = set(
                self._runs(word_ids[offsets[text_idx] : offsets[text_idx + 1]])
            )
            results = (
                (text_idx, item, score, *self._verify(item, doc_ngrams))
                for item, score in scores.items()
            )
            yield from (result for result in results if result[-1])

    def is_clean(self, texts: pa.Array) -> pa.Array:
        clean_mask, offset = np.ones(len(texts), bool), 0
        for batch in slice_batches(
            [pa.record_batch({"text": texts})], "text", _BYTES_PER_SEARCH
        ):
            clean_mask[
                [offset + text_idx for text_idx, *_ in self._verdicts(batch["text"])]
            ] = False
            offset += len(batch)
        return pa.array(clean_mask)

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        if matches := list(self._verdicts(docs["text"])):
            text_idx, item, *metrics, leaked = map(list, zip(*matches))
            metric_arrays = [pa.array(metric, pa.float64()) for metric in metrics]
            columns = [
                *docs.select(DOCUMENT_KEY).take(text_idx).columns,
                self._ids.take(item),
                *metric_arrays,
                pa.array(leaked),
            ]
            names = [
                *DOCUMENT_KEY,
                "item_id",
                "score",
                "question_overlap",
                "answer_overlap",
                "leaked",
            ]
            yield pa.record_batch(columns, names)


def split_questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` after the last question mark followed by text, or else in half by word count."""
    text = text_or_empty()
    words = F.array_remove(F.split(text, r"\s+"), "")
    midpoint = F.ceil(F.size(words) / 2).cast("int")
    question = F.regexp_extract(text, r"(?s)^(.*\?)\s*\S", 1)
    return benchmark.select(
        "item_id",
        F.when(question != "", question)
        .otherwise(F.array_join(F.slice(words, 1, midpoint), " "))
        .alias("question"),
        F.when(question != "", F.substr(text, F.length(question) + 1))
        .otherwise(F.array_join(F.slice(words, midpoint + 1, midpoint), " "))
        .alias("answer"),
    )


def _shard_items(items: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Hash-partition the items, based on their total size, into shards small enough to collect and broadcast."""
    n_shards = num_partitions_for(
        total(items, F.octet_length("question") + F.octet_length("answer") + 8),
        index_bytes,
    )
    return [
        items.filter(F.pmod(F.xxhash64(*items.columns), F.lit(n_shards)) == shard_id)
        for shard_id in range(n_shards)
    ]


def _compute_global_statistics(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> Callable[[pa.Array], TermStatistics]:
    """Aggregate term and entry counts in Spark, and return a function that collects them for the requested terms only."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            slice_batches(batches, "question", index_bytes // 2),
            "answer",
            index_bytes // 2,
        ):
            yield BenchmarkIndex(pa.table(batch), criteria).counts()

    schema = (
        "n_entries long, total_length long, term array<string>, holders array<long>"
    )
    counts = store(items.mapInArrow(count_terms, schema))
    n_entries = total(counts, "n_entries")
    total_length = total(counts, "total_length")
    by_term = counts.selectExpr("inline(arrays_zip(term, holders))").groupBy("term")
    doc_freq = store(by_term.agg(F.sum("holders").alias("holders")))

    def fetch_stats(terms: pa.Array) -> TermStatistics:
        requested = items.sparkSession.createDataFrame(
            pa.table({"term": terms, "number": np.arange(len(terms))})
        )
        matched = (
            doc_freq.join(requested, "term")
            .select("number", "holders")
            .toArrow()
            .sort_by("number")
        )
        return TermStatistics(n_entries, total_length, matched["holders"].to_numpy())

    return fetch_stats


def _build_indexes(
    items: DataFrame, criteria: LeakCriteria, index_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Build one index per shard of the deduplicated items, with the same scores as a single unsharded index."""
    items = items.select(
        "item_id", *(text_or_empty(name).alias(name) for name in ("question", "answer"))
    ).distinct()
    shards = _shard_items(items, index_bytes)
    fetch_stats = (
        _compute_global_statistics(items, criteria, index_bytes)
        if len(shards) > 1
        else None
    )
    return (BenchmarkIndex(shard.toArrow(), criteria, fetch_stats) for shard in shards)


def _search_corpus(docs: DataFrame, index: BenchmarkIndex, id_type: str) -> DataFrame:
    broadcast_index = CachedBroadcast(docs.sparkSession, index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BYTES_PER_SEARCH):
            yield from broadcast_index.get().leaks(batch)

    result_fields = (
        "score double, question_overlap double, answer_overlap double, leaked string"
    )
    schema = f"doc_id long, version long, item_id {id_type}, {result_fields}"
    leaks = store(
        normalize_documents(docs)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(search_partition, schema)
    )
    broadcast_index.release()
    return leaks


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = _BYTES_PER_INDEX,
) -> DataFrame:
    """Return one row per document and leaked test item, ignoring case and punctuation.

    `items` must have `item_id`, `question` and `answer`. Each output row has the document key, `item_id`, the best
    `score`, `question_overlap`, `answer_overlap`, and the leak type in `leaked`: 'question', 'answer', 'passage' or
    'question_and_answer'. The index is broadcast, so the items' size is computed first. Above `index_bytes` of
    text, they are sharded across several indexes, each requiring its own pass over the corpus. All shards use
    global term statistics, so `index_bytes` does not affect the result.

    Null texts are treated as empty, and items shorter than `criteria.run_words` never match. Texts are never
    truncated. Duplicate rows in either input count once, and null ids are reported as null. Other columns
    are ignored, and empty input returns no rows.
    """
    id_type = dict(items.dtypes)["item_id"]
    return union_all(
        _search_corpus(docs, index, id_type)
        for index in _build_indexes(items, criteria, index_bytes)
    ).distinct()


def flag_contaminated(
    docs: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag, the leaked `item_ids` and their maximum overlap ratios."""
    overlap_cols = ["question_overlap", "answer_overlap"]
    summary = (
        find_leaks(docs, items, criteria)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *(F.max(name).alias(name) for name in overlap_cols),
        )
    )
    return attach_results(docs, summary).selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        *(f"zeroifnull({name}) AS {name}" for name in overlap_cols),
    )


def _is_clean(broadcast_index: CachedBroadcast[BenchmarkIndex]) -> Column:
    return F.arrow_udf(lambda texts: broadcast_index.get().is_clean(texts), "boolean")(
        F.make_valid_utf8(text_or_empty())
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    index_bytes: int = _BYTES_PER_INDEX,
) -> DataFrame:
    """Filter out the rows that `find_leaks` would report, without shuffling `docs` or modifying the remaining rows."""
    broadcast_index = None
    for index in _build_indexes(items, criteria, index_bytes):
        if broadcast_index:
            docs = store(docs)
            broadcast_index.release()
        broadcast_index = CachedBroadcast(docs.sparkSession, index)
        docs = docs.filter(_is_clean(broadcast_index))
    return docs
