"""Remove long word sequences that occur earlier in the corpus, using matching statistics on suffix automata.

The reference is the sharded set of first occurrences of all candidate repeats. A suffix automaton
(Blumer et al., 1985) is built per shard, and each passage is streamed through the automaton that may
contain its first occurrence. This yields, at every word, the longest match that ended earlier.

Automata for the most heavily loaded shards are broadcast, up to a fixed word budget, so their passages
are matched without a shuffle. The reference grows with the corpus, so the remaining shards are
co-located with their passages by a shuffle instead. Both strategies produce the same spans.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.llm.corpus import DOCUMENT_KEY, num_partitions_for, total
from chargetally.llm.passages import (
    RepeatPrefilter,
    Words,
    find_skewed_homes,
    assign_shards,
    find_passages,
    refine_passages,
)
from chargetally.llm.sharing import CachedBroadcast
from chargetally.llm.spans import SPAN_SCHEMA, remove_spans, to_document_spans

CorpusPosition = tuple[int, int, int]


def _words_with_positions(
    passages: pa.Table,
) -> Iterator[tuple[CorpusPosition, list[bytes]]]:
    positions = zip(*(passages[name].to_pylist() for name in [*DOCUMENT_KEY, "start"]))
    return zip(
        positions,
        (
            content.split(b" ")
            for content in passages["content"].cast(pa.binary()).to_pylist()
        ),
    )


class SuffixAutomaton:
    """A word-level suffix automaton over a shard's reference passages, concatenated in corpus order."""

    def __init__(self, reference: pa.Table):
        self._moves: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        self._first_end = [-1]
        passages = dict(_words_with_positions(reference))
        self._places = sorted(passages)
        self._offsets = [0]
        last = 0
        for position in self._places:
            for word in [*passages[position], None]:
                last = self._extend(last, word)
            self._offsets.append(self._longest[last])

    def _add_state(
        self, transitions: dict, link: int, longest: int, first_end: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(longest)
        self._first_end.append(first_end)
        return len(self._link) - 1

    def _extend(self, last: int, word: bytes | None) -> int:
        transitions = self._moves
        link = self._link
        longest = self._longest
        new_state = self._add_state({}, 0, longest[last] + 1, longest[last])
        state = last
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state >= 0:
            link[new_state] = target = transitions[state][word]
            if longest[target] > longest[state] + 1:
                clone = self._add_state(
                    transitions[target].copy(),
                    link[target],
                    longest[state] + 1,
                    self._first_end[target],
                )
                link[new_state] = link[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        return new_state

    def matching_statistics(
        self, position: CorpusPosition, words: list[bytes]
    ) -> Iterator[int]:
        """For each word of the passage at `position`, yield the length of the longest previously seen sequence ending there."""
        transitions = self._moves
        link = self._link
        longest = self._longest
        first_end = self._first_end
        index = bisect_left(self._places, position)
        end_limit = self._offsets[index]
        is_reference = self._places[index : index + 1] == [position]
        state = length = 0
        for word in words:
            while True:
                target = transitions[state].get(word)
                if target is not None and first_end[target] < end_limit:
                    state, length = target, length + 1
                    break
                if state == 0:
                    break
                state = link[state]
                length = longest[state]
            yield length
            end_limit += is_reference

    def repeated_spans(self, passages: pa.Table, min_words: int) -> pa.Table:
        """Return the merged spans of the passages' maximal matches of at least `min_words` words."""
        length_iter = chain.from_iterable(
            starmap(self.matching_statistics, _words_with_positions(passages))
        )
        lengths = np.fromiter(length_iter, np.int64)
        sizes = passages["size"].to_numpy()
        match_ends = np.flatnonzero(
            (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
        )
        passage_stops = np.cumsum(sizes)
        row = np.searchsorted(passage_stops, match_ends, "right")
        stop = match_ends + 1 - (passage_stops - sizes)[row]
        return to_document_spans(passages, row, stop - lengths[match_ends], stop)


def _select_broadcast_shards(
    sharded: DataFrame, max_words: int, max_shards: int = 64
) -> list[int]:
    """Greedily select the shards with the most words to match per reference word, up to `max_words` reference words."""
    shard_loads = sharded.groupBy("shard").agg(
        F.expr("sum(if(at_home, size, 0)) AS words"), F.sum("size").alias("load")
    )
    selected = []
    for shard, n_words, _ in (
        shard_loads.filter(F.col("words") <= max_words)
        .orderBy(F.expr("words / load"), "shard")
        .take(max_shards)
    ):
        if n_words <= max_words:
            selected.append(shard)
            max_words -= n_words
    return selected


def _split_by_shard(passages: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for shard in pc.unique(passages["shard"]).to_pylist():
        yield shard, passages.filter(pc.equal(passages["shard"], shard))


def _match_by_broadcast(sharded: DataFrame, min_words: int) -> DataFrame:
    reference = sharded.filter("at_home").toArrow()
    automata = CachedBroadcast(
        sharded.sparkSession,
        {shard: SuffixAutomaton(rows) for shard, rows in _split_by_shard(reference)},
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, passages in _split_by_shard(pa.table(batch)):
                yield from automata.get()[shard].repeated_spans(
                    passages, min_words
                ).to_batches()

    return sharded.mapInArrow(match_batches, SPAN_SCHEMA)


def _match_by_shuffle(sharded: DataFrame, min_words: int) -> DataFrame:
    def match_shard(passages: pa.Table) -> pa.Table:
        return SuffixAutomaton(passages.filter(passages["at_home"])).repeated_spans(
            passages, min_words
        )

    return sharded.groupBy("shard").applyInArrow(match_shard, SPAN_SCHEMA)


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 20,
    shard_words: int = 1 << 16,
    broadcast_words: int = 100_000,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word in a sequence of `min_words` words that also starts earlier in the corpus.

    Earlier means a smaller `doc_id`, or a smaller offset in the same document. Matching uses the original
    input and ignores whitespace differences. Returns one row per input row: `doc_id`, `n_words`,
    `n_removed`, the removed `spans` as zero-based word offsets, and the `kept` words joined by single spaces.

    Null or blank texts have no words, and texts are never truncated. Duplicate rows count as one document
    and each receive its result. Rows with a null `doc_id` are excluded from both sides of matching.
    Other columns are ignored, and empty input returns no rows. `shard_words`, `broadcast_words` and
    `block_bytes` control task and broadcast sizes and do not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    anchor_words = max(1, min_words * 2 // 5)
    prefilter = RepeatPrefilter(
        Words,
        min_words,
        anchor_words,
        within_documents=True,
        part_size=shard_words,
        block_bytes=block_bytes,
    )
    passages = refine_passages(find_passages(docs, prefilter), prefilter)
    sharded = assign_shards(
        passages,
        find_skewed_homes(passages, shard_words),
        num_partitions_for(total(passages, "size"), shard_words),
    )

    is_broadcast = F.col("shard").isin(
        _select_broadcast_shards(sharded, broadcast_words)
    )
    broadcast_spans = _match_by_broadcast(sharded.filter(is_broadcast), min_words)
    shuffle_spans = _match_by_shuffle(sharded.filter(~is_broadcast), min_words)
    return remove_spans(
        docs, broadcast_spans.unionByName(shuffle_spans), Words
    ).withColumnRenamed("size", "n_words")
