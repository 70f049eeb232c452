from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chargetally.llm.maximal_repeats import (
    RepeatIndex,
    remove_repeats,
    find_maximal_repeats,
)
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    SHARED,
    make_corpus,
    make_edge_case_corpus,
    generate_overlapping_sequences,
    generate_text,
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=24), min_size=1, max_size=4),
    st.integers(1, 10),
    st.booleans(),
)
def test_stack_scan_finds_all_maximal_repeats_and_occurrences(
    texts, min_bytes, add_duplicate
):
    texts = texts + texts[:add_duplicate]
    index = RepeatIndex(
        pa.table(
            {"doc_id": range(len(texts)), "content": list(map(str.encode, texts))}
        ),
        min_bytes,
    )

    actual = {}
    for repeat in index.repeats:
        occurrences = sorted(
            zip(
                index.row[repeat.first : repeat.stop],
                index.offset[repeat.first : repeat.stop],
            )
        )
        (doc_id, start), (last_doc_id, _) = occurrences[0], occurrences[-1]
        assert repeat.least_doc == doc_id
        if doc_id < last_doc_id:
            actual[texts[doc_id].encode()[start : start + repeat.length]] = occurrences

    assert actual == by_hand.maximal_repeats(enumerate(texts), min_bytes)


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(1, 500), (12, 60), (50, 100), (50, 1 << 18)]
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, min_bytes, shard_bytes
):
    docs = [
        (doc_id, "".join(sequence))
        for doc_id, sequence in generate_overlapping_sequences(
            min_bytes, "abéè𝄞\0", 70, 160
        )
    ]
    docs += [(100, "=" * 700), (101, "=" * 300), (102, "xy" * 200)]

    result = remove_repeats(
        make_corpus(spark, docs), min_bytes, shard_bytes, block_bytes=3000
    ).collect()

    assert {
        row.doc_id: (bytes(row.kept), len(row.spans)) for row in result
    } == by_hand.deduplicate_bytes(docs, min_bytes)


def test_repeat_groups_include_non_adjacent_occurrences(spark):
    passage = generate_text("passage", 20)
    docs = [
        (1, f"1{passage}1"),
        (2, f"22{passage}2 and 7{passage}7"),
        (3, f"333{passage}"),
        (4, generate_text("own", 30) * 2),
    ]

    groups = defaultdict(list)
    for row in (
        find_maximal_repeats(make_corpus(spark, docs))
        .orderBy("doc_id", "start")
        .collect()
    ):
        groups[row.repeat_id, row.length, row.n_occurrences, row.first_doc_id].append(
            (row.doc_id, row.start)
        )

    assert [key[1:] for key in groups] == [(len(passage.encode()), 4, 1)]
    assert list(groups.values()) == list(by_hand.maximal_repeats(docs, 50).values())


def test_nested_repeats_across_shards_match_brute_force(spark):
    docs = [
        (doc_id, "".join(sequence))
        for doc_id, sequence in generate_overlapping_sequences(5, "abcdefé", 150, 60)
    ]

    groups = defaultdict(list)
    for row in find_maximal_repeats(
        make_corpus(spark, docs + docs[:3]), 8, shard_bytes=300, block_bytes=900
    ).collect():
        groups[row.repeat_id, row.length].append((row.doc_id, row.start))

    expected = by_hand.maximal_repeats(docs, 8)
    assert len(expected) > 30
    assert sorted(
        (length, sorted(occurrences)) for (_, length), occurrences in groups.items()
    ) == sorted(
        (len(substring), occurrences) for substring, occurrences in expected.items()
    )


def test_repeat_groups_list_all_occurrences_of_frequent_passage(spark):
    frequent_passage = generate_text("hot", 14, 14)
    rare_variants = [
        f"{frequent_passage[:30]}#",
        f"%{frequent_passage[20:60]}%",
        *(
            f"{prefix}{frequent_passage}{suffix}"
            for suffix in "123456"
            for prefix in "<>"
        ),
    ]
    docs = list(
        enumerate(
            [frequent_passage] * 60 + rare_variants + [generate_text("twice", 8)] * 2
        )
    )

    groups = defaultdict(list)
    for row in find_maximal_repeats(
        make_corpus(spark, docs), 20, shard_bytes=40
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )

    assert sorted(
        (*key[1:], sorted(occurrences)) for key, occurrences in groups.items()
    ) == sorted(
        (len(substring), len(occurrences), occurrences)
        for substring, occurrences in by_hand.maximal_repeats(docs, 20).items()
    )


def test_long_single_byte_run_is_fully_removed(spark):
    result = remove_repeats(
        make_corpus(spark, [(1, "a" * 60_000), (2, "b" + "a" * 90_000)])
    )

    assert to_multiset(result.select("doc_id", "n_removed")) == to_multiset(
        [(1, 0), (2, 90_000)]
    )


def test_handles_edge_case_rows(spark):
    result = remove_repeats(make_edge_case_corpus(spark))

    duplicates = [(5, SHARED), (2**63 - 1, LONG_TEXT)]
    expected = [
        (doc_id, b"" if (doc_id, text) in duplicates else (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert to_multiset(result.select("doc_id", "kept")) == to_multiset(expected)


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_or_null_only_input(spark, docs):
    assert to_multiset(
        remove_repeats(make_corpus(spark, docs)).select("kept")
    ) == to_multiset([(b"",)] * len(docs))
    assert find_maximal_repeats(make_corpus(spark, docs)).isEmpty()
