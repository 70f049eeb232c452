import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chargetally.llm.substring_dedup import SuffixAutomaton, remove_repeated_substrings
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    make_corpus,
    make_edge_case_corpus,
    generate_overlapping_sequences,
    generate_text,
)

TEXTS = st.lists(st.text("ab", min_size=1, max_size=12), min_size=1, max_size=4)


@given(TEXTS)
def test_matching_statistics_return_longest_earlier_match_lengths(texts):
    zeros = [0] * len(texts)
    contents = [" ".join(text) for text in texts]
    reference = pa.table(
        {
            "doc_id": range(len(texts)),
            "version": zeros,
            "start": zeros,
            "content": contents,
        }
    )
    automaton = SuffixAutomaton(reference)

    for doc_id, text in enumerate(texts):
        preceding_text = "|".join(texts[:doc_id])
        expected = [
            max(
                length
                for length in range(end + 1)
                if text[end - length : end] in f"{preceding_text}|{text[: end - 1]}"
            )
            for end in range(1, len(text) + 1)
        ]
        assert (
            list(
                automaton.matching_statistics(
                    (doc_id, 0, 0), [letter.encode() for letter in text]
                )
            )
            == expected
        )


@pytest.mark.parametrize(
    ("min_words", "broadcast_words"), [(1, 0), (7, 60), (20, 10_000)]
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(
    spark, min_words, broadcast_words
):
    words = ["a ", "A\n", "é\t\x0b", "a\xa0b \r\n"]
    docs = [
        (doc_id, "".join(sequence))
        for doc_id, sequence in generate_overlapping_sequences(min_words, words, 80, 90)
    ]
    docs += [(100, "x y " * 11), (101, "z " * 300)]

    result = remove_repeated_substrings(
        make_corpus(spark, docs), min_words, 40, broadcast_words, block_bytes=2000
    )

    assert dict(result.select("doc_id", "kept").collect()) == by_hand.deduplicate_words(
        docs, min_words
    )


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = generate_text("hot", 55)
    docs = [(n, f"start{n} {passage} end{n}") for n in range(300)]

    result = remove_repeated_substrings(
        make_corpus(spark, docs), shard_words=500, broadcast_words=0, block_bytes=10_000
    )

    assert to_multiset(result.selectExpr("doc_id > 0", "n_words", "string(spans)")) == {
        (False, 57, "[]"): 1,
        (True, 57, "[{1, 56}]"): 299,
    }


def test_handles_edge_case_rows(spark):
    result = remove_repeated_substrings(make_edge_case_corpus(spark))

    unchanged = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 60, 0),
        (4, 60, 0),
        (5, 60, 0),
        (None, 60, 0),
    ]
    assert to_multiset(result.select("doc_id", "n_words", "n_removed")) == to_multiset(
        [*unchanged, (5, 60, 60), (-(2**63), 40_000, 0), (2**63 - 1, 40_000, 40_000)]
    )


@pytest.mark.parametrize("docs", [[], [(1, None)]])
def test_handles_empty_or_null_only_input(spark, docs):
    assert to_multiset(
        remove_repeated_substrings(make_corpus(spark, docs)).select("kept")
    ) == to_multiset([("",)] * len(docs))
