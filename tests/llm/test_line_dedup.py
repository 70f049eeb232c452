import os

import pytest

from chargetally.llm import line_dedup
from chargetally.llm.line_dedup import (
    deduplicate_lines,
    find_repeated_runs,
    build_suffix_array,
    with_lcp,
    drop_repeated_lines,
)
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    LONG_TEXT,
    OTHER,
    SHARED,
    make_corpus,
    make_edge_case_corpus,
    generate_overlapping_sequences,
)


@pytest.mark.parametrize("first_depth", [1, 16])
def test_suffix_array_and_lcp_match_naive_sort(spark, monkeypatch, first_depth):
    monkeypatch.setattr(line_dedup, "_FIRST_DEPTH", first_depth)
    sequences = dict(
        enumerate(
            {
                tuple(ids)
                for _, ids in generate_overlapping_sequences(1, [5, 7, 9], 25, 30)
                if ids
            }
            | {(5,) * 33}
        )
    )
    segments_df = spark.createDataFrame(
        [(key, list(ids)) for key, ids in sequences.items()],
        "segment int, ids array<long>",
    )

    actual = (
        with_lcp(build_suffix_array(segments_df), segments_df).orderBy("slot").collect()
    )

    suffixes = sorted(
        (ids[offset:], key, offset)
        for key, ids in sequences.items()
        for offset in range(len(ids))
    )
    expected_lcp = [
        0,
        *(
            len(os.path.commonprefix([left[0], right[0]]))
            for left, right in zip(suffixes, suffixes[1:])
        ),
    ]
    assert [(row.segment, row.offset) for row in actual] == [
        suffix[1:] for suffix in suffixes
    ]
    assert [row.lcp for row in actual] == expected_lcp


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 20), (3, 20), (2, 2), (4, 2)])
def test_deduplication_matches_brute_force(spark, monkeypatch, min_lines, min_chars):
    monkeypatch.setattr(line_dedup, "_SLOTS_PER_BLOCK", 4)
    lines = ["a", "a ", "é", "", " ", *map(str, range(12))]
    docs = [
        (doc_id, "\n".join(sequence))
        for doc_id, sequence in generate_overlapping_sequences(min_lines, lines, 60, 14)
    ]

    result = deduplicate_lines(make_corpus(spark, docs), min_lines, min_chars).collect()

    actual = {row.doc_id: by_hand.get_non_blank_lines(row.text) for row in result}
    assert actual == by_hand.kept_lines(docs, min_lines, min_chars)
    assert any(row.n_removed for row in result)


def test_repeated_run_reports_full_length_and_all_occurrences(spark):
    docs = [(3, "x\na\nb\nc\ny"), (1, "a\nb\nc"), (2, "z\n\na\nb\nc\nw")]

    runs_df = find_repeated_runs(make_corpus(spark, docs)).filter("n_lines = 3")

    assert to_multiset(
        runs_df.select("doc_id", "line", "n_places", "is_copy")
    ) == to_multiset([(1, 0, 3, False), (2, 1, 3, True), (3, 1, 3, True)])


def test_removes_long_lines_individually_and_short_lines_only_in_runs(spark):
    notice = "All rights are reserved."
    docs = [
        (1, f"Yes.\n{notice}\nNo."),
        (2, f"b\n{notice}\nc\nYes."),
        (3, f"d\n{notice}\nNo."),
        (4, notice),
    ]

    deduped_df = drop_repeated_lines(make_corpus(spark, docs))
    runs_df = find_repeated_runs(make_corpus(spark, docs))

    assert to_multiset(deduped_df) == to_multiset(
        [docs[0], (2, "b\nc\nYes."), (3, "d")]
    )
    assert to_multiset(
        runs_df.groupBy("run_id", "n_lines", "n_places").count().drop("run_id")
    ) == to_multiset([(1, 4, 4), (2, 2, 2)])


def test_removes_short_boilerplate_lines_and_keeps_coincidental_repeats(spark):
    # Synthetic pages. Each # is replaced with the document ID so that no multi-line run repeats.
    templates = [
        (20, "a#\nAdvertisement\nb#", "a#\nb#"),
        (20, "a#\nShare this page", "a#"),
        (3, "Top\na#", "a#"),
        (6, "a#\nOf.\nb#", "a#\nOf.\nb#"),
        (
            2,
            "a#\nOnce again.\nb#\nOnce again.\nc#",
            "a#\nOnce again.\nb#\nOnce again.\nc#",
        ),
        (3, "No.", "No."),
    ]
    pages = [
        (text, deduped_text if copy_index else text)
        for count, text, deduped_text in templates
        for copy_index in range(count)
    ]
    docs, expected = (
        [(n, text.replace("#", str(n))) for n, text in enumerate(texts)]
        for texts in zip(*pages)
    )

    assert to_multiset(drop_repeated_lines(make_corpus(spark, docs))) == to_multiset(
        expected
    )


def test_removes_blank_lines_only_inside_runs_and_drops_emptied_documents(spark):
    docs_df = make_corpus(
        spark, [(1, "a\nb"), (2, "own\n\na\n\nb\n\n"), (3, "\na\nb\n"), (4, None)]
    )

    deduped_df = drop_repeated_lines(
        docs_df.selectExpr("*", "-1L AS n_chars", "'theirs' AS row")
    )

    assert to_multiset(deduped_df) == to_multiset(
        [
            (1, "a\nb", -1, "theirs"),
            (2, "own\n\n\n", 6, "theirs"),
            (4, None, -1, "theirs"),
        ]
    )


def test_handles_edge_case_rows(spark):
    result = deduplicate_lines(make_edge_case_corpus(spark))

    unchanged = [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\n"),
        (4, SHARED),
        (4, SHARED),
        (5, OTHER),
        (None, SHARED),
    ]
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [*unchanged, (5, ""), (-(2**63), LONG_TEXT), (2**63 - 1, "")]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).isEmpty()
