"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from chargetally.llm.decontamination import (
    LeakCriteria,
    InvertedIndex,
    split_questions_and_answers,
    find_leaks,
    flag_contaminated,
    drop_contaminated,
)
from tests.builders import to_multiset
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    SHARED,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text("question", 24, 24)
ANSWER = generate_text("answer", 14, 14)


def items(spark, *rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "item_id long, question string, answer string"
        )
    )


def compute_bm25_shares(entries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            * 2.2
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        yield {term: weight / sum(weights.values()) for term, weight in weights.items()}


@pytest.mark.parametrize("min_score", [0.05, 0.3, 0.7, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(min_score):
    rng = random.Random(3)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    entries = [
        list(range(60)),
        *(
            rng.choices(range(60), zipf_weights, k=rng.randint(1, 25))
            for _ in range(400)
        ),
    ]
    queries = [
        set(rng.choices(range(60), zipf_weights, k=rng.randint(0, 40)))
        for _ in range(150)
    ]

    def flatten(term_lists):
        return np.array(
            [(index, term) for index, terms in enumerate(term_lists) for term in terms]
        ).T

    hits = list(InvertedIndex(*flatten(entries)).search(*flatten(queries), min_score))

    scores = {
        (query, entry): sum(weights.get(term, 0) for term in terms)
        for entry, weights in enumerate(compute_bm25_shares(entries))
        for query, terms in enumerate(queries)
    }
    expected = {
        pair: score for pair, score in scores.items() if score >= min_score - 1e-6
    }
    assert expected and len(hits) == len(expected)
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 3000])
def test_detects_exact_and_fuzzy_leaks_and_ignores_near_misses(spark, index_bytes):
    words = f"{QUESTION} {ANSWER}".split()
    long_item = generate_text("long item", 400)
    snippets = {
        1: f"{QUESTION}\n{ANSWER}",
        2: "“" + " — ".join(words).upper() + "”",
        3: " ".join("changed" if n % 12 == 5 else word for n, word in enumerate(words)),
        4: QUESTION,
        5: ANSWER,
        6: f"{long_item} yes",
        7: " ".join(words[10:17]),
        8: " ".join(reversed(words)),
        9: "yes",
        10: " ".join(long_item.split()[200:216]),
    }
    docs = [
        (n, f"{generate_text(n, 50 + 7 * n)} {text} {generate_text(-n, 80)}")
        for n, text in snippets.items()
    ]
    unrelated_items = [
        (100 + n, generate_text(f"q{n}", 20), generate_text(f"a{n}", 5))
        for n in range(30)
    ]
    benchmark = items(
        spark, (1, QUESTION, ANSWER), (2, long_item, "yes"), *unrelated_items
    )

    leaks = find_leaks(make_corpus(spark, docs), benchmark, index_bytes=index_bytes)

    full_leak = "question_and_answer"
    assert to_multiset(leaks.select("doc_id", "item_id", "leaked")) == to_multiset(
        [
            *((n, 1, full_leak) for n in (1, 2, 3)),
            (4, 1, "question"),
            (5, 1, "answer"),
            (6, 2, full_leak),
            (10, 2, "passage"),
        ]
    )


def test_scores_and_filtering_are_independent_of_index_sharding(spark):
    prefix = generate_text("opening", 8, 8)
    rows = [
        (n, f"{prefix} {generate_text(f'q{n}', 6)}", generate_text(f"a{n}", 8 + 2 * n))
        for n in range(12)
    ]
    docs = make_corpus(spark, [(n, question) for n, question, _ in rows])
    benchmark = items(spark, *rows, rows[0], (20, None, None), (21, "x" * 500, ""))

    def collect_scores(**options):
        return {
            (row.doc_id, row.item_id): row.score
            for row in find_leaks(docs, benchmark, **options).collect()
        }

    expected = collect_scores()
    assert len(expected) >= 12 and collect_scores(index_bytes=900) == pytest.approx(
        expected, rel=1e-12
    )

    median_score = sorted(expected.values())[len(expected) // 2]
    contaminated_ids = {
        doc_id for (doc_id, _), score in expected.items() if score >= median_score
    }
    clean_docs = drop_contaminated(
        docs, benchmark, LeakCriteria(min_score=median_score), index_bytes=900
    )
    assert {row.doc_id for row in clean_docs.collect()} == set(
        range(12)
    ) - contaminated_ids


def test_splits_items_at_question_mark_or_midpoint(spark):
    texts = [(1, "Who? Why?\nBecause"), (2, "a b\nc?"), (3, None)]

    result = split_questions_and_answers(
        spark.createDataFrame(texts, "item_id long, text string")
    )

    assert to_multiset(result) == to_multiset(
        [(1, "Who? Why?", "\nBecause"), (2, "a b", "c?"), (3, "", "")]
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_corpus(spark)
    benchmark = items(
        spark,
        *[(1, SHARED, None)] * 2,
        (None, None, LONG_TEXT[-200:]),
        (2, None, None),
        (3, "the", ""),
    )

    flags = flag_contaminated(docs, benchmark)
    clean_docs = drop_contaminated(docs, benchmark, index_bytes=400)

    assert to_multiset(
        flags.selectExpr("doc_id", "contaminated", "string(item_ids)")
    ) == to_multiset(
        (doc_id, text in (SHARED, LONG_TEXT), "[1]" if text == SHARED else "[]")
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert clean_docs.columns == docs.columns and to_multiset(
        clean_docs.select("doc_id")
    ) == to_multiset([(1,), (2,), (3,), (5,)])


def test_handles_empty_tables(spark):
    assert find_leaks(
        make_corpus(spark, []), items(spark, (1, QUESTION, ANSWER))
    ).isEmpty()
    assert find_leaks(
        make_corpus(spark, [(1, None)]), items(spark, (1, QUESTION, ANSWER))
    ).isEmpty()
    assert (
        drop_contaminated(make_corpus(spark, [(1, QUESTION)]), items(spark)).count()
        == 1
    )
