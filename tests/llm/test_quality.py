"""Test quality scoring and filtering. The low-quality texts are synthetic."""

import numpy as np
import pytest

from chargetally.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    score_quality,
    drop_low_quality,
)
from chargetally.llm.queries import table
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    EDGE_CASE_DOCS,
    make_corpus,
    make_edge_case_corpus,
    generate_overlapping_sequences,
    generate_text,
)


def test_signals_match_reference_implementation(spark):
    fragments = ["a ", "b\n", "é𝄞\r\n", "\n", " \n", "#|<x>\x0c", "\xa0", "c\t"]
    docs = [
        (doc_id, "".join(sequence))
        for doc_id, sequence in generate_overlapping_sequences(1, fragments, 150, 120)
    ] + [(999, None)]

    actual = {
        row.doc_id: row.asDict()
        for row in score_quality(make_corpus(spark, docs)).collect()
    }

    assert all(
        by_hand.compute_base_signals(text).items() <= actual[doc_id].items()
        for doc_id, text in docs
    )


def test_label_model_recovers_accuracies_and_outperforms_majority_and_unanimous_voting():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55, 0.55])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, GOOD, BAD)
    votes = np.where(rng.random((60_000, 6)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert model.accuracies == pytest.approx(accuracies, abs=0.02) and model.prior[
        1
    ] == pytest.approx(0.7, abs=0.02)
    p_bad, p_good = model.prior[:, None] * model.chances[
        :, np.arange(6), votes + 1
    ].prod(axis=2)
    predictions = p_good > p_bad, votes.sum(axis=1) >= 0, (votes != BAD).all(axis=1)
    model_accuracy, majority_accuracy, unanimous_accuracy = (
        np.mean(predicted == (true_labels[:, 0] == GOOD)) for predicted in predictions
    )
    assert model_accuracy > majority_accuracy > unanimous_accuracy


def test_predictions_agree_with_held_out_labels(spark, larger_tables):
    predictions_df = (
        score_quality(table(spark, larger_tables, "documents"))
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )

    confusion_matrix = to_multiset(
        predictions_df.join(table(spark, larger_tables, "labels"), "doc_id").select(
            "quality", "kept"
        )
    )

    assert (
        confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 20 * confusion_matrix[0, True]
    )


def test_drops_low_quality_documents_but_tolerates_one_failed_rule(spark):
    noise_fns = [
        lambda word: f"{word}$$$",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
    ]
    noisy_docs = [
        (-n, " ".join(map(noise_fns[n % 3], generate_text(-n, 80).split())))
        for n in range(1, 19)
    ]
    clean_docs = [
        *((n, generate_text(n, 80)) for n in range(100)),
        (100, generate_text(100, 80).replace(".", "")),
    ]

    filtered_df = drop_low_quality(make_corpus(spark, noisy_docs + clean_docs))

    assert to_multiset(filtered_df) == to_multiset(clean_docs)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = [
        (n, generate_text(n, 80).replace(".", "" if n % 3 else ".")) for n in range(300)
    ]

    assert drop_low_quality(make_corpus(spark, docs)).count() == len(docs)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)

    filtered_df = drop_low_quality(docs_df)

    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id", "text")
    ) == to_multiset(EDGE_CASE_DOCS[3:])
    assert drop_low_quality(make_corpus(spark, [])).isEmpty()
    assert drop_low_quality(make_corpus(spark, [(1, None)])).isEmpty()
