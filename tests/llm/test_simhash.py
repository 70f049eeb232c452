import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargetally.llm.simhash import (
    choose_groups_per_grid,
    embed_fingerprint,
    compute_fingerprints,
    grid_masks,
    group_near_duplicates,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from tests.builders import to_multiset
from tests.llm import by_hand
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    OTHER,
    SHARED,
    make_corpus,
    make_edge_case_corpus,
    generate_text,
)

ALL_BITS = 2**64 - 1


def make_fingerprints_df(spark, values):
    return spark.createDataFrame(
        pa.table({"fingerprint": np.array(list(values), np.uint64).view(np.int64)})
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a b\tC",
        "a b c d",
        "a b c d e",
        "É é\xa0x\x0by\x1cz w v",
        "x " * 70_000,
        LONG_TEXT,
    ]

    actual = (
        compute_fingerprints(make_corpus(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )

    assert [row.fingerprint & ALL_BITS for row in actual] == [
        by_hand.fingerprint(text) for text in texts
    ]


def test_embedding_encodes_bit_count_per_segment(spark):
    values = [0, ALL_BITS, *(random.Random(n).getrandbits(64) for n in range(50))]

    for bits, counts in (
        make_fingerprints_df(spark, values)
        .withColumn("counts", embed_fingerprint(F.col("fingerprint")))
        .collect()
    ):
        assert all(
            counts >> shift & 3 == 2 ** (bits >> shift & 3).bit_count() - 1
            for shift in range(0, 64, 2)
        )


@pytest.mark.parametrize(
    ("max_distance", "groups_per_grid", "cell_size"),
    [(4, 3, 2048), (4, 1, 25), (7, 2, 100)],
)
def test_connected_components_match_all_pairs_comparison(
    spark, max_distance, groups_per_grid, cell_size
):
    rng = random.Random(max_distance)
    values = [0, *(rng.getrandbits(64) for _ in range(5))]
    while len(values) < 700:
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 3))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))

    edges = find_near_duplicate_edges(
        make_fingerprints_df(spark, set(values)),
        max_distance,
        groups_per_grid,
        cell_size,
    ).collect()

    components = {value: {value} for value in values}
    for src, dst in ((src & ALL_BITS, dst & ALL_BITS) for src, dst in edges):
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    assert {
        value: min(components[value]) for value in values
    } == by_hand.find_connected_components({v: v for v in values}, max_distance)


def test_grid_resolution_scales_with_corpus_and_some_mask_excludes_any_four_segments():
    group_counts = [
        choose_groups_per_grid(n_points, 4) for n_points in (0, 10**9, 10**11)
    ]
    diff_masks = np.array(
        [sum(3 << 2 * axis for axis in axes) for axes in combinations(range(32), 4)],
        np.uint64,
    )

    assert group_counts[0] < group_counts[1] < group_counts[2]
    for groups_per_grid in group_counts:
        assert (
            (
                diff_masks.view(np.int64)[:, None]
                & np.array(grid_masks(4, groups_per_grid))
                == 0
            )
            .any(axis=1)
            .all()
        )


def test_only_near_duplicates_share_a_component(spark):
    original = generate_text("original", 3000)
    docs = [
        (7, original),
        (3, original.upper().replace("É", "é")),
        (9, f"{original} added"),
        (1, OTHER),
        (2, SHARED),
    ]

    groups_df = group_near_duplicates(make_corpus(spark, docs))

    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        7: 3,
        3: 3,
        9: 3,
        1: 1,
        2: 2,
    }


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_corpus(spark)

    groups_df = group_near_duplicates(docs_df)
    deduped_df = drop_near_duplicates(docs_df)

    min_id_by_text = {SHARED: 4, OTHER: 5, LONG_TEXT: -(2**63)}
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        (doc_id, min_id_by_text.get(text, 1)) for doc_id, text in EDGE_CASE_DOCS
    )
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("text", "doc_id")) == to_multiset(
        [(None, 1), *min_id_by_text.items()]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus(spark, [])).isEmpty()
