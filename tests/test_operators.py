"""Test the generic operators against brute-force results on synthetic data with skewed keys."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chargetally.operators.graphs import connected_components, resolve_chains
from chargetally.operators.lookups import look_up, as_of_join, translate
from chargetally.operators.rows import (
    find_hot_bins,
    number_rows,
    repeat_rows,
    task_size,
    with_positions,
)
from chargetally.operators.similarity import find_similar_items, build_tfidf_vectors
from chargetally.schemas import InputError
from tests.builders import to_multiset


def get_largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_lookup_matches_nulls_keeps_unmatched_rows_and_fans_out_duplicate_keys(spark):
    facts = spark.sql(
        "SELECT * FROM VALUES ('a', 1), (NULL, 2), ('c', 3), ('d', 4) facts(code, note)"
    )
    lookup = spark.sql(
        "SELECT * FROM VALUES ('a', 'x'), ('a', 'x'), (NULL, ''), ('d', NULL) lookup(key, note)"
    )

    joined_df = look_up(facts, lookup, {"code": "key"})

    assert joined_df.columns == ["code", "note_x", "note_y"]
    assert to_multiset(joined_df) == to_multiset(
        [("a", 1, "x"), ("a", 1, "x"), (None, 2, ""), ("c", 3, None), ("d", 4, None)]
    )
    assert to_multiset(
        translate(facts, lookup, {"code": "key"}, "note")
    ) == to_multiset([("a", 1, "x"), ("a", 1, "x"), (None, 2, "")])


@pytest.mark.parametrize("lookup", ["SELECT 'x' AS other", "SELECT 10.0 AS code"])
def test_lookup_rejects_missing_join_key_or_type_mismatch(spark, lookup):
    with pytest.raises(InputError):
        look_up(spark.sql("SELECT '010' AS code"), spark.sql(lookup))


def test_as_of_join_selects_latest_version_at_or_before_timestamp(spark):
    choice = random.Random(3).choice
    times = [datetime(2022, 1, 1) + timedelta(hours=7 * n) for n in range(40)]
    versions = [(choice("aab"), choice(times), choice(range(100))) for _ in range(25)]
    facts = [(choice("aabc"), choice(times)) for _ in range(120)]

    joined_df = as_of_join(
        spark.createDataFrame(facts, "key string, time timestamp_ntz"),
        spark.createDataFrame(versions, "key string, time timestamp_ntz, value bigint"),
        "key",
        "time",
        "value",
    )

    def get_value_as_of(key, time):
        return max(
            (
                version
                for version in versions
                if version[0] == key and version[1] <= time
            ),
            default=[None],
        )[-1]

    assert to_multiset(joined_df) == to_multiset(
        (*fact, get_value_as_of(*fact)) for fact in facts
    )


def test_skewed_group_is_numbered_without_gaps_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, NULL, 'hot') AS key", "id % 2 AS value"
    )

    numbered_df = number_rows(df, ["key"], ["value"], "n")

    expected = [
        (key, int(n > size // 2), n)
        for key, size in ((None, 1000), ("hot", 8000))
        for n in range(1, size + 1)
    ]
    assert to_multiset(numbered_df) == to_multiset(expected)
    assert get_largest_partition_share(with_positions(df, ["key", "value"])) < 0.25


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    df = spark.sql(
        "SELECT * FROM VALUES ('few', 1L), ('even', 20000L), ('many', 1000001L) rows(key, copies)"
    )

    repeated_df = repeat_rows(df, "copies")

    assert to_multiset(repeated_df.groupBy("key").count()) == to_multiset(df)
    assert get_largest_partition_share(repeated_df) < 0.3


def test_resolve_chains_handles_long_chains_and_detects_cycles(spark):
    choice = random.Random(5).choice
    edges = (
        {n: n + 1 for n in range(70)}
        | {n: choice(range(60, 210)) for n in range(100, 200)}
        | {300: 300, 301: 300}
    )

    def follow_chain(start):
        node = start
        for hops in range(len(edges) + 1):
            if node not in edges:
                return start, node, hops
            node = edges[node]
        return start, None, None

    assert to_multiset(
        resolve_chains(spark.createDataFrame(list(edges.items())))
    ) == to_multiset(map(follow_chain, edges))


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(9).sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:390]
    ring = nodes[390:399]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
    ]
    edges.append((nodes[399], nodes[399]))

    components_df = connected_components(spark.createDataFrame(edges + edges[:20]))

    assert to_multiset(components_df) == to_multiset(
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    )


def test_similar_items_match_brute_force_cosine_similarity(spark):
    rng = random.Random(2)
    features = {
        item: {*rng.choices(range(25), [1 / (n + 1) for n in range(25)], k=4)}
        for item in range(80)
    }
    doc_frequencies = Counter(
        feature for feature_set in features.values() for feature in feature_set
    )
    squared_idf = {
        feature: math.log1p(len(features) / frequency) ** 2
        for feature, frequency in doc_frequencies.items()
    }

    def cosine_similarity(left, right):
        sums = [
            sum(map(squared_idf.get, feature_set))
            for feature_set in (left & right, left, right)
        ]
        return sums[0] / math.sqrt(sums[1] * sums[2])

    rows = [
        (item, feature, 1.0)
        for item, feature_set in features.items()
        for feature in feature_set
    ]
    vectors = build_tfidf_vectors(
        spark.createDataFrame(rows, ["item", "feature", "strength"])
    )
    matches_df = find_similar_items(
        vectors.filter("item < 20"), vectors.filter("item >= 20"), 0.6
    )

    pairs = [
        (item, match, cosine_similarity(features[item], features[match]))
        for item in range(20)
        for match in range(20, 80)
    ]
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[2] >= 0.6
    )


def test_task_size_scales_with_input_up_to_twice_the_target(spark):
    assert [
        task_size(spark, row_count, 100) for row_count in (0, 10_000, 29_999, 10**12)
    ] == [100, 100, 150, 200]


def test_hot_bins_are_detected_by_relative_not_absolute_size():
    assert find_hot_bins({}, 100) == []
    assert find_hot_bins({3: 11, 4: 10}, 100) == [3]
    assert find_hot_bins(dict.fromkeys(range(256), 10**9) | {7: 2 * 10**9}, 100) == [7]
