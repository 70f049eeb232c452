"""Cluster resources (rooms and machines) by charge profile: each charge code's share of their charge lines."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetally.models.resources import code_counts
from chargetally.workspace import cached, materialize

_DIMENSIONS = 2048
_LEAST_TASKS, _RESOURCES_PER_TASK = 4, 5_000

# Reassign a resource only if another centroid is closer by this factor, so marginal moves do not delay convergence.
_SLACK = 1.04
_DISTANCE_EPSILON = 1e-6

_RESOURCE_COLUMNS = ("resource_code", "charge_lines")


def _hashed_vectors(profiles: DataFrame, num_partitions: int) -> DataFrame:
    """Hash profiles into fixed-width `features` vectors, bounding the size of the centroids k-means broadcasts."""
    # Densify by prepending the missing zeros to each entry; a trailing sentinel pads the vector to full width.
    entries_sql = f"array_append(sort_array(collect_list(struct(n, share))), struct({_DIMENSIONS} AS n, 0D AS share))"
    zeros_sql = "array_repeat(0D, entry.n - coalesce(get(entries, i - 1).n, -1) - 1)"
    dense_sql = f"flatten(transform(entries, (entry, i) -> array_append({zeros_sql}, entry.share)))"
    return (
        profiles.groupBy(
            *_RESOURCE_COLUMNS,
            F.expr(f"int(pmod(xxhash64(charge_code), {_DIMENSIONS})) AS n"),
        )
        .agg(
            F.expr(
                "sum(if(hash(charge_code) < 0, -lines, lines)) / charge_lines AS share"
            )
        )
        .repartition(num_partitions, "resource_code")
        .groupBy(*_RESOURCE_COLUMNS)
        .agg(F.expr(entries_sql).alias("entries"))
        # Seeded initialization depends on row order, so the order must be deterministic.
        .sortWithinPartitions("resource_code")
        .select(
            *_RESOURCE_COLUMNS, array_to_vector(F.expr(dense_sql)).alias("features")
        )
    )


def _fit_initial_clusters(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Assign each resource an initial `cluster` by running k-means on the hashed profiles.

    All resources are included in the fit, weighted by line count. Otherwise a resource with only a
    few lines would be an outlier and get a centroid of its own.
    """
    resources = profiles.select("resource_code").distinct()
    num_resources = resources.count()
    if num_resources < 2 or num_clusters < 2:
        return resources.selectExpr("resource_code", "0 AS cluster")
    # Only the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        weightCol="charge_lines",
        predictionCol="cluster",
    )
    with cached(
        _hashed_vectors(profiles, _LEAST_TASKS + num_resources // _RESOURCES_PER_TASK)
    ) as vectors:
        model = k_means.fit(vectors)
        return materialize(model.transform(vectors).select("resource_code", "cluster"))


def _compute_distances(
    profiles: DataFrame, assignments: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Compute each resource's exact `distance` to its centroid and its `next` cluster assignment."""
    assigned = profiles.join(assignments, "resource_code")
    centroids = assigned.groupBy("charge_code").agg(
        *(
            F.expr(f"sum(if(cluster = {n}, share, 0)) / {size} AS centre_{n}")
            for n, size in sizes.items()
        )
    )
    dot_products = materialize(
        assigned.join(centroids, "charge_code")
        .groupBy(*_RESOURCE_COLUMNS, "cluster")
        .agg(
            F.expr("sum(share * share) AS own"),
            *(F.expr(f"sum(share * centre_{n}) AS with_{n}") for n in sizes),
        )
    )
    # A centroid's squared norm is the mean of its dot products with the cluster's members.
    sq_norms = dot_products.selectExpr(
        *(f"zeroifnull(avg(if(cluster = {n}, with_{n}, NULL)))" for n in sizes)
    ).first()
    distances = (
        f"{n}, sqrt(greatest(own - 2 * with_{n} + {sq_norm}D, 0))"
        for n, sq_norm in zip(sizes, sq_norms)
    )
    min_distance = "array_min(map_values(distances))"
    nearest = f"element_at(map_keys(distances), int(array_position(map_values(distances), {min_distance})))"
    return dot_products.withColumn(
        "distances", F.expr(f"map({', '.join(distances)})")
    ).selectExpr(
        *_RESOURCE_COLUMNS,
        "cluster",
        "distances[cluster] AS distance",
        f"if(distances[cluster] > {min_distance} * {_SLACK} + {_DISTANCE_EPSILON}, {nearest}, cluster) AS next",
    )


def cluster_resources(
    exams: DataFrame, num_clusters: int = 10, seed: int = 0
) -> DataFrame:
    """Return each resource's `cluster_no` and the `distance` from its profile to that cluster's centroid.

    The initial clusters are refined with joins on the exact, sparse profiles, so there is no limit on
    the number of codes. An empty cluster is reseeded with the resource farthest from its centroid. The
    result has fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    counts = code_counts(exams)
    totals = counts.groupBy("resource_code").agg(F.sum("lines").alias("charge_lines"))
    profiles = materialize(
        counts.join(totals, "resource_code").withColumn(
            "share", F.expr("lines / charge_lines")
        )
    )
    assignments = _fit_initial_clusters(profiles, num_clusters, seed)
    while True:
        sizes = dict(sorted(assignments.groupBy("cluster").count().collect())) or {0: 1}
        distances = _compute_distances(profiles, assignments, sizes)
        farthest = f"max(if(distance > {_DISTANCE_EPSILON}, struct(round(distance, 9), resource_code), NULL))"
        num_reassigned, outlier = distances.selectExpr(
            "count_if(next != cluster)", f"{farthest}.resource_code"
        ).first()
        empty_clusters = [n for n in range(num_clusters) if n not in sizes]
        if num_reassigned:
            cluster = F.col("next")
        elif empty_clusters and outlier is not None:
            cluster = F.when(
                F.col("resource_code") == outlier, empty_clusters[0]
            ).otherwise(F.col("cluster"))
        else:
            cluster_no = F.array_position(F.lit(list(sizes)), F.col("cluster")).alias(
                "cluster_no"
            )
            return distances.select(*_RESOURCE_COLUMNS, cluster_no, "distance")
        assignments = distances.select("resource_code", cluster.alias("cluster"))
