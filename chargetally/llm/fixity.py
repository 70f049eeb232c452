"""Audit replicas of a WARC collection with Merkle trees, and locate the records in which they differ.

The leaves are the records' SHA-256 digests. The levels above them are offset ranges, wider offset ranges,
archives, two levels of buckets keyed by the hash of the archive name, and the replica's root.
A node is addressed by its `path` from the root, which is the same in every replica, and fan-out is at most
a few thousand. The audit stops early if the root digests match.
"""

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.llm.corpus import store
from chargetally.llm.warc import get_page_metadata, iter_records

# Path components from root to record: two hash buckets, the archive, its 16 MiB and 64 KiB ranges, and the offset.
_TREE_PATH = (
    "string(xxhash64(archive) & 255)",
    "string(xxhash64(archive) & 65535)",
    "archive",
    "lpad(hex(shiftright(offset, 24)), 10, '0')",
    "lpad(hex(shiftright(offset, 16) & 255), 2, '0')",
    "lpad(hex(offset & 65535), 4, '0')",
)
_PARENT_PATH = "slice(path, 1, size(path) - 1)"


def _hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"]
        ):
            content = content.as_py() or b""
            leaves = [
                {
                    **file,
                    "offset": file["offset"] + record.offset,
                    "length": record.length,
                    "intact": record.intact,
                    **get_page_metadata(record),
                    "digest": hashlib.sha256(
                        content[record.offset : record.offset + record.length]
                    ).hexdigest(),
                }
                for record in iter_records(content, file["archive"])
            ]
            if leaves:
                yield pa.RecordBatch.from_pylist(leaves)


def build_merkle_trees(archives: DataFrame) -> list[DataFrame]:
    """Build each replica's Merkle tree from `warc.read_replicas` rows and return the materialized levels, roots first.

    Each node has `replica`, `path` and a `digest` of its children's sorted positions and digests. Null names
    default to empty strings and null offsets to 0. Null content has no records, and duplicate rows count once.
    """
    name_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("replica", "archive")
    )
    chunks = archives.select(
        *name_cols, F.zeroifnull("offset").alias("offset"), "content"
    )
    schema = "replica string, archive string, offset long, length long, intact boolean, page_id string, url string"
    leaves = chunks.mapInArrow(_hash_records, f"{schema}, digest string")
    levels = [store(leaves.withColumn("path", F.array(*map(F.expr, _TREE_PATH))))]
    digest = F.expr(
        "sha2(array_join(sort_array(collect_set(element_at(path, -1) || ':' || digest)), '/'), 256)"
    )
    for _ in _TREE_PATH:
        levels.append(
            store(
                levels[-1]
                .groupBy("replica", F.expr(_PARENT_PATH).alias("path"))
                .agg(digest.alias("digest"))
            )
        )
    return levels[::-1]


def find_mismatched_leaves(
    levels: Sequence[DataFrame], replicas: Sequence[str]
) -> DataFrame:
    """Return the leaves at the paths where `replicas` differ, descending only into mismatched nodes."""
    is_mismatch = (F.min("digest") != F.max("digest")) | (
        F.size(F.collect_set("replica")) < len(set(replicas))
    )
    mismatched_paths = None
    for level in levels:
        nodes = level.filter(F.col("replica").isin(*replicas))
        if mismatched_paths is not None:
            nodes = nodes.join(
                mismatched_paths, F.expr(f"{_PARENT_PATH} = differing"), "left_semi"
            )
        compared = nodes.groupBy(F.col("path").alias("differing")).agg(
            is_mismatch.alias("differs")
        )
        mismatched_paths = store(compared.filter("differs").select("differing"))
        if mismatched_paths.isEmpty():
            return levels[-1].filter("false")
    return nodes.join(mismatched_paths, F.expr("path = differing"), "left_semi")


def audit_replicas(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row for each record that is missing from one of `replicas` or differs from the other copies.

    The expected record at an offset is chosen by majority vote among intact copies. The `problem` is
    'corrupt' if a record fails its integrity checks, 'missing' if the expected record is absent,
    'altered' if an intact record is outvoted, 'disputed' if the vote is tied, 'extra' if most replicas
    lack the record, and 'moved' if another replica has it at a different offset. Each row also has
    `replica`, `archive`, `offset`, `length`, the record's `page_id` and `url`, and the replicas to
    `restore_from`.

    The result is empty if the input is empty or the replicas match, even if they share the same corruption.
    Extra columns and unlisted replicas are ignored. See `build_merkle_trees` for null and duplicate handling.
    """
    by_offset = Window.partitionBy("archive", "offset")
    by_record = Window.partitionBy("archive", "offset", "digest")
    by_digest = Window.partitionBy("archive", "digest")
    mismatches = (
        find_mismatched_leaves(build_merkle_trees(archives), replicas)
        .distinct()
        .withColumn(
            "damaged",
            F.collect_set(F.when(~F.col("intact"), F.col("replica"))).over(by_offset),
        )
        .withColumn(
            "backers",
            F.sort_array(
                F.collect_set(F.when(F.col("intact"), F.col("replica"))).over(by_record)
            ),
        )
        .withColumn("votes", F.size("backers"))
        .withColumn(
            "best",
            F.max(F.struct("votes", "digest", "backers", "page_id", "url")).over(
                by_offset
            ),
        )
        .withColumn(
            "tied",
            F.bool_or(F.expr("votes = best.votes AND digest != best.digest")).over(
                by_offset
            ),
        )
        .withColumn("holders", F.collect_set("replica").over(by_digest))
    )
    n_replicas = len(set(replicas))
    problem = (
        F.when(~F.col("intact"), "corrupt")
        .when(
            (F.size("holders") > F.col("votes")) & (2 * F.col("votes") <= n_replicas),
            "moved",
        )
        .when(F.col("votes") < F.col("best.votes"), "altered")
        .when(F.col("tied"), "disputed")
        .when(2 * (F.col("votes") + F.size("damaged")) < n_replicas, "extra")
    )
    flagged_replicas = F.collect_set(
        F.when(F.col("problem") != "moved", F.col("replica"))
    ).over(by_offset)
    classified = store(
        mismatches.withColumn("problem", problem).withColumn(
            "replaced", flagged_replicas
        )
    )
    flagged_records = classified.filter("problem IS NOT NULL")
    missing_records = (
        classified.filter("problem IS NULL AND replica = get(backers, 0)")
        .withColumn(
            "replica",
            F.explode(
                F.array_except(F.lit(list(replicas)), F.concat("holders", "replaced"))
            ),
        )
        .withColumn("problem", F.lit("missing"))
    )
    is_restorable = "problem IN ('corrupt', 'missing', 'altered') AND NOT tied"
    return flagged_records.unionByName(missing_records).selectExpr(
        "replica",
        "archive",
        "offset",
        "length",
        "problem",
        f"try_cast(if({is_restorable}, best.page_id, page_id) AS long) AS page_id",
        f"nullif(if({is_restorable}, best.url, url), '') AS url",
        f"if({is_restorable}, best.backers, array()) AS restore_from",
    )
