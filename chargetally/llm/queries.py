"""Queries that run each operator with production settings on a full table from a folder of Parquet tables.

Queries report digests in place of long text outputs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetally.llm.decontamination import (
    split_questions_and_answers,
    flag_contaminated,
)
from chargetally.llm.html_text import extract_main_text
from chargetally.llm.line_dedup import deduplicate_lines
from chargetally.llm.maximal_repeats import remove_repeats
from chargetally.llm.packing import assign_slots, tokenize_into_pieces
from chargetally.llm.quality import score_quality
from chargetally.llm.simhash import group_near_duplicates
from chargetally.llm.substring_dedup import remove_repeated_substrings
from chargetally.workspace import escape_glob


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{folder}/{name}.parquet"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate line sequences and long or boilerplate single lines, keeping the first occurrence."""
    result = deduplicate_lines(
        table(spark, folder, "documents"), min_lines=2, min_chars=20, min_docs=3
    )
    return result.select("doc_id", "n_removed", "text")


KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)
), pairs AS (
    SELECT *, lead(line) OVER along AS next_line, lead(number) OVER along AS next_number,
        (lag(line) OVER along IS NULL) <> (lead(line) OVER along IS NULL) AS at_edge
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') WINDOW along AS (PARTITION BY doc_id ORDER BY number)
), spread AS (
    SELECT line, count(DISTINCT doc_id) AS holders, count(DISTINCT doc_id) FILTER (at_edge) AS framed,
        (SELECT count(DISTINCT doc_id) FROM pairs) * pow(0.5, length(line)) AS by_chance
    FROM pairs GROUP BY line
), copies AS (
    SELECT *, (length(line) >= 20 OR holders - 3 >= by_chance OR (framed >= 3 AND 2 * framed > holders))
            AND row_number() OVER (PARTITION BY line ORDER BY doc_id, number) > 1 AS alone,
        next_line IS NOT NULL AND row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, number) > 1 AS paired
    FROM pairs JOIN spread USING (line)
), judged AS (
    SELECT *, alone OR paired OR lag(paired, 1, false) OVER along AS goes,
        paired OR lead(alone OR paired, 1, false) OVER along AS next_goes
    FROM copies WINDOW along AS (PARTITION BY doc_id ORDER BY number)
), deleted AS (
    SELECT doc_id, unnest(range(number, if(next_goes, next_number, number + 1))) AS number, true AS gone
    FROM judged WHERE goes
)
SELECT doc_id, count(gone) FILTER (regexp_matches(line, '[^\x20\x09-\x0D]')) AS n_removed,
    if(count(line) > 0, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), ''), NULL) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word sequences and return each document's word counts and remaining-text digest."""
    result = remove_repeated_substrings(table(spark, folder, "documents"), min_words=20)
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


KEPT_WORDS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(split) AS word, generate_subscripts(split, 1) AS place, len(split) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS split FROM documents)
), runs AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 19 FOLLOWING)
        AS run
    FROM words
), copies AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS is_copy
    FROM runs
), marked AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM copies
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(table(spark, folder, "pages"))


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark test items and report the matching items."""
    items = split_questions_and_answers(table(spark, folder, "benchmark"))
    return flag_contaminated(table(spark, folder, "documents"), items)


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and return per-document counts and a digest of the rest."""
    result = remove_repeats(table(spark, folder, "documents"), min_bytes=50)
    summary_exprs = ["bigint(size(spans)) AS n_spans", "sha2(kept, 256) AS kept_sha256"]
    return result.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


KEPT_BYTES_SQL = """
WITH strings AS (
    SELECT doc_id, place, data[place:place + 49] AS string
    FROM (SELECT doc_id, encode(text) AS data, unnest(range(1, strlen(text) + 1)) AS place FROM documents)
), copies AS (
    SELECT *, octet_length(string) = 50 AND min(doc_id) OVER (PARTITION BY string) < doc_id AS is_copy FROM strings
), marked AS (
    SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM copies
), spans AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(string[1:1]), '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = group_near_duplicates(
        table(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts, filter outcome and probability of being high quality."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return score_quality(table(spark, folder, "documents")).select(
        "doc_id", *count_cols, "base_failed", "kept", "quality"
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's slot and a checksum of its token IDs."""
    pieces = tokenize_into_pieces(table(spark, folder, "documents"), max_length=2048)
    return assign_slots(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), max_length=2048
    ).drop("version")
