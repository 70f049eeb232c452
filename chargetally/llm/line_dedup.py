"""Deduplicate repeated runs of lines using a suffix array built entirely from native Spark functions.

A unique line cannot be part of a repeated run, so documents are split into *segments* of repeated
lines. The suffixes of the distinct segments are sorted by prefix doubling (Manber and Myers, 1993).
The longest common prefixes (LCP) of adjacent suffixes then identify intervals that start with the same
run. Each interval's first occurrence in the corpus is kept, and the rest are duplicates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetally.llm.corpus import (
    DOCUMENT_KEY,
    attach_results,
    deduplicate_documents,
    store,
)
from chargetally.operators.lookups import look_up
from chargetally.operators.rows import number_rows, union_all

# Prefix doubling starts from prefixes of this many lines, which are compared directly.
_FIRST_DEPTH = 16
_SLOTS_PER_BLOCK = 1 << 17
_SEGMENT_WINDOW = "OVER (PARTITION BY segment ORDER BY offset)"
_NOT_BLANK = r"RLIKE '[^\\x20\\x09-\\x0D]'"


def _assign_ordered_ids(distinct_df: DataFrame, *keys: str) -> DataFrame:
    """Assign each distinct key an id (`name`), ordered by partition and then by key, and stable across retries."""
    return distinct_df.sortWithinPartitions(*keys).withColumn(
        "name", F.monotonically_increasing_id()
    )


def _find_short_boilerplate(
    lines: DataFrame, min_chars: int, min_docs: int
) -> DataFrame:
    """Return hashes of lines under `min_chars` that are headers or footers, or too frequent to be coincidental.

    Prose has about one bit of entropy per character (Shannon, 1951), so each character halves the expected count.
    """
    expected_docs = lines.filter("line = 0").count() * F.pow(0.5, "n_chars")
    is_frequent = F.col("holders") - min_docs >= expected_docs
    is_header_or_footer = (F.col("framed") >= min_docs) & (
        2 * F.col("framed") > F.col("holders")
    )
    return (
        lines.filter(F.col("n_chars") < min_chars)
        .groupBy("high", "low", "n_chars", *DOCUMENT_KEY)
        .agg(F.bool_or("at_edge").alias("at_edge"))
        .groupBy("high", "low", "n_chars")
        .agg(F.count("*").alias("holders"), F.count_if("at_edge").alias("framed"))
        .filter(is_frequent | is_header_or_footer)
        .selectExpr("high", "low", "true AS is_boilerplate")
    )


def _build_segments(
    docs: DataFrame, min_lines: int, min_chars: int, min_docs: int
) -> DataFrame:
    """Return each document's segments of consecutive repeated lines that could contain a duplicate run.

    Each has its `first` line, line `ids`, their digest as `segment`, and `count_alone` flags for standalone lines.
    """
    lines = store(
        deduplicate_documents(docs)
        .selectExpr(
            *DOCUMENT_KEY,
            f"filter(split(text, '\\n'), it -> it {_NOT_BLANK}) AS filled",
        )
        .withColumn("last", F.size("filled") - 1)
        # An inner explode would make Spark split every text again just to check that the array is non-empty.
        .selectExpr(
            *DOCUMENT_KEY, "last", "posexplode_outer(filled) AS (line, content)"
        )
        .filter("line IS NOT NULL")
        .selectExpr(
            *DOCUMENT_KEY,
            "line",
            f"least(length(content), {min_chars}) AS n_chars",
            "last > 0 AND line IN (0, last) AS at_edge",
            "xxhash64(content) AS high",
            "xxhash64(1, content) AS low",
        )
    )
    repeated_hashes = (
        lines.groupBy("high", "low").count().filter("count > 1").drop("count")
    )
    # Two lookups would share one shuffle, which would stop Spark from splitting a skewed key across tasks.
    boilerplate = _find_short_boilerplate(lines, min_chars, min_docs)
    line_lookup = _assign_ordered_ids(repeated_hashes, "high", "low").join(
        boilerplate, ["high", "low"], "left"
    )
    island_id = F.col("line") - F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    )
    return store(
        look_up(lines, line_lookup, ["high", "low"], "inner")
        .withColumn(
            "alone", F.expr(f"n_chars >= {min_chars} OR is_boilerplate IS NOT NULL")
        )
        .withColumn("unbroken", island_id)
        .groupBy(*DOCUMENT_KEY, "unbroken")
        .agg(
            F.min("line").alias("first"),
            F.expr("sort_array(collect_list(struct(line, name, alone))) AS lines"),
        )
        .selectExpr(
            *DOCUMENT_KEY, "first", "lines.name AS ids", "lines.alone AS count_alone"
        )
        .filter((F.size("ids") >= min_lines) | F.array_contains("count_alone", True))
        .withColumn("segment", F.expr("unhex(md5(string(ids)))"))
    )


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Assign a 1-based sort position (`slot`) to the suffix at each `offset` of distinct (`segment`, `ids`) rows.

    A suffix's `ranks` are its leading ids, followed by the ranks of prefixes two, four, ... times as long, until
    its position is resolved. These arrays sort in the same order as the suffixes. Only distinct pairs of them
    are sorted, so frequent runs cause no skew, and a segment leaves the loop once it is fully resolved.
    """
    suffixes = sequences.selectExpr(
        "segment", "ids", "posexplode(ids) AS (offset, id)"
    ).selectExpr(
        "segment",
        "offset",
        "get(ids, offset - 1) AS preceding",
        f"slice(ids, offset + 1, {_FIRST_DEPTH}) AS ranks",
        f"offset + {_FIRST_DEPTH} <= size(ids) AS tied",
    )
    resolved = [suffixes.filter("NOT tied")]
    depth = _FIRST_DEPTH
    n_ranks = _FIRST_DEPTH
    while not suffixes.filter("tied").isEmpty():
        paired = suffixes.selectExpr(
            "*",
            f"coalesce(lead(ranks, {depth}) {_SEGMENT_WINDOW}, array()) AS onward",
            f"lead(offset, {2 * depth - 1}) {_SEGMENT_WINDOW} IS NOT NULL AS goes_on",
            "bool_or(tied) OVER (PARTITION BY segment) AS needed",
        )
        tied = paired.filter("tied")
        pair_ranks = _assign_ordered_ids(
            tied.groupBy("ranks", "onward")
            .count()
            .repartitionByRange("ranks", "onward"),
            "ranks",
            "onward",
        )
        doubled = tied.join(pair_ranks, ["ranks", "onward"]).selectExpr(
            "segment",
            "offset",
            "preceding",
            "array_append(ranks, name) AS ranks",
            "count > 1 AND goes_on AS tied",
        )
        suffixes = store(
            doubled.unionByName(
                paired.filter("needed AND NOT tied").select(doubled.columns)
            )
        )
        depth, n_ranks = 2 * depth, n_ranks + 1
        resolved.append(suffixes.filter(f"NOT tied AND size(ranks) = {n_ranks}"))
    return number_rows(
        union_all(resolved).drop("tied"), [], ["ranks", "segment"], "slot"
    )


def _common_prefix_length_sql(one: str, another: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    return f"int(array_position(array_append(zip_with({one}, {another}, (a, b) -> a <=> b), false), false)) - 1"


def with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return each suffix's `segment`, `offset`, `slot` and its `lcp`, in lines, with the suffix in the previous slot.

    If the same line precedes both suffixes, the LCP is one less than at the previous offset. Other short LCPs
    are read from the ranks. Only the remaining pairs are compared, up to a bound set by their matching ranks,
    and those lengths sum to O(n log n) (Kärkkäinen et al., "Permuted Longest-Common-Prefix Array", 2009).
    """
    prev_suffixes = suffixes.selectExpr(
        "slot + 1 AS slot", "struct(segment, offset, preceding, ranks) AS other"
    )
    pairs = store(
        suffixes.join(prev_suffixes, "slot", "left").selectExpr(
            "segment",
            "offset",
            "slot",
            "other.segment AS other_segment",
            "other.offset AS other_offset",
            f"if(preceding = other.preceding, NULL, zeroifnull({_common_prefix_length_sql('ranks', 'other.ranks')})) AS lcp",
        )
    )
    inferred = pairs.filter(f"lcp IS NULL OR lcp < {_FIRST_DEPTH}").select(
        "segment", "offset", "slot", "lcp"
    )
    compared = (
        look_up(pairs.filter(f"lcp >= {_FIRST_DEPTH}"), sequences, ["segment"])
        .withColumn(
            "reach", F.expr(f"shiftleft({_FIRST_DEPTH}, lcp - {_FIRST_DEPTH} + 1)")
        )
        .withColumn("mine", F.expr("slice(ids, offset + 1, reach)"))
        .drop("ids")
        .transform(look_up, sequences, {"other_segment": "segment"})
        .selectExpr(
            "segment",
            "offset",
            "slot",
            f"{_common_prefix_length_sql('mine', 'slice(ids, other_offset + 1, reach)')} AS lcp",
        )
    )
    propagated_lcp = F.expr(f"int(last(offset + lcp, true) {_SEGMENT_WINDOW} - offset)")
    return store(inferred.unionByName(compared).withColumn("lcp", propagated_lcp))


def _find_lcp_intervals(suffixes: DataFrame, depths: list[int]) -> DataFrame:
    """For each suffix and `depth`, find the start slot (`opening`) of the LCP interval sharing that many lines.

    A long interval can span several blocks. The `lcp` of an interval's first suffix is null.
    """
    blocks = suffixes.withColumn("depth", F.explode(F.lit(depths))).withColumns(
        {
            "block": F.expr(f"slot DIV {_SLOTS_PER_BLOCK}"),
            "opening": F.expr("if(lcp < depth, slot, NULL)"),
        }
    )
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = blocks.groupBy("depth", "block").agg(
        F.max("opening").alias("opening")
    )
    carried_starts = last_starts.select(
        "depth", "block", F.max("opening").over(preceding_blocks).alias("carried")
    )
    start_slot = F.coalesce(
        F.max("opening").over(Window.partitionBy("depth", "block").orderBy("slot")),
        "carried",
    )
    return blocks.join(carried_starts, ["depth", "block"]).select(
        "segment",
        "offset",
        "depth",
        start_slot.alias("opening"),
        F.expr("if(lcp >= depth, lcp, NULL) AS lcp"),
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Find every occurrence of a repeated run of `min_lines` lines or of a repeated standalone line.

    Matching occurrences share a `run_id`, and `n_lines` is the length of the longest run common to all of them.
    Each row has its document key, its 0-based `line` among non-blank lines, and `is_copy`, true for all but the first.
    See `deduplicate_lines` for which lines qualify as standalone. A standalone line whose following lines
    vary between occurrences is reported as its own run, in addition to any longer runs.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    segments = _build_segments(docs, min_lines, min_chars, min_docs)
    depths = sorted({1, min_lines})
    sequences = store(segments.select("segment", "ids").distinct())
    intervals = _find_lcp_intervals(
        with_lcp(build_suffix_array(sequences), sequences), depths
    )
    starts = (
        segments.withColumn("size", F.size("count_alone"))
        .selectExpr(
            *DOCUMENT_KEY,
            "segment",
            "first",
            "size",
            "posexplode(count_alone) AS (offset, alone)",
        )
        .withColumn("depth", F.explode(F.lit(depths)))
        .filter(f"offset + depth <= size AND (alone OR depth = {min_lines})")
    )
    occurrences = store(
        look_up(starts, intervals, ["segment", "offset", "depth"]).selectExpr(
            *DOCUMENT_KEY,
            "first + offset AS line",
            "depth",
            "2 * opening + int(depth > 1) AS run_id",
            "coalesce(lcp, size - offset) AS shared",
        )
    )
    position = F.struct(*DOCUMENT_KEY, "line")
    runs = occurrences.groupBy("run_id", "depth").agg(
        F.min("shared").alias("n_lines"),
        F.min(position).alias("original"),
        F.count("*").alias("n_places"),
    )
    # A line that always has the same continuation has the same interval at both depths, so report it only once.
    runs = runs.filter(
        f"n_places > 1 AND (depth = {min_lines} OR n_lines < {min_lines})"
    )
    matches = look_up(occurrences, runs, ["run_id", "depth"], "inner")
    is_copy = (position > F.col("original")).alias("is_copy")
    return matches.select(
        "run_id", "n_lines", "n_places", *DOCUMENT_KEY, "line", is_copy
    )


def _spans_to_delete(runs: DataFrame, min_lines: int) -> DataFrame:
    """Merge each document's duplicate runs into `spans`. A run under `min_lines` contributes only its first line."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.filter("is_copy")
        .withColumn("stop", F.expr(f"line + if(n_lines < {min_lines}, 1, n_lines)"))
        .withColumn("opens", F.col("line") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("line").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(start, stop))) AS spans"))
    )


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts earlier in the corpus.

    A line of at least `min_chars` code points is a standalone run, so isolated boilerplate and copied paragraphs
    are also removed. A shorter line can repeat by chance, so it qualifies as standalone in only two cases.
    Either its document frequency is at least `min_docs` above the expected count, which for n code points is
    one in 2**n non-blank documents. Or it is the first or last of several lines in most documents that
    contain it, and in at least `min_docs`. Other short lines are removed only as part of a run.

    Occurrences are ordered by `doc_id`, then by position in the document. Lines are split on line feeds and
    matched exactly, by 128-bit hashes. Blank lines are neither counted nor compared, and are removed only
    inside a deleted span. Returns each input `row` as a struct, to avoid column name collisions, along
    with `doc_id`, the deleted `spans` of 0-based line numbers, the `n_removed` count and the remaining `text`.

    Null or blank texts and rows without a `doc_id` are unchanged. Texts are compared in full, whatever their length.
    Duplicate rows count as one document and each get the same result. Empty input returns no rows.
    """
    # Lambdas over one-element arrays bind `lines` and `filled`, which would otherwise be recomputed per line.
    remaining_text_sql = f"""
        transform(array(split(row.text, '\\n')), lines ->
            transform(array(filter(sequence(0, size(lines) - 1), i -> lines[i] {_NOT_BLANK})), filled ->
                array_join(transform(
                    array_except(
                        sequence(0, size(lines) - 1),
                        flatten(transform(spans, span -> sequence(filled[span.start], filled[span.stop - 1])))),
                    i -> lines[i]), '\\n'))[0])[0]"""
    duplicate_spans = store(
        _spans_to_delete(
            find_repeated_runs(docs, min_lines, min_chars, min_docs), min_lines
        )
    )
    return attach_results(docs, duplicate_spans).selectExpr(
        "row",
        "doc_id",
        "coalesce(spans, array()) AS spans",
        "zeroifnull(aggregate(spans, 0L, (lines, span) -> lines + span.stop - span.start)) AS n_removed",
        f"if(spans IS NULL, row.text, {remaining_text_sql}) AS text",
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Apply `deduplicate_lines` to `docs`, update `n_chars` if present, and drop documents that lose every line."""
    result = deduplicate_lines(docs, min_lines, min_chars, min_docs)
    has_lines = (
        f"n_removed < size(filter(split(row.text, '\\n'), line -> line {_NOT_BLANK}))"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars")),
        )
    return (
        result.filter(f"n_removed = 0 OR {has_lines}")
        .select(row.alias("row"))
        .select("row.*")
    )
