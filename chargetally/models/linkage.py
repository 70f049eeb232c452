"""Link operating-room exams that have no accession number to their charge records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetally.functions.dates import parse_freeform_date
from chargetally.functions.text import trim
from chargetally.operators.lookups import look_up
from chargetally.workspace import materialize

# Patient matching rules and their confidence scores.
RULE_SCORES = {
    "number_and_name": 1.0,
    "number_and_part_of_name": 0.9,
    "name_and_similar_number": 0.85,
    "similar_number_and_name": 0.8,
    "number_only": 0.7,
    "name_only": 0.6,
    "similar_name_only": 0.55,
}

# Score multiplier applied for each day between two records.
_DAY_PENALTY = 0.5

# Matches a complete accession number; logs also contain fragments and free text in that field.
FULL_ACCESSION_PATTERN = r"\A\W*A[0-9]{10}\W*\z"

# Entered by clerks when the patient's name is not known.
_PLACEHOLDER_NAME = "UNKNOWN"

# Every token of the charged name must match by prefix or edit distance. A transposition counts as two edits.
_SIMILAR_NAMES_SQL = """forall(split(charged_name, ' '), theirs -> exists(split(name, ' '), own ->
    startswith(theirs, own) AND length(own) > 1 OR levenshtein(own, theirs) <= least(2, length(theirs) DIV 3)))"""

# Numbers that differ by a wrong, missing or transposed digit match after deleting at most one digit from each.
_DELETION_VARIANTS_SQL = "array_distinct(transform(sequence(0, length(number)), n -> left(number, n) || substr(number, n + 2)))"

# Each day's `marks` is a Bloom filter of 64-bit slots. Saturation adds false positives but never drops a link.
_SLOTS_PER_VISIT = 16
_MAX_SLOTS = 2**19

# Target charge records and unlinked visits per task. Each visit expands to a few dozen keys.
_RECORDS_PER_TASK = 250_000
_VISITS_PER_TASK = 20_000

_EXAM_COLUMNS = (
    "feed",
    "batch_id",
    "mrn",
    "pat_name",
    "exam_date",
    "exam",
    "resource_code",
)
_VISIT_KEY = ("feed", "day", "number", "name")
_DAY_KEY = ("feed", "charge_day")
_SIZED_DAY_KEY = (*_DAY_KEY, "slots", "shares")
_JOIN_KEY = ("shared", "key", "rule", *_SIZED_DAY_KEY)


def _exam_day() -> Column:
    return parse_freeform_date(trim("exam_date"))


def _with_visit_key(exams: DataFrame) -> DataFrame:
    """Add the patient's `number` and `name` and the exam `day`, normalized to remove data-entry variations."""
    number = F.regexp_replace(F.upper("mrn"), r"\A[^1-9A-Z]++|[^0-9A-Z]", "")
    without_nickname = F.regexp_replace(F.upper("pat_name"), '"[^"]*+"|\'', "")
    name_tokens = F.array_remove(
        F.regexp_extract_all(without_nickname, F.lit(r"\p{L}++"), 0), _PLACEHOLDER_NAME
    )
    visit_key = F.struct(
        F.nullif(number, F.lit("")).alias("number"),
        F.nullif(F.array_join(F.sort_array(name_tokens), " "), F.lit("")).alias("name"),
        _exam_day().alias("day"),
    )
    # Use a generator so that Spark does not re-evaluate the three expressions in every downstream filter.
    return exams.select("*", F.inline(F.array(visit_key)))


def _compute_day_sizes(or_visits: DataFrame, exams: DataFrame) -> DataFrame:
    """Size the Bloom filter (`slots`) and shard count (`shares`) of each day with `visits` and charge `records`."""
    date_counts = (
        exams.groupBy("feed", "exam_date")
        .count()
        .withColumn("charge_day", F.explode(F.array(_exam_day())))
    )
    record_counts = date_counts.groupBy(*_DAY_KEY).agg(F.sum("count").alias("records"))
    day_counts = (
        or_visits.groupBy(*_DAY_KEY)
        .agg(F.count("*").alias("visits"))
        .join(record_counts, list(_DAY_KEY))
    )
    num_slots = F.least(F.col("visits") * _SLOTS_PER_VISIT, F.lit(_MAX_SLOTS))
    return day_counts.withColumns(
        {"slots": num_slots, "shares": F.ceil(F.col("records") / _RECORDS_PER_TASK)}
    )


def _task_count(day_sizes: DataFrame) -> int:
    load = F.greatest(
        F.sum("records") / _RECORDS_PER_TASK, F.sum("visits") / _VISITS_PER_TASK
    )
    return max(
        day_sizes.agg(F.ceil(load)).first()[0] or 0,
        day_sizes.sparkSession.sparkContext.defaultParallelism,
    )


def _assign_shards(visits: DataFrame, day_sizes: DataFrame) -> DataFrame:
    """Keep visits on the days in `day_sizes` and assign each a shard (`share`), colocating a patient's records."""
    shard = F.pmod(F.xxhash64("number", "name"), F.col("shares"))
    return visits.join(day_sizes.select(*_SIZED_DAY_KEY), list(_DAY_KEY)).withColumn(
        "share", shard
    )


def _explode_blocking_keys(visits: DataFrame) -> DataFrame:
    """Emit a row per blocking key (`shared`): the number and each name token. Every rule needs one to match."""
    blocking_keys = F.array_append(
        F.coalesce(F.split("name", " "), F.array()), F.col("number")
    )
    return visits.withColumn(
        "shared", F.explode(F.array_distinct(blocking_keys))
    ).filter("shared IS NOT NULL")


def _match_keys(blocked: DataFrame) -> DataFrame:
    """Emit a row per `rule` and `key` on which a visit can be matched within its block."""
    tokens = "split(name, ' ')"
    by_number = "shared = number"
    by_token = f"array_contains({tokens}, shared)"
    by_name = f"shared = {tokens}[0]"
    rules = {
        "number_and_name": (by_number, "array(name)"),
        "number_and_part_of_name": (by_number, f"array_distinct({tokens})"),
        "name_and_similar_number": (
            by_name,
            "transform(shortened, short -> concat(short, '|', name))",
        ),
        "similar_number_and_name": (by_token, "shortened"),
        "number_only": (by_number, "array('')"),
        "name_only": (by_name, "array(name)"),
        "similar_name_only": (by_token, "array('')"),
    }
    map_entries = ", ".join(
        f"'{rule}', if({condition}, {sql}, NULL)"
        for rule, (condition, sql) in rules.items()
    )
    blocked = blocked.withColumn(
        "shortened", F.expr(f"if({by_token}, {_DELETION_VARIANTS_SQL}, NULL)")
    )
    rule_keys = blocked.selectExpr(
        "*", f"explode(map({map_entries})) AS (rule, keys)"
    ).drop("shortened")
    return (
        rule_keys.withColumn("key", F.explode("keys"))
        .filter("key IS NOT NULL")
        .drop("keys")
    )


def _mark(*columns: str) -> Column:
    """Hash `columns` to a Bloom filter `slot` and a mask of up to four `bits` within it."""
    hash_sql = f"xxhash64({', '.join(columns)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in range(0, 24, 6)
    )
    return F.expr(
        f"struct(int(pmod(shiftright({hash_sql}, 24), slots)) AS slot, {mask_sql} AS bits)"
    )


def _build_daily_hash_filters(keys: DataFrame) -> DataFrame:
    """Build each day's Bloom filter (`marks`) of blocking and match keys, truncated after the last used slot."""
    masks = keys.select(
        *_SIZED_DAY_KEY,
        F.inline(F.array(_mark("shared"), _mark("shared", "rule", "key"))),
    )
    slots = masks.groupBy(*_SIZED_DAY_KEY, "slot").agg(F.bit_or("bits").alias("bits"))
    days = slots.groupBy(*_SIZED_DAY_KEY).agg(
        F.sort_array(F.collect_list(F.struct("slot", "bits"))).alias("used")
    )
    zeros_sql = "array_repeat(0L, own.slot - coalesce(get(used, n - 1).slot, -1) - 1)"
    return days.selectExpr(
        *_DAY_KEY,
        "shares",
        f"flatten(transform(used, (own, n) -> {zeros_sql} || array(own.bits))) AS marks",
    )


def _apply_hash_filter(df: DataFrame, filters: DataFrame, *columns: str) -> DataFrame:
    """Keep rows whose `columns` pass the Bloom filter. A semi-join avoids copying the filter into each row."""
    same_shard = [
        F.col(f"own.{name}") == F.col(f"theirs.{name}") for name in (*_DAY_KEY, "share")
    ]
    probe = _mark(*columns)
    missing_bits = F.bitwise_not(F.get("marks", probe["slot"])).bitwiseAND(
        probe["bits"]
    )
    return df.alias("own").join(
        filters.hint("shuffle_hash").alias("theirs"),
        [*same_shard, missing_bits == 0],
        "semi",
    )


def _find_candidate_keys(
    visits: DataFrame, other_keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Return the match keys of the distinct `visits` that occur in `other_keys`, plus some false positives.

    Shared name tokens become more common as a day's record count grows. Each visit is therefore shuffled only once,
    to its shard of the day, where its far more numerous blocking and match keys are generated and Bloom-filtered.
    """
    shards = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    filters = _build_daily_hash_filters(other_keys).select(
        *_DAY_KEY, "marks", shards.alias("share")
    )
    blocked = _apply_hash_filter(
        _explode_blocking_keys(visits.repartition(num_partitions, *_DAY_KEY, "share")),
        filters,
        "shared",
    ).distinct()
    return _apply_hash_filter(_match_keys(blocked), filters, "shared", "rule", "key")


def _filter_unambiguous_keys(keys: DataFrame) -> DataFrame:
    """Keep charge keys that identify one patient, with that patient's records. Each shard shuffles one row per key."""
    aggregations = F.min("acc").alias("linked_acc"), F.count("*").alias("candidates")
    patients = keys.groupBy(*_JOIN_KEY, "share", "number", "name").agg(*aggregations)
    patient = F.expr(
        "struct(number AS charged_number, name AS charged_name, linked_acc, candidates)"
    )
    by_key = patients.groupBy(*_JOIN_KEY).agg(
        F.min(patient).alias("patient"), F.max(patient).alias("last_patient")
    )
    return by_key.filter("patient = last_patient").select(*_JOIN_KEY, "patient.*")


def link_operating_room_exams(
    or_exams: DataFrame,
    exams: DataFrame,
    max_days_apart: int = 0,
    usable_acc: str = "[1-9]",
) -> DataFrame:
    """Link each operating-room exam without an accession number to the most likely one in its feed's charges.

    An exam has an accession number if its `acc` contains a match for the `usable_acc` pattern.
    Records are joined on match keys rather than compared pairwise. A key is used only if it identifies
    a single patient that day, so placeholder numbers and names neither create links nor fan out the join.
    If a key contains neither the full number nor the full name, the two names must also be similar.
    `candidates` is the patient's accession count for the day; `linked_acc` is the lowest accession.
    `score` decreases with a weaker rule, more days between the records and more candidates.
    Unmatched exams are returned with nulls. By default only same-day records are linked, since a
    patient's record on an adjacent day usually belongs to another exam. A number or a name alone is
    not enough to link across days.
    """
    has_acc = F.coalesce(F.col("acc").rlike(usable_acc), F.lit(False))
    unlinked = materialize(
        _with_visit_key(
            or_exams.filter(~has_acc)
            .groupBy(*_EXAM_COLUMNS)
            .agg(F.count("*").alias("or_rows"))
        )
    )
    or_visits = (
        unlinked.select(*_VISIT_KEY)
        .distinct()
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(-max_days_apart), F.lit(max_days_apart))),
        )
        .withColumn("charge_day", F.date_add("day", "offset"))
    )

    exams = exams.filter(has_acc)
    day_sizes = materialize(_compute_day_sizes(or_visits, exams))
    charges = _with_visit_key(exams).withColumnRenamed("day", "charge_day")
    charges = _assign_shards(
        charges.select(*_DAY_KEY, "number", "name", trim("acc").alias("acc")), day_sizes
    )
    or_visits = _assign_shards(or_visits, day_sizes)

    num_partitions = _task_count(day_sizes)
    or_keys = _match_keys(
        _explode_blocking_keys(or_visits.repartition(num_partitions, *_DAY_KEY))
    )
    charge_keys = _filter_unambiguous_keys(
        _find_candidate_keys(charges, or_keys, num_partitions)
    )

    rule_score = F.create_map(
        *(F.lit(part) for pair in RULE_SCORES.items() for part in pair)
    )[F.col("rule")]
    score = rule_score * F.pow(F.lit(_DAY_PENALTY), F.abs("offset"))
    link = F.struct(
        (-score).alias("rank"),
        "linked_acc",
        "rule",
        F.abs("offset").alias("days_apart"),
        "candidates",
    )
    # Spark's size estimate ignores the explode fan-out, so without the hint it would broadcast millions of rows.
    links = _find_candidate_keys(or_visits, charge_keys, num_partitions).join(
        charge_keys.hint("merge"), list(_JOIN_KEY)
    )
    # The same name with two dissimilar numbers often belongs to different patients.
    links = links.filter(
        "NOT endswith(rule, 'name_only') OR number IS NULL OR charged_number IS NULL"
    )
    links = links.filter(f"NOT startswith(rule, 'similar') OR {_SIMILAR_NAMES_SQL}")
    links = links.filter("offset = 0 OR NOT endswith(rule, '_only')")
    return look_up(
        unlinked, links.groupBy(*_VISIT_KEY).agg(F.min(link).alias("link")), _VISIT_KEY
    ).selectExpr(
        *_EXAM_COLUMNS,
        "or_rows",
        "link.linked_acc",
        "link.rule",
        "bigint(link.days_apart) AS days_apart",
        "link.candidates",
        "-link.rank / link.candidates AS score",
    )


def link_log_entries(
    or_log: DataFrame, exams: DataFrame, usable_acc: str = FULL_ACCESSION_PATTERN
) -> DataFrame:
    """Link manually entered log entries, allowing dates to be one day off. Unmatched entries may be unbilled."""
    return link_operating_room_exams(
        or_log, exams, max_days_apart=1, usable_acc=usable_acc
    )
