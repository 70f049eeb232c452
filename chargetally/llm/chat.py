"""Convert conversations into training examples, one per reply, using only built-in Spark functions.

Each turn is formatted as `<turn>role<text>content</turn>` followed by a newline. If one of these three markers
appears in a role or content, it is escaped by inserting a backslash after its `<`, even if backslashes are already
there. Content therefore cannot open or close a turn, all other text is unchanged, and escaping is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetally.llm.corpus import text_or_empty
from chargetally.operators.rows import shuffle_partitions

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*(?:turn|text|/turn)>)"
_EXAMPLES_PER_ROW = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_MARKER_LOOKAHEAD}", "<")


def _build_transcripts(turns: DataFrame, target_role: str) -> DataFrame:
    """Build each conversation's full `transcript`, with the end positions of its examples in `cuts`."""
    conv_window = Window.partitionBy("conv_id")
    turn_window = conv_window.orderBy(F.asc_nulls_last("turn"), "role", "text")
    end_offset = F.sum(F.length("written")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    formatted_turns = (
        turns.select(
            "conv_id",
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        )
        .withColumn("content", escape(F.col("text")))
        .withColumn(
            "written",
            F.concat(
                F.lit(OPEN), escape(F.col("role")), F.lit(BODY), "content", F.lit(CLOSE)
            ),
        )
        .withColumns(
            {
                "n_turns": F.row_number().over(turn_window),
                "stop": end_offset,
                "all_turns": F.count("*").over(conv_window),
            }
        )
    )
    trainable = F.col("role") == target_role
    is_last = F.col("n_turns") == F.col("all_turns")
    loss_length = F.when(trainable, F.length("content")).otherwise(0)
    boundary = F.struct(
        "n_turns",
        "stop",
        trainable.alias("trainable"),
        is_last.alias("is_last"),
        loss_length.alias("loss"),
    )
    return formatted_turns.groupBy("conv_id").agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(n_turns, written))).written, '') AS transcript"
        ),
        F.sort_array(F.collect_list(F.when(trainable | is_last, boundary))).alias(
            "cuts"
        ),
    )


def build_training_examples(
    turns: DataFrame, target_role: str = "assistant"
) -> DataFrame:
    """Build one example per `target_role` turn, with earlier turns as context and loss on that turn's content only.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are ignored. Each example has `conv_id`,
    `n_turns`, `text`, and a loss mask given as the zero-based code point range [`loss_start`, `loss_stop`).
    The example flagged `is_last` contains the full conversation. If the final turn has another role, that
    example is still emitted so that no turn is lost, but it is not `trainable` and its mask is empty.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role and
    text; duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation. Nothing is
    truncated, so each conversation must fit in a single string. Empty input returns no rows.
    """
    transcripts = _build_transcripts(turns, target_role)
    is_long = F.size("cuts") > _EXAMPLES_PER_ROW
    # Output size is quadratic in conversation length, so split long conversations across tasks to avoid skew.
    chunks = (
        transcripts.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("cuts"), F.lit(_EXAMPLES_PER_ROW))),
        )
        .withColumn("cuts", F.slice("cuts", F.col("first"), _EXAMPLES_PER_ROW))
        .withColumn(
            "transcript", F.expr("left(transcript, int(element_at(cuts, -1).stop))")
        )
        .repartition(shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
    )
    examples = (
        transcripts.filter(~is_long)
        .unionByName(chunks)
        .selectExpr("conv_id", "transcript", "inline(cuts)")
    )
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "left(transcript, int(stop)) AS text",
        f"stop - {len(CLOSE)} - loss AS loss_start",
        f"stop - {len(CLOSE)} AS loss_stop",
        "trainable",
        "is_last",
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text back into the original `role` and `text` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(F.substring_index(turn, BODY, 1), F.lit(len(OPEN) + 1))
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, BODY, -1)).alias("text"),
        )

    return F.transform(F.array_remove(F.split(text, CLOSE), ""), parse_turn)


def extract_target(text: Column, loss_start: Column, loss_stop: Column) -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    return unescape(
        F.substr(
            text, (loss_start + 1).cast("int"), (loss_stop - loss_start).cast("int")
        )
    )
