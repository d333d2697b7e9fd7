"""Expand conversations into training examples, one per assistant turn, with all earlier turns as context.

Each turn is formatted as `<turn role>text</turn>` followed by a newline. `&`, `<` and `>` are escaped in roles
and texts, so content cannot inject a turn delimiter and every conversation round-trips losslessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.corpus import text_or_empty

TURN_OPEN = "<turn "
ROLE_CLOSE = ">"
TURN_CLOSE = "</turn>\n"
# Applied in order; the escape character itself must come first.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
# Conversations whose turn count times byte size exceeds this limit are expanded across multiple tasks.
MAX_EXPANSION_PER_TASK = 2**28


def escape(text: Column) -> Column:
    """Escape the chat template's special characters in `text`."""
    for char, escaped in ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by `escape`."""
    for char, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text


def expand_conversations(
    turns: DataFrame,
    target_role: str = "assistant",
    expansion_per_task: int = MAX_EXPANSION_PER_TASK,
) -> DataFrame:
    """Return one example per `target_role` turn, containing the conversation up to and including that turn.

    Output columns: `conv_id`, `n_turns` (turns in the example), `text`, `loss_start` and `loss_length` (the loss
    mask, in code points), `trainable`, and `is_last` (true for the example containing the full conversation). The
    mask covers only the text of the final reply. To avoid losing turns, a conversation that ends with another
    role gets a final example with an empty mask and `trainable` set to false.

    Null roles and texts are treated as empty, an empty reply has an empty mask, and text is never truncated. Turns
    are ordered by `turn` (nulls last), then by role and text, and duplicate rows count as separate turns. Rows with
    a null `conv_id` are dropped, extra columns are ignored, and an empty input produces an empty output.
    Each example is a single value, so a conversation must stay under Spark's 2 GB value limit. Output size is
    quadratic in conversation length, so the examples of a long conversation are spread across tasks.
    """
    valid_turns = turns.filter(F.isnotnull("conv_id")).select(
        "conv_id", "turn", text_or_empty("role"), text_or_empty()
    )
    conversations = (
        _format_turns(valid_turns, target_role)
        .groupBy("conv_id")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(n_turns, written))).written, '')"
            ).alias("text"),
            F.sort_array(F.collect_list("example")).alias("examples"),
        )
    )
    size_estimates = valid_turns.groupBy("conv_id").agg(
        F.expr("double(count(*)) * sum(octet_length(text) + 1) AS bytes")
    )
    if not size_estimates.filter(F.col("bytes") > expansion_per_task).isEmpty():
        conversations = _split_long_conversations(conversations, expansion_per_task)
    return conversations.selectExpr("conv_id", "text", "inline(examples)").selectExpr(
        "conv_id",
        "n_turns",
        "left(text, `end`) AS text",
        "loss_start",
        "loss_length",
        "trainable",
        "is_last",
    )


def extract_masked_text(examples: DataFrame) -> Column:
    """Return the unescaped text covered by each example's loss mask."""
    return unescape(
        F.substring(
            examples["text"], examples["loss_start"] + 1, examples["loss_length"]
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of unescaped (role, text) structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_CLOSE, 1)
        role = F.substr(header, F.lit(len(TURN_OPEN) + 1))
        content = F.substr(turn, F.length(header) + len(ROLE_CLOSE) + 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(F.array_remove(F.split(text, TURN_CLOSE), ""), parse_turn)


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts from the examples' text and masks, for auditing an export.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars` and `loss_sha256`
    cover all masked text in order, and `formatted_chars` is the total length of all examples.
    """
    parsed_df = examples.select(
        "conv_id",
        F.struct("n_turns", extract_masked_text(examples).alias("text")).alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    transcript = F.expr(
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    )
    return (
        parsed_df.withColumns(
            {"n": F.array_size("turns"), "sha": F.sha2(transcript, 256)}
        )
        .groupBy("conv_id")
        .agg(
            F.max("n").cast("bigint").alias("n_turns"),
            F.max("sha").alias("turns_sha256"),
            F.expr("array_join(sort_array(collect_list(reply)).text, '')").alias(
                "replies"
            ),
            F.sum("chars").alias("formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(replies)) AS loss_chars",
            "sha2(replies, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _split_long_conversations(
    conversations: DataFrame, expansion_per_task: int
) -> DataFrame:
    """Split each long conversation's examples into chunks and repartition them, each with the text prefix it needs."""
    sized_df = conversations.selectExpr(
        "*", f"int(greatest({expansion_per_task} DIV octet_length(text), 1)) AS step"
    )
    chunks_df = (
        sized_df.filter("size(examples) > step")
        .selectExpr("*", "explode(sequence(1, size(examples), step)) AS share")
        .withColumn("examples", F.slice("examples", "share", "step"))
        .withColumn("text", F.expr("left(text, element_at(examples, -1).end)"))
        .repartition("conv_id", "share")
    )
    return sized_df.filter("size(examples) <= step").unionByName(
        chunks_df.drop("share")
    )


def _format_turns(turns: DataFrame, target_role: str) -> DataFrame:
    """Apply the chat template to each turn, adding the end offset and loss mask for turns that end an example."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    content = escape(F.col("text"))
    formatted = F.concat(
        F.lit(TURN_OPEN),
        escape(F.col("role")),
        F.lit(ROLE_CLOSE),
        content,
        F.lit(TURN_CLOSE),
    )
    offsets_df = turns.select(
        "*",
        F.row_number().over(turn_window).alias("n_turns"),
        F.sum(F.length(formatted))
        .over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        .cast("int")
        .alias("end"),
        F.isnull(F.lead("role").over(turn_window)).alias("is_last"),
        (F.col("role") == target_role).alias("trainable"),
    ).withColumn(
        "loss_length", F.when(F.col("trainable"), F.length(content)).otherwise(0)
    )
    loss_start = (F.col("end") - len(TURN_CLOSE) - F.col("loss_length")).alias(
        "loss_start"
    )
    example = F.struct(
        "n_turns", "end", loss_start, "loss_length", "trainable", "is_last"
    )
    ends_example = F.col("trainable") | F.col("is_last")
    return offsets_df.select(
        "conv_id",
        "n_turns",
        formatted.alias("written"),
        F.when(ends_example, example).alias("example"),
    )
