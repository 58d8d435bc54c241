"""Render each dialogue once per participant, with that participant as the assistant.

The format is ChatML. Only DataFrame functions are used, and the texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


def render_speaker_perspectives(
    turns: DataFrame, speaker_col: str = "role", part_turns: int = 512
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``speaker_col`` and ``text`` from every perspective.

    Each speaker other than "system" is a ``perspective``. That speaker gets the assistant role,
    other speakers become named users, and system turns keep their role. The result has
    ``messages``, their rendered ``text``, and ``loss_spans``: zero-based, end-exclusive code point
    ranges covering each assistant turn's content and end marker. Everything else is masked.

    So that no dialogue has to fit in one task, there is one row per zero-based ``part`` of
    ``part_turns`` turn numbers. Concatenating the parts' texts in order gives the full dialogue.

    Null text becomes empty, null or blank speakers become "unknown", null turns sort last, and null
    ids form one dialogue. Rows are deduplicated, and ties on ``turn`` are broken by hash. Turn
    markers in the text are escaped with a space after the bracket to prevent turn injection. Long
    texts are not truncated, and other columns are ignored. Empty or system-only dialogues produce
    no rows.
    """
    sectioned_turns = _assign_sections(_clean_turns(turns, speaker_col), part_turns)
    sections = sectioned_turns.select("dialogue", "section").distinct()
    numbered_sections = sections.withColumn(
        "part",
        F.row_number().over(Window.partitionBy("dialogue").orderBy("section")) - 1,
    )
    participants = sectioned_turns.filter(F.col("speaker") != SYSTEM).select(
        "dialogue", F.col("speaker").alias("perspective")
    )
    perspectives = numbered_sections.join(participants.distinct(), "dialogue")

    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "tie", "speaker", "text"))
    )
    grouped_turns = sectioned_turns.groupBy("dialogue", "section").agg(
        sorted_turns.alias("turns")
    )
    messages = F.col("messages")
    return (
        grouped_turns.join(perspectives, ["dialogue", "section"])
        .withColumn("messages", F.transform("turns", _build_message))
        .select(
            "dialogue.conv_id",
            "perspective",
            "part",
            "messages",
            F.array_join(F.transform(messages, _render_message), "").alias("text"),
            _loss_spans(messages).alias("loss_spans"),
        )
    )


def _clean_turns(turns: DataFrame, speaker_col: str) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        return F.regexp_replace(text, r"<(?=\|im_(?:start|end)\|>)", "< ")

    name = F.trim(F.regexp_replace(F.col(speaker_col).cast("string"), r"\s+", " "))
    cleaned = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("dialogue"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        escape_markers(
            F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_SPEAKER))
        ).alias("speaker"),
        escape_markers(F.coalesce("text", F.lit(""))).alias("text"),
    )
    return cleaned.withColumn("tie", F.md5(F.concat_ws("\n", "speaker", "text")))


def _assign_sections(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add ``section``, a grouping key that preserves turn order and bounds the group size.

    Turn number buckets that are skewed by ties are split further by turn and hash range.
    """
    bucket = F.expr(
        f"(CAST(turn AS decimal(20)) - pmod(turn, {part_turns})) DIV {part_turns}"
    )
    bucketed = turns.withColumn("stretch", bucket)
    skewed = (
        bucketed.groupBy("dialogue", "stretch")
        .agg(F.ceil(F.count("*") / part_turns).alias("ranges"))
        .filter("ranges > 2")
    )
    hash_fraction = F.conv(F.substring("tie", 1, 8), 16, 10).cast("bigint") / 2**32
    sub_bucket = F.struct(
        "turn", F.floor(hash_fraction * F.col("ranges")).alias("range")
    )
    section = F.struct(
        "stretch", F.when(F.isnotnull("ranges"), sub_bucket).alias("finer")
    )
    # Materialize so Spark knows the size and can broadcast it if small enough, which avoids
    # a second shuffle of the turns.
    joined = bucketed.join(
        materialize(skewed, "crowded-turns"), ["dialogue", "stretch"], "left"
    )
    return joined.withColumn("section", section)


def _build_message(turn: Column) -> Column:
    role = (
        F.when(turn["speaker"] == SYSTEM, SYSTEM)
        .when(turn["speaker"] == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", turn["speaker"])
    return F.struct(
        role.alias("role"), name.alias("name"), turn["text"].alias("content")
    )


def _render_header(message: Column) -> Column:
    label = F.concat_ws(" name=", message["role"], message["name"])
    return F.concat(F.lit(TURN_START), label, F.lit("\n"))


def _render_message(message: Column) -> Column:
    return F.concat(_render_header(message), message["content"], F.lit(f"{TURN_END}\n"))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(_render_header(message))
        end = start + F.length(message["content"]) + len(TURN_END)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["role"] == "assistant", appended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: bigint, end: bigint>>")
    initial = F.struct(F.lit(0).cast("bigint").alias("at"), empty_spans.alias("spans"))
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])
