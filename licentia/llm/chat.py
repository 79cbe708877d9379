"""Render multi-party conversations from each participant's perspective using only DataFrame operations."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from licentia.llm.words import text_or_empty
from licentia.operators.joins import fan_out_join, skew_join
from licentia.operators.ordering import with_row_number
from licentia.sources.scratch import materialize

SYSTEM = "system"


class ChatTemplate(NamedTuple):
    """Message format: ``opening``, role, optional ``naming`` and name, ``divider``, text, ``closing``, ``gap``."""

    opening: str = "<|im_start|>"
    naming: str = " name="
    divider: str = "\n"
    closing: str = "<|im_end|>"
    gap: str = "\n"


CHATML = ChatTemplate()


def rotate_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = CHATML,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation once per ``participant``, who is the assistant while the others are named users.

    ``turns`` has ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The result has
    the rendered ``text``, ``n_turns`` and a loss ``mask`` covering the participant's own message text
    and closing tokens, as zero-based, end-exclusive code point spans. Spans are computed from lengths,
    so special tokens inside a message don't shift them.

    No task collects more than ``turns_per_part`` turns into a row. Longer conversations are split into
    rows numbered by ``part``, whose texts concatenate to the full conversation; masks are relative to each row.

    System turns keep their role, and a null speaker is an unnamed user. Neither is a participant, so
    conversations with only such turns produce no rows, as does an empty input. Null text is treated as
    empty. Null turn numbers sort last, and ties are broken by speaker, then by the text's MD5 hash.
    Duplicate rows are all rendered. Null IDs form one conversation. Other columns are ignored.
    """
    turn = col("turn")
    speaker = col(speaker_col).cast("string").alias("speaker")
    sort_key = struct(
        turn.isNull().alias("unnumbered"),
        turn,
        speaker,
        md5(text_or_empty()).alias("digest"),
    )
    message_struct = struct(
        sort_key.alias("order"), speaker, text_or_empty().alias("text")
    )
    messages = turns.select("conv_id", message_struct.alias("message"))

    turn_counts = messages.groupBy("conv_id").count()
    long_ids = materialize(
        turn_counts.filter(col("count") > turns_per_part).select("conv_id"),
        "long-conversations",
    )
    short_df, long_df = (
        skew_join(messages, long_ids, ["conv_id"], how) for how in ("anti", "semi")
    )
    views = _build_single_part_views(short_df)
    if not long_ids.isEmpty():
        views = views.unionByName(_build_multipart_views(long_df, turns_per_part))

    rendered = views.withColumn(
        "messages",
        transform("messages", lambda message: _render_message(message, template)),
    )
    return rendered.select(
        "conv_id",
        "participant",
        "part",
        size("messages").alias("n_turns"),
        concat_ws("", "messages.text").alias("text"),
        _build_loss_mask(col("messages"), template).alias("mask"),
    )


def _collect_messages(messages: DataFrame, *keys: Column | str) -> DataFrame:
    return messages.groupBy(*keys).agg(
        sort_array(collect_list("message")).alias("messages")
    )


def _build_single_part_views(messages: DataFrame) -> DataFrame:
    """Build one row per participant for conversations that fit in one part. Message text is shuffled only once."""
    participants = array_distinct(
        F.filter("messages.speaker", lambda speaker: speaker != SYSTEM)
    )
    return _collect_messages(messages, "conv_id").select(
        "*",
        lit(0).cast("long").alias("part"),
        explode(participants).alias("participant"),
    )


def _build_multipart_views(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Build one row per participant and part, numbering the turns with a distributed sort."""
    numbered = with_row_number(
        messages.withColumn("conv_key", struct("conv_id")), "conv_id", "message.order"
    )
    offsets = numbered.groupBy("conv_key").agg(F.min("number").alias("first"))
    part = expr(f"(number - first) div {turns_per_part}").alias("part")
    parts = materialize(
        _collect_messages(skew_join(numbered, offsets, ["conv_key"]), "conv_key", part),
        "parts",
    )
    speakers = numbered.select("conv_key", col("message.speaker").alias("participant"))
    views = fan_out_join(
        parts, speakers.filter(col("participant") != SYSTEM).distinct(), ["conv_key"]
    )
    return views.select("conv_key.conv_id", "messages", "part", "participant")


def _render_message(message: Column, template: ChatTemplate) -> Column:
    """Render a message for the row's participant: its ``text``, ``header`` length and whether it is their ``own``."""
    speaker = message["speaker"]
    is_own = message["speaker"].eqNullSafe(col("participant"))
    name_tag = concat(lit(template.naming), regexp_replace(speaker, r"\s", "_"))
    role = (
        when(is_own, "assistant")
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(concat_ws("", lit("user"), name_tag))
    )
    header = concat(lit(template.opening), role, lit(template.divider))
    text = concat(header, message["text"], lit(template.closing + template.gap))
    return struct(
        text.alias("text"), length(header).alias("header"), is_own.alias("own")
    )


def _build_loss_mask(rendered: Column, template: ChatTemplate) -> Column:
    def accumulate(acc: Column, message: Column) -> Column:
        end = acc["offset"] + length(message["text"])
        span = struct(
            (acc["offset"] + message["header"]).alias("start"),
            (end - len(template.gap)).alias("end"),
        )
        spans = when(message["own"], concat(acc["spans"], array(span))).otherwise(
            acc["spans"]
        )
        return struct(end.alias("offset"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        rendered, struct(lit(0).alias("offset"), empty_spans.alias("spans")), accumulate
    )["spans"]
