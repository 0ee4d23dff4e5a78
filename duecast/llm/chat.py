"""Build chat training samples from each participant's perspective, using only DataFrame operations.

In each sample, one speaker is the assistant and the others are named users. The loss mask covers that speaker's
turns, so every turn of a dialogue is trained on exactly once.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.operators.joins import join_group_summary
from duecast.operators.ordering import with_running_totals
from duecast.sources.scratch import checkpoint_df

# A turn larger than this counts as multiple turns, which also bounds the size of a chunk in bytes.
TURN_BYTES = 32 << 10

_WHITESPACE = " \t\n\v\f\r"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, `naming` and name (users only), newline, text and `closing`.

    With `escape_marks`, an `opening` or `closing` inside a text or name is percent-encoded to prevent turn injection.
    Speakers listed in `fixed_roles` are not participants: they keep that role and are never trained on.
    """

    opening: str = "<|im_start|>"
    naming: str = " name="
    closing: str = "<|im_end|>"
    separator: str = "\n"
    fixed_roles: tuple[str, ...] = ("system", "tool")
    unnamed_speaker: str = "unknown"
    escape_marks: bool = True

    @property
    def marks(self) -> list[str]:
        """The non-empty turn delimiters."""
        return [delimiter for delimiter in (self.opening, self.closing) if delimiter]

    def text(self, text: Column) -> Column:
        """Render a text, escaping turn delimiters if `escape_marks` is set."""
        return _escape_substrings(text, self.marks * self.escape_marks)

    def name(self, speaker: Column) -> Column:
        """Render a user's name, escaped so it has no whitespace and can't collide with another or unnamed speaker."""
        escaped_name = self.text(_escape_substrings(speaker, ["%", *_WHITESPACE]))
        default_name = self.unnamed_speaker
        return (
            F.when(speaker.isNull(), default_name)
            .when(speaker == default_name, _percent_encode(default_name))
            .otherwise(escaped_name)
        )


def _percent_encode(text: str) -> str:
    return "".join(f"%{byte:02X}" for byte in text.encode())


def _escape_substrings(text: Column, substrings: list[str]) -> Column:
    return reduce(
        lambda acc, s: F.replace(acc, F.lit(s), F.lit(_percent_encode(s))),
        substrings,
        text,
    )


def _gathered(turns_df: DataFrame) -> DataFrame:
    return turns_df.groupBy("dialogue", "part").agg(
        F.sort_array(F.collect_set("turn")).alias("turns")
    )


def _get_context_turns(
    chunked_df: DataFrame, n_turns: int, template: ChatTemplate
) -> DataFrame:
    """Return the context turns for each chunk after the first.

    These are the dialogue's first turn, if it has a fixed role, and the last `n_turns` turns of the previous chunk.
    """
    chunk_ends_df = checkpoint_df(
        chunked_df.groupBy("dialogue", "part").agg(F.max("running_row").alias("end"))
    )
    overlap_df = join_group_summary(
        chunked_df, chunk_ends_df, ["dialogue", "part"]
    ).filter(f"end < total_row AND end - running_row < {n_turns}")
    first_turns_df = chunked_df.filter(
        (F.col("running_row") == 1) & F.col("turn.speaker").isin(*template.fixed_roles)
    )
    prefix_df = join_group_summary(
        chunk_ends_df.filter("part > 0").drop("end"),
        first_turns_df.select("dialogue", "turn"),
        ["dialogue"],
    )
    context_df = prefix_df.filter("turn IS NOT NULL").union(
        overlap_df.selectExpr("dialogue", "part + 1", "turn")
    )
    return context_df.withColumn(
        "turn", F.col("turn").withField("is_context", F.lit(True))
    )


def _chunk_dialogues(
    turns_df: DataFrame,
    max_turns: int,
    context_turns: int | None,
    template: ChatTemplate,
) -> DataFrame:
    """Return one row per chunk (`dialogue`, `part`) with its `turns` and the `speakers` of the whole dialogue.

    Only dialogues with more than one chunk go through a distributed sort.
    """
    n_slots = F.greatest(F.ceil(F.octet_length("turn.text") / TURN_BYTES), F.lit(1))
    turns_df = turns_df.withColumns(
        {"slots": F.least(n_slots, F.lit(max_turns)), "part": F.lit(0).cast("bigint")}
    )
    oversized_df = checkpoint_df(
        turns_df.groupBy("dialogue")
        .agg(F.sum("slots").alias("size"))
        .filter(F.col("size") > max_turns)
    )
    speakers_expr = {"speakers": F.array_distinct("turns.speaker")}
    if oversized_df.isEmpty():
        return _gathered(turns_df).withColumns(speakers_expr)

    flagged_df = join_group_summary(turns_df, oversized_df, ["dialogue"])
    deduped_df = (
        flagged_df.filter("size IS NOT NULL").distinct().withColumn("row", F.lit(1))
    )
    chunked_df = with_running_totals(
        deduped_df, ["dialogue"], ["turn"], ["slots", "row"]
    )
    chunked_df = chunked_df.withColumn(
        "part", F.expr(f"(running_slots - slots) div {max_turns}")
    )
    chunk_turns_df = chunked_df.select("dialogue", "part", "turn")
    if context_turns is not None:
        chunk_turns_df = chunk_turns_df.union(
            _get_context_turns(chunked_df, context_turns, template)
        )
    speakers_df = chunked_df.groupBy("dialogue").agg(
        F.collect_set("turn.speaker").alias("speakers")
    )
    single_chunk_df = _gathered(flagged_df.filter("size IS NULL")).withColumns(
        speakers_expr
    )
    return single_chunk_df.union(
        join_group_summary(_gathered(chunk_turns_df), speakers_df, ["dialogue"])
    )


def _turn_to_message(turn: Column, template: ChatTemplate) -> Column:
    """Convert a turn to a message struct, treating the row's `perspective` as the assistant."""
    speaker = turn["speaker"]
    is_fixed = speaker.isin(*template.fixed_roles)
    is_assistant = F.coalesce(speaker == F.col("perspective"), F.lit(False))
    role = F.when(is_fixed, speaker).when(is_assistant, "assistant").otherwise("user")
    name_suffix = F.when(is_fixed | is_assistant, "").otherwise(
        F.concat(F.lit(template.naming), template.name(speaker))
    )
    return F.struct(
        role.alias("role"),
        (is_assistant & ~turn["is_context"]).alias("trained"),
        F.concat(F.lit(template.opening), role, name_suffix, F.lit("\n")).alias("head"),
        F.concat(template.text(turn["text"]), F.lit(template.closing)).alias("body"),
    )


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Return the character spans of the assistant's texts and their closing delimiters in the rendered sample."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["at"] + F.length(message["head"])
        end = start + F.length(message["body"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["trained"], appended).otherwise(acc["spans"])
        return F.struct(
            (end + len(template.separator)).alias("at"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])


def rotate_perspectives(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_turns: int = 512,
    context_turns: int | None = None,
    key: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as the assistant.

    The output columns are `key`, `part`, `perspective`, `text`, `roles`, `turn_mask`, `loss_spans` and `has_marks`.
    `roles` and `turn_mask` have one entry per turn, and `loss_spans` holds zero-based `[start, end)` character offsets.
    `has_marks` indicates whether a text or name contained one of the template's delimiters.

    A dialogue with more than `max_turns` turns is split into consecutive chunks, numbered from 0 in `part`. Every
    `TURN_BYTES` of a long turn counts as one turn. Each chunk is rendered for every participant of the whole dialogue,
    so concatenating a participant's chunks in order gives the unsplit text and mask. To train on chunks independently,
    set `context_turns`: each chunk after the first then starts with the dialogue's initial system turn and that many
    turns of the previous chunk, all excluded from the loss mask.

    A null speaker is an unnamed user who never becomes the assistant. A dialogue with no participants is rendered
    once, with a null `perspective` and nothing to train on. Null text is treated as empty, a null `order` sorts last,
    and ties are broken by speaker and text. Rows are deduplicated, null keys form one dialogue, other columns are
    ignored, and empty input returns no rows.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    turn = F.struct(
        F.col(order).isNull().alias("last"),
        F.col(order).alias("order"),
        F.col(speaker).cast("string").alias("speaker"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.lit(False).alias("is_context"),
    )
    turns_df = turns_df.select(F.col(key).alias("dialogue"), turn.alias("turn"))
    participants = F.filter(
        "speakers", lambda name: name.isNotNull() & ~name.isin(*template.fixed_roles)
    )
    raw_content = F.concat_ws("\n", "turns.speaker", "turns.text")
    rendered = F.transform(
        "messages", lambda x: F.concat(x["head"], x["body"], F.lit(template.separator))
    )
    return (
        _chunk_dialogues(turns_df, max_turns, context_turns, template)
        .withColumn(
            "has_marks",
            reduce(
                lambda acc, delimiter: acc | raw_content.contains(delimiter),
                template.marks,
                F.lit(False),
            ),
        )
        .withColumn("perspective", F.explode_outer(participants))
        .withColumn(
            "messages", F.transform("turns", lambda x: _turn_to_message(x, template))
        )
        .select(
            F.col("dialogue").alias(key),
            "part",
            "perspective",
            F.array_join(rendered, "").alias("text"),
            F.col("messages.role").alias("roles"),
            F.col("messages.trained").alias("turn_mask"),
            _compute_loss_spans(F.col("messages"), template).alias("loss_spans"),
            "has_marks",
        )
    )
