"""Convert multi-speaker conversations into chat examples, one from each speaker's perspective."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm.frames import (
    PassthroughColumns,
    batch_udf,
    materialize_lookup,
    materialize,
)
from lapsewise.llm.text import coalesce_empty
from lapsewise.sources.paths import StoragePath

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Markers that delimit a message, rendered as ``<opening><role>\\n<text><closing>\\n``."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in the text by inserting a space, to prevent special token injection."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
        return text


CHAT_ML = ChatTemplate()


def render_per_participant(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = CHAT_ML,
    max_turns: int = 512,
) -> DataFrame:
    """Render each conversation once per participant, with that ``perspective`` as the assistant.

    ``turns`` must have ``conv_id``, ``turn``, ``text`` and the column named by ``speaker_col``. The
    other participants become named users, and system messages keep their role. Each example has a
    ``text`` and ``loss_spans`` (zero-based code point offsets, end exclusive) that cover the
    content and closing marker of each assistant message.

    Conversations are split into one ``segment`` per ``max_turns`` messages, so none has to fit in a
    single task. Each participant gets every segment, including those in which they do not speak.
    Concatenating the segments in order gives the full conversation. A segment's ``offset`` is its
    start position in that text; add it to ``loss_spans`` to get conversation-level spans.

    Messages are ordered by turn (nulls first), speaker and text, and duplicate rows are dropped.
    Null text is treated as empty, a null speaker becomes ``unknown``, and rows with a null
    ``conv_id`` form one conversation. System-only conversations and empty input produce no
    examples. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1.")
    message = F.struct(
        "turn",
        F.coalesce(speaker_col, F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        coalesce_empty("text").alias("text"),
    )
    df = PassthroughColumns(turns, "conv_id", "turn", speaker_col, "text").rows
    # Wrap the id in a struct to make the join key null-safe.
    messages = df.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )
    message_counts = messages.groupBy("conversation").count()
    long_conversations = _build_lookup_table(
        message_counts.filter(F.col("count") > max_turns).select("conversation")
    )
    single_segment = _build_single_segment_examples(
        messages.join(long_conversations, "conversation", "anti"), template
    )
    multi_segment = _build_multi_segment_examples(
        messages.join(long_conversations, "conversation", "semi"), template, max_turns
    )
    return single_segment.unionByName(multi_segment).select(
        "conversation.conv_id",
        "segment",
        "perspective",
        "offset",
        "n_messages",
        "text",
        "loss_spans",
    )


def with_token_masks(
    examples: DataFrame, tokenizer_path: str, template: ChatTemplate = CHAT_ML
) -> DataFrame:
    """Add ``input_ids`` and ``loss_mask`` columns to the output of :func:`render_per_participant`.

    ``tokenizer_path`` is a Hugging Face ``tokenizers`` file. The template markers are added as
    special tokens. Each text is split at its loss span boundaries first, so no token crosses one.
    """
    # Imported lazily because only this function needs the package.
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(
        StoragePath(examples.sparkSession, tokenizer_path).read_text()
    )
    tokenizer.add_special_tokens([template.opening, template.closing])
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize_with_mask(
        text: str, spans: list[dict]
    ) -> tuple[list[int], list[bool]]:
        boundaries = [
            0,
            *(span[key] for span in spans for key in ("start", "end")),
            len(text),
        ]
        ids, mask = [], []
        for index, (start, end) in enumerate(pairwise(boundaries)):
            ids += tokenizer.encode(text[start:end], add_special_tokens=False).ids
            mask += [index % 2 == 1] * (len(ids) - len(mask))
        return ids, mask

    passthrough = PassthroughColumns(examples, "text", "loss_spans")
    tokenize_udf = batch_udf(
        tokenize_with_mask, "input_ids array<int>, loss_mask array<boolean>"
    )
    tokenized = passthrough.rows.withColumn(
        "tokens", tokenize_udf("text", "loss_spans")
    )
    return passthrough.restore(
        tokenized.select("*", "tokens.*"), "input_ids", "loss_mask"
    )


def _build_single_segment_examples(
    messages: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Build examples for conversations that fit in one segment and need no ranking or offsets."""
    zero = F.lit(0).cast("long")
    segments = _collect_segment_messages(messages.withColumn("segment", zero))
    return _render_examples(
        segments.select("*", _explode_perspectives()), template
    ).withColumn("offset", zero)


def _build_multi_segment_examples(
    messages: DataFrame, template: ChatTemplate, max_turns: int
) -> DataFrame:
    """Build an example per segment and participant. The offset window shuffles lengths, not text."""
    segments = materialize(
        _collect_segment_messages(_with_segments(messages, max_turns))
    )
    participants = _build_lookup_table(
        segments.select("conversation", _explode_perspectives()).distinct()
    )
    examples = _render_examples(segments.join(participants, "conversation"), template)
    join_keys = ["conversation", "perspective", "segment"]
    offset_window = Window.partitionBy("conversation", "perspective").orderBy("segment")
    lengths = examples.select(*join_keys, F.length("text").alias("length"))
    offset = F.sum("length").over(offset_window) - F.col("length")
    return examples.join(
        _build_lookup_table(lengths.select(*join_keys, offset.alias("offset"))),
        join_keys,
    )


def _with_segments(messages: DataFrame, max_turns: int) -> DataFrame:
    """Deduplicate messages and assign each a ``segment`` based on its rank in the conversation.

    Messages are ranked within range partitions, then offset by the counts of preceding partitions.
    The partitions are materialized because range bounds are sampled and must match in both steps.
    """
    partitioned = messages.distinct().repartitionByRange("conversation", "message")
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    keys = ["conversation", "block"]
    running_count = F.sum("count").over(
        Window.partitionBy("conversation").orderBy("block")
    )
    block_offsets = (
        blocks.groupBy(*keys)
        .count()
        .select(*keys, (running_count - F.col("count")).alias("earlier"))
    )
    local_rank = F.row_number().over(Window.partitionBy(*keys).orderBy("message")) - 1
    ranked = blocks.withColumn("place", local_rank).join(
        _build_lookup_table(block_offsets), keys
    )
    return ranked.withColumn("segment", F.expr(f"(earlier + place) div {max_turns}"))


def _collect_segment_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = F.sort_array(F.collect_set("message"))
    return messages.groupBy("conversation", "segment").agg(
        sorted_messages.alias("messages")
    )


def _explode_perspectives() -> Column:
    speakers = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)
    return F.explode(speakers).alias("perspective")


def _build_lookup_table(df: DataFrame) -> DataFrame:
    return materialize_lookup(df, F.octet_length(F.to_json(F.struct(*df.columns))))


def _render_examples(segments: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each row's ``messages`` with its ``perspective`` as the assistant."""
    rendered = F.transform(
        "messages", lambda message: _render_message(message, template)
    )
    return segments.withColumn("rendered", rendered).select(
        "conversation",
        "segment",
        "perspective",
        F.size("rendered").alias("n_messages"),
        F.concat_ws("", "rendered.text").alias("text"),
        _compute_loss_spans(F.col("rendered")).alias("loss_spans"),
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    """Return a message's rendered text and, for assistant messages, the start of its loss span."""
    is_assistant = message.speaker == F.col("perspective")
    name = template.defused(F.regexp_replace(message.speaker, r"\s", "_"))
    role = (
        F.when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    header = F.concat(F.lit(template.opening), role, F.lit("\n"))
    text = F.concat(
        header, template.defused(message.text), F.lit(f"{template.closing}\n")
    )
    return F.struct(
        text.alias("text"), F.when(is_assistant, F.length(header)).alias("loss_start")
    )


def _compute_loss_spans(rendered: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        end = acc.done + F.length(message.text)
        span = F.struct(
            (acc.done + message.loss_start).alias("start"), (end - 1).alias("end")
        )
        spans = F.when(message.loss_start.isNotNull(), F.array_append(acc.spans, span))
        return F.struct(end.alias("done"), F.coalesce(spans, acc.spans).alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_value = F.struct(F.lit(0).alias("done"), empty_spans.alias("spans"))
    return F.aggregate(rendered, initial_value, accumulate_spans).getField("spans")
