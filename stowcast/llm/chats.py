"""Convert threads with quoted replies into reply-ordered chats with the quotes removed.

Messages are ``conv_id, turn, role, text``, where ``turn`` is the send order within a conversation.
Quoted passages are hashed and joined to the messages that contain them unquoted, which identifies
each message's parent. No step collects a whole conversation in a single task.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowcast.llm.groups import deduplicate_by_key
from stowcast.llm.quote_syntax import parse_message
from stowcast.llm.reply_order import depth_first_order
from stowcast.llm.tasks import map_text
from stowcast.operators.ranking import add_row_number
from stowcast.sources.scratch import materialize, materialize_by_column

# A passage's occurrences are partitioned into blocks of this many turns to spread them over tasks.
_TURNS_PER_BLOCK = 1024

_PASSAGE_TYPE = pa.struct(
    {"level": pa.int32(), "digest": pa.int64(), "size": pa.int64()}
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), "passages": pa.list_(_PASSAGE_TYPE)}
)


def _nulls_last_key(column: str, **tiebreakers: Column) -> Column:
    """Wrap a column in a struct to get a null-safe join key that sorts nulls last."""
    extra_fields = (value.alias(name) for name, value in tiebreakers.items())
    return F.struct(
        F.isnull(column).alias("absent"), F.col(column).alias("value"), *extra_fields
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Parse rows into ``chat, message, role, text, passages``, so quoted text is never shuffled."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_message(text) for text in texts.to_pylist()], _PARSED_MESSAGE_TYPE
        )

    return_type = (
        "struct<text string, passages array<struct<level int, digest long, size long>>>"
    )
    content_hash = F.xxhash64("role", F.isnull("role"), "text", F.isnull("text"))
    df = messages.select("conv_id", F.col("turn").cast("long"), "role", "text")
    return df.select(
        _nulls_last_key("conv_id").alias("chat"),
        _nulls_last_key("turn", content=content_hash).alias("message"),
        "role",
        map_text(parse_batch, return_type).alias("parsed"),
    ).select("chat", "message", "role", "parsed.*")


def _find_quote_sources(parsed: DataFrame) -> DataFrame:
    """Match each quoted passage to the latest earlier message that contains it unquoted.

    Returns ``chat, message, level, size, original``.
    """
    turn_block = F.floor(F.col("message.value") / _TURNS_PER_BLOCK)
    occurrences = parsed.select("chat", "message", F.inline("passages")).withColumn(
        "stretch", F.coalesce(turn_block, F.lit(2**62))
    )
    passage_key = ["chat", "digest"]
    is_source = (F.col("level") == 0) & ~F.col("message.absent")
    source_message = F.when(is_source, F.col("message"))

    # Sort quotes first within a turn so that a message never matches itself as the source.
    block_window = Window.partitionBy(*passage_key, "stretch").orderBy(
        "message.value", is_source
    )
    block_sources = occurrences.groupBy(*passage_key, "stretch").agg(
        F.max(source_message).alias("last")
    )
    passage_window = Window.partitionBy(*passage_key).orderBy("stretch")
    prior_sources = block_sources.select(
        *passage_key,
        "stretch",
        F.max("last")
        .over(passage_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried"),
    )
    quotes = occurrences.withColumn(
        "nearby", F.max(source_message).over(block_window)
    ).filter(F.col("level") > 0)
    linked = quotes.join(prior_sources, [*passage_key, "stretch"]).select(
        "chat",
        "message",
        "level",
        "size",
        F.coalesce("nearby", "carried").alias("original"),
    )
    return linked.filter(F.col("original").isNotNull())


def _resolve_parents(parsed: DataFrame) -> DataFrame:
    """Return ``chat, message, answers``, where ``answers`` is the parent message.

    Candidates are ranked by lowest quote level, then largest quoted size, then latest turn.
    """
    by_source = _find_quote_sources(parsed).groupBy(
        "chat", "message", "original", "level"
    )
    candidates = by_source.agg(F.sum("size").alias("size"))
    rank_key = F.struct(F.negative("level").alias("directness"), "size", "original")
    return candidates.groupBy("chat", "message").agg(
        F.max(rank_key)["original"].alias("answers")
    )


def link_replies(messages: DataFrame) -> DataFrame:
    """Return ``conv_id, position, turn, reply_to, depth, role, text`` with quotes removed.

    ``reply_to`` is the earlier turn of the same conversation that a message quotes. If that turn
    is missing, nested quotes identify the nearest known ancestor. ``position`` is the zero-based
    depth-first order of the reply tree, with siblings oldest first. Messages with no matched
    quote have depth 0 and stay in turn order.

    Duplicate rows are dropped; distinct messages with the same turn are all kept, in deterministic
    order. Null or empty text becomes an empty string, and long texts are never truncated. A null
    turn sorts last and cannot be quoted, null conv_ids form one conversation, and a null role
    stays null. Empty input gives empty output, and other columns are ignored.
    """
    message_key = ["chat", "message"]
    parsed = deduplicate_by_key(
        materialize_by_column(_parse_messages(messages)), message_key
    )
    linked = materialize(
        parsed.select(*message_key).join(_resolve_parents(parsed), message_key, "left")
    )
    ranked = add_row_number(linked, ["chat", "answers", "message"])
    numbered = ranked.withColumnRenamed("position", "node")
    parents = numbered.select(
        "chat", F.col("message").alias("answers"), F.col("node").alias("parent")
    )
    replies = numbered.join(parents, ["chat", "answers"])
    roots = numbered.filter(F.col("answers").isNull())
    nodes = materialize(replies.unionByName(roots, allowMissingColumns=True))

    order = depth_first_order(
        nodes.select(F.col("chat").alias("tree"), "node", "parent")
    )
    return parsed.join(nodes.join(order, "node"), message_key).select(
        F.col("chat.value").alias("conv_id"),
        "position",
        F.col("message.value").alias("turn"),
        F.col("answers.value").alias("reply_to"),
        "depth",
        "role",
        "text",
    )


def format_chats(linked: DataFrame, messages_per_part: int = 64) -> DataFrame:
    """Render :func:`link_replies` output as ChatML: ``conv_id, part, turns, reply_to, chat``.

    Long conversations are split into parts so that no row or task holds an entire one. Each
    message appears in exactly one part. A null role is written as ``unknown``, and control tokens
    inside a role or text are escaped so that they cannot start or end a message.
    """

    def escape_control_tokens(text: Column) -> Column:
        return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))

    role = escape_control_tokens(F.coalesce(F.col("role"), F.lit("unknown")))
    rendered = F.concat(
        F.lit("<|im_start|>"),
        role,
        F.lit("\n"),
        escape_control_tokens(F.col("text")),
        F.lit("<|im_end|>\n"),
    )
    message = F.struct("position", "turn", "reply_to", rendered.alias("rendered"))
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    parts = linked.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(message)).alias("all")
    )
    return parts.select(
        "conv_id",
        "part",
        F.col("all.turn").alias("turns"),
        F.col("all.reply_to").alias("reply_to"),
        F.array_join("all.rendered", "").alias("chat"),
    )
