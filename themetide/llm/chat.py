"""Convert email and forum threads to chat transcripts using only built-in Spark functions.

Posting order does not reflect the reply structure, so a message's parent is inferred from what it quotes. Quoted
passages are normalised, hashed and joined to the message where they first appeared. The quotes are then stripped and
the reply tree is flattened into linear threads.

No step loads a whole conversation into a single task, so conversations can be arbitrarily long.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from themetide.llm.corpus import sanitise_text, require
from themetide.operators.skew import salted_join
from themetide.sources.scratch import materialize_iteration

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*"
_QUOTED_LINE_PATTERN = r"(?md)^[ \t]*>.*\n?"
_ATTRIBUTION_PATTERN = r"(?md)^.*\b(?:wrote|writes):[ \t]*\n(?=\s*>)"

_MESSAGE_KEYS = ["conv_id", "message"]
_TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, ChatML by default. Threads longer than ``messages_per_part`` are split into parts."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    messages_per_part: int = 256

    def __post_init__(self):
        require(
            min(len(self.opening), len(self.closing)) >= 2,
            "Markers must be at least two characters long.",
        )
        require(self.messages_per_part >= 1, "messages_per_part must be at least 1.")

    def render(self, role: Column, content: Column) -> Column:
        """Render a message, escaping any embedded marker with a space so that text cannot inject a turn."""
        body = concat(role, lit("\n"), content)
        for marker in (self.opening, self.closing):
            body = replace(body, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return concat(lit(self.opening), body, lit(f"{self.closing}\n"))


def _prepare_messages(conversations: DataFrame) -> DataFrame:
    """Clean the input and add a ``message`` key that identifies a row within its conversation and sorts by turn."""
    role = coalesce("role", lit("unknown"))
    text = replace(sanitise_text("text"), lit("\r\n"), lit("\n"))
    turn = col("turn").cast("bigint")
    digest = xxhash64(turn, role, text).alias("digest")
    message_key = struct(
        turn.isNull().alias("unplaced"), turn.alias("turn"), digest
    ).alias("message")
    valid_messages = conversations.where(col("conv_id").isNotNull())
    body = regexp_replace(text, _ATTRIBUTION_PATTERN, "")
    return valid_messages.select(
        "conv_id", message_key, role.alias("role"), body.alias("text")
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Explode messages into lines and paragraphs, each with its quote ``depth``, ``length`` and ``passage`` hash.

    Lines match quotes that were trimmed, and paragraphs match quotes that were rewrapped.
    """

    def normalise_line(line: Column) -> Column:
        return trim(
            regexp_replace(
                lower(regexp_replace(line, _QUOTE_PREFIX_PATTERN, "")), r"(?U)\s+", " "
            )
        )

    def get_quote_depth(line: Column, words: Column) -> Column:
        return when(
            words != "",
            regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">")),
        ).otherwise(-1)

    def build_passage(start: Column, end: Column) -> Column:
        text = array_join(F.slice("words", start + 1, end - start), " ")
        return struct(
            get("depths", start).alias("depth"),
            length(text).alias("length"),
            xxhash64(text).alias("passage"),
        )

    def is_depth_change(index: Column) -> Column:
        return ~get("depths", index).eqNullSafe(get("depths", index - 1))

    n_paragraphs = size("breaks") - 1
    lines = transform("depths", lambda _, index: build_passage(index, index + 1))
    paragraphs = zip_with(
        F.slice("breaks", 1, n_paragraphs),
        F.slice("breaks", 2, n_paragraphs),
        build_passage,
    )
    return (
        messages.select(*_MESSAGE_KEYS, split("text", "\n").alias("lines"))
        .withColumn("words", transform("lines", normalise_line))
        .withColumn("depths", zip_with("lines", "words", get_quote_depth))
        .withColumn(
            "breaks", F.filter(sequence(lit(0), size("depths")), is_depth_change)
        )
        .select(*_MESSAGE_KEYS, inline(concat(lines, paragraphs)))
        .where(col("depth") >= 0)
    )


def _find_quoted_parents(messages: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message that quotes an earlier one, using its least nested, then longest, quote."""
    passages = materialize_iteration(_extract_passages(messages))
    join_keys = ["conv_id", "passage"]
    originals = (
        passages.where("depth = 0")
        .groupBy(*join_keys)
        .agg(F.min("message").alias("source"))
    )
    matches = salted_join(
        passages.where("depth > 0"), originals, join_keys, "message"
    ).where("source < message")
    best_match = F.max(struct(-col("depth"), "length", "source"))
    return matches.groupBy(*_MESSAGE_KEYS).agg(best_match["source"].alias("parent"))


def _find_previous_turns(messages: DataFrame) -> DataFrame:
    """Find the first message of the preceding turn for each ``turn``.

    Each window partition holds either a single block of turns or one row per block.
    """
    turns = (
        messages.where(~col("message.unplaced"))
        .groupBy("conv_id", col("message.turn").alias("turn"))
        .agg(F.min("message").alias("message"))
        .withColumn("block", expr(f"turn div {_TURNS_PER_BLOCK}"))
    )
    block_keys = ["conv_id", "block"]
    previous_block_last = (
        lag("last")
        .over(Window.partitionBy("conv_id").orderBy("block"))
        .alias("before_block")
    )
    blocks = (
        turns.groupBy(*block_keys)
        .agg(F.max("message").alias("last"))
        .select(*block_keys, previous_block_last)
    )
    previous = coalesce(
        lag("message").over(Window.partitionBy(*block_keys).orderBy("turn")),
        "before_block",
    )
    return turns.join(blocks, block_keys).select(
        "conv_id", "turn", previous.alias("previous")
    )


def _link_replies(messages: DataFrame) -> DataFrame:
    keys = materialize_iteration(messages.select(*_MESSAGE_KEYS).distinct())
    return materialize_iteration(
        keys.join(_find_quoted_parents(messages), _MESSAGE_KEYS, "left")
        .withColumn("turn", col("message.turn"))
        .join(_find_previous_turns(keys), ["conv_id", "turn"], "left")
        .select(
            *_MESSAGE_KEYS,
            coalesce("parent", "previous").alias("parent"),
            isnotnull("parent").alias("by_quote"),
        )
    )


def _compute_thread_positions(replies: DataFrame) -> DataFrame:
    """Compute each message's thread ``head`` and ``position`` by pointer jumping, doubling the distance each pass."""
    first_replies = (
        replies.where(isnotnull("parent"))
        .groupBy("conv_id", "parent")
        .agg(F.min("message"))
    )
    positions = replies.join(
        first_replies.toDF("conv_id", "follows", "message"), _MESSAGE_KEYS, "left"
    ).select(
        *_MESSAGE_KEYS,
        coalesce("follows", "message").alias("head"),
        isnotnull("follows").cast("bigint").alias("position"),
        isnull("follows").alias("done"),
    )
    positions = materialize_iteration(positions)
    while not (unresolved := positions.where(~col("done"))).isEmpty():
        ancestors = positions.toDF(
            "conv_id", "head", "next_head", "further", "next_done"
        )
        updated = unresolved.join(ancestors, ["conv_id", "head"])
        updated = updated.select(
            *_MESSAGE_KEYS, "next_head", col("position") + col("further"), "next_done"
        )
        positions = materialize_iteration(positions.where("done").union(updated))
    return positions.drop("done")


def format_threads(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format messages (``conv_id``, ``turn``, ``role``, ``text``) as transcripts, one row per thread or thread part.

    A message's parent is the earlier message in its conversation that it quotes with ``>``, falling back to a nested
    quote and then to the previous turn. The first reply continues its parent's thread, and each later reply starts a
    new thread. Every message belongs to exactly one thread.

    Returns ``conv_id``, ``thread_id``, ``part``, ``reply_to_turn`` (the turn the first message replies to), ``turns``,
    ``n_quote_links`` and ``text``, the transcript with quoted lines and their "... wrote:" attributions removed.

    Null text is treated as empty and a null role as ``unknown``. Identical rows are deduplicated. Distinct messages
    with the same turn are alternatives, ordered by hash, and the next turn replies to the first. A message with a null
    turn sorts last and gets a parent only through quotes. Rows with a null ``conv_id`` are dropped, and other columns
    are ignored.
    """
    messages = _prepare_messages(conversations)
    replies = _link_replies(messages)
    content = btrim(regexp_replace("text", _QUOTED_LINE_PATTERN, ""), lit("\n"))
    rendered = messages.select(
        *_MESSAGE_KEYS, template.render(col("role"), content).alias("rendered")
    )

    entry = struct(
        "position", "message.turn", col("parent.turn").alias("reply_to"), "rendered"
    )
    part = expr(f"position div {template.messages_per_part}").alias("part")
    return (
        rendered.dropDuplicates(_MESSAGE_KEYS)
        .join(
            replies.join(_compute_thread_positions(replies), _MESSAGE_KEYS),
            _MESSAGE_KEYS,
        )
        .groupBy("conv_id", col("head.digest").alias("thread_id"), part)
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            count_if("by_quote").alias("n_quote_links"),
        )
        .select(
            "conv_id",
            "thread_id",
            "part",
            col("entries")[0]["reply_to"].alias("reply_to_turn"),
            col("entries.turn").alias("turns"),
            "n_quote_links",
            array_join("entries.rendered", "").alias("text"),
        )
    )
