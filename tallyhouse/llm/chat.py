"""Rebuild conversations from their event logs and render them for training, all in Spark SQL.

An event has a ``conv_id``, the ``turn`` and ``message_id`` of its message, a sequence number
``seq``, a ``kind``, a ``role`` and a ``text``:

- ``start`` creates the message with its initial text.
- ``delta`` appends streamed text.
- ``edit`` replaces the text.
- ``regenerate`` resets the text, usually to an empty string.
- ``delete`` removes the message, unless a later start, edit or regenerate event restores it.

Conversations are split into parts of consecutive turns so that no conversation has to fit in a
single task. Nearly all have one part. Concatenating the parts in order yields the full text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Listed in tie-break order for events with the same sequence number.
EVENT_KINDS = ("start", "regenerate", "edit", "delta", "delete")
TURNS_PER_PART = 256
LOSS_ROLE = "assistant"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
PART_KEY = ["conv_id", "part"]
MESSAGE_KEY = [*PART_KEY, "turn", "message_id"]


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the key, ``part`` and final ``role`` and ``text`` of each non-deleted message.

    Events are applied in ``seq`` order (nulls first) regardless of arrival order, with ties broken
    by kind and then text. Duplicate events are applied once, and events with a null or unknown kind
    are ignored. Null text is treated as empty. The role is the latest non-null value, or empty if
    there is none. A message with a missing start event is rebuilt from its deltas. Null keys compare
    equal. Other columns are not read.
    """
    kind_rank = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    text = F.coalesce("text", F.lit(""))
    valid_events = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .withColumn("part", _part_index(turns_per_part))
        .select(
            *MESSAGE_KEY, "seq", kind_rank.alias("kind"), text.alias("text"), "role"
        )
        .repartition(*PART_KEY)
    )
    message_window = Window.partitionBy(MESSAGE_KEY).orderBy(
        "seq", "kind", "text", "role"
    )
    event = F.struct("seq", "kind", "text", "role")
    numbered_events = valid_events.withColumns(
        {
            "step": F.row_number().over(message_window),
            "is_copy": event == F.lag(event).over(message_window),
        }
    )
    is_delta, is_delete = (
        F.col("kind") == EVENT_KINDS.index(name) + 1 for name in ("delta", "delete")
    )
    last_reset_step = F.max(F.when(~is_delta, F.col("step")).otherwise(0)).over(
        Window.partitionBy(MESSAGE_KEY)
    )
    is_first_occurrence = ~F.col("is_copy").eqNullSafe(True)
    should_apply = (F.col("step") == last_reset_step) | (
        (F.col("step") > last_reset_step) & is_first_occurrence
    )
    # Collect only events from the last reset onward, so superseded text uses no memory.
    text_chunks = F.collect_list(F.when(F.col("counts"), F.struct("step", "text")))
    latest_role = F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step")))
    return (
        numbered_events.withColumn("counts", should_apply)
        .groupBy(MESSAGE_KEY)
        .agg(
            F.coalesce(latest_role, F.lit("")).alias("role"),
            F.array_join(F.sort_array(text_chunks)["text"], "").alias("text"),
            F.bool_or(F.col("counts") & is_delete).alias("is_deleted"),
        )
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def render_chat_template(
    messages: DataFrame, *, learn_turn_end: bool = False
) -> DataFrame:
    """Render replayed messages as ``text`` and ``loss_spans`` per ``conv_id`` and ``part``.

    Each turn consists of ``<|im_start|>``, the role, a newline, the escaped text, ``<|im_end|>``
    and a newline. Turns are sorted by ``turn`` (nulls last), with ties broken by role and text.
    Loss spans hold the ``start`` and ``end`` code point offsets of each assistant message,
    including its end marker if ``learn_turn_end`` is set.
    """
    sort_keys = [F.col("turn").isNull().alias("is_late"), "turn", "role", "text"]
    turns = F.transform(
        F.sort_array(F.collect_list(F.struct(*sort_keys))),
        lambda message: F.struct(
            F.concat(
                F.lit(TURN_START), F.url_encode(message["role"]), F.lit("\n")
            ).alias("head"),
            escape(message["text"]).alias("body"),
            (message["role"] == LOSS_ROLE).alias("is_learned"),
        ),
    )
    suffix = f"{TURN_END}\n"

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.struct(
            start.alias("start"), (end + len(TURN_END) * learn_turn_end).alias("end")
        )
        spans = F.when(turn["is_learned"], F.array_append(acc["spans"], span))
        return F.struct(
            (end + len(suffix)).alias("position"),
            F.coalesce(spans, acc["spans"]).alias("spans"),
        )

    initial_state = F.struct(F.lit(0), F.array()).cast(
        "struct<position: int, spans: array<struct<start: int, end: int>>>"
    )
    rendered_turns = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit(suffix))
    )
    return (
        messages.groupBy(PART_KEY)
        .agg(turns.alias("turns"))
        .select(
            *PART_KEY,
            F.array_join(rendered_turns, "").alias("text"),
            F.aggregate("turns", initial_state, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )
    )


def format_chats(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    *,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Replay events and render them in a single shuffle. Parts with no messages are omitted."""
    return render_chat_template(
        replay_events(events, turns_per_part), learn_turn_end=learn_turn_end
    )


def find_single_part_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` and ``part`` of conversations that have exactly one part.

    Only ``conv_id`` and ``turn`` are read, and conversations with a null in either are excluded.
    Joining the result to formatted parts identifies complete conversations without shuffling text.
    """
    part = _part_index(turns_per_part)
    is_one_part = (F.min(part) == F.max(part)) & (F.count(part) == F.count("*"))
    return (
        events.filter(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(F.min(part).alias("part"), is_one_part.alias("is_one_part"))
        .filter("is_one_part")
        .select(*PART_KEY)
    )


def escape(text: Column) -> Column:
    """Escape each ``<|`` by inserting a backslash. Already escaped sequences get one more."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(text: Column) -> Column:
    """Parse a rendered conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (F.split(turn, "\n", 2)[index] for index in (0, 1))
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E\n"), ""), parse_turn
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by a rendered conversation's loss spans."""

    def extract_span(span: Column) -> Column:
        return unescape(text.substr(span["start"] + 1, span["end"] - span["start"]))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def _part_index(turns_per_part: int) -> Column:
    return F.floor(F.col("turn") / turns_per_part)
