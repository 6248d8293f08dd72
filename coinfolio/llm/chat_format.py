"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what a chat service stored while a conversation went on: pieces of
streamed answers, edits and regenerations.  Events are partitioned by
conversation, sorted by sequence number and folded into the final message of
each turn.  The messages are then rendered between turn marks, with a loss mask
over what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_END = "</turn>\n"


def escape(text: Column) -> Column:
    """The text without ``<``, which only marks hold; ``unescape`` gives it back exactly."""
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text): the final message of each turn.

    ``events`` has ``conv_id``, ``seq`` (order in the conversation), ``turn``,
    ``kind``, ``role`` and ``text``.  A ``delta`` adds its text to the turn's
    message, an ``edit`` replaces the message by its text, and a
    ``regenerate`` empties it for the deltas that follow.  A null text adds
    nothing; the role is the last one given, or empty.  Events that were stored
    twice (equal in all these columns) count once.
    """
    told = F.array_sort(F.collect_set(F.struct(
        "seq", F.coalesce("kind", F.lit("delta")).alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))))
    # From the last event that replaced the message, all texts belong to it.
    since = F.coalesce(F.array_max(F.transform(
        F.filter("events", lambda e: e["kind"] != "delta"), lambda e: e["seq"])), F.lit(-2**63))
    role = F.transform(F.filter("events", lambda e: e["role"].isNotNull()), lambda e: e["role"])
    kept = F.filter("events", lambda e: (e["seq"] >= F.col("since")) & (e["kind"] != "regenerate"))
    return (events.repartition("conv_id").groupBy("conv_id", "turn").agg(told.alias("events"))
            .withColumn("since", since)
            .select("conv_id", "turn", F.coalesce(F.try_element_at(role, F.lit(-1)), F.lit("")).alias("role"),
                    F.array_join(F.transform(kept, lambda e: e["text"]), "").alias("text")))


def format_chats(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss): one training text for each conversation of an event log.

    Each turn, in order, is ``<turn role>text</turn>`` and a line end, with
    ``&`` and ``<`` escaped, in the role also ``>``.  ``loss``
    lists the ranges (``start``, ``length`` in code points of ``formatted``)
    that hold what the assistant said.  See ``final_messages`` for the events.
    """
    mark = F.concat(F.lit("<turn "), F.replace(escape(F.col("role")), F.lit(">"), F.lit("&gt;")), F.lit(">"))
    turns = final_messages(events).select("conv_id", "turn", "role", mark.alias("mark"), escape(F.col("text")).alias("text"))
    size = F.length("mark") + F.length("text") + len(_END)
    before = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("mark"))
    told = F.array_sort(F.collect_list(F.struct("turn", "start", "role", F.concat("mark", "text", F.lit(_END)).alias("text"),
                                                F.length("text").alias("length"))))
    return turns.groupBy("conv_id").agg(told.alias("turns")).select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == "assistant"),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) that a formatted text holds."""
    parts = F.split(formatted, _END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda part: F.struct(
        unescape(F.replace(F.regexp_extract(part, "^<turn ([^>]*)>", 1), F.lit("&gt;"), F.lit(">"))).alias("role"),
        unescape(F.substring_index(part, "<turn ", -1).substr(
            F.length(F.regexp_extract(part, "^<turn ([^>]*)>", 1)) + 2, F.length(part))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under a loss mask."""
    return F.array_join(F.transform(loss, lambda r: unescape(formatted.substr(
        (r["start"] + 1).cast("int"), r["length"].cast("int")))), "")
