"""Rebuild conversations from messages that quote what they answer.

Mail and forum archives often lack reply links, but replies quote: lines of the message answered
begin with ``>``, lines that it quoted itself with ``> >``, and so on. Each message is parsed into its
own words and the passages it quotes, by level. The hash of a normalised passage leads to the
message that first said it. A reply asks, in this order, for

1. a message with the words it quotes that itself answers the words quoted one level deeper, which
   tells equal short messages of different conversations apart,
2. a message with just the words it quotes,
3. a message with the longest of the quoted lines, where a quotation was shortened,
4. the same for the words quoted one level deeper, and so on, where the message answered is missing.

Following the links gives each message its conversation and its place in it. The distance to the
first message is found by doubling steps, so the number of rounds grows with the logarithm of the
longest conversation, and no conversation is ever gathered in one task.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.texts import add_text_columns
from lotline.sources.storage import checkpointed

_QUOTE = re.compile(r"(?:[ \t]*>)+[ \t]?")


def split_levels(text: str | None) -> dict[int, list[str]]:
    """Lines of a message by quote level; level 0 holds its own words."""
    levels: dict[int, list[str]] = {}
    for line in (text or "").split("\n"):
        mark = _QUOTE.match(line)
        levels.setdefault(mark[0].count(">") if mark else 0, []).append(line[mark.end() :] if mark else line)
    return levels


def passage_key(*passages: list[str]) -> int:
    """Hash of the words of some passages; case and white space don't count."""
    words = "\0".join(" ".join(" ".join(lines).lower().split()) for lines in passages)
    return xxhash.xxh64_intdigest(words.encode(), 7) - (1 << 63)


def message_keys(text: str | None) -> tuple[str, list[int], list[dict]]:
    """A message's own words, the keys it answers to, and the keys it asks for, by rank."""
    levels = split_levels(text)
    own, quoted = levels.get(0, []), levels.get(1, [])
    said = [line for line in own if line.strip()]
    offers = {passage_key(own, quoted), passage_key(own), *(passage_key([line]) for line in said)} if said else set()
    keys = []
    for level in sorted(levels.keys() - {0}):
        quoted = levels[level]
        lines = sorted({line for line in quoted if line.strip()}, key=lambda line: (-len(line), line))
        if lines:
            keys += [passage_key(quoted, levels.get(level + 1, [])), passage_key(quoted), *(passage_key([line]) for line in lines)]
    return "\n".join(own).strip(), list(offers), [{"rank": rank, "key": key} for rank, key in enumerate(keys)]


def conversation_places(links: DataFrame) -> DataFrame:
    """``row``, ``first`` (the first row of its conversation) and ``turn`` (replies since then).

    ``links`` has one entry per message: ``row`` and ``parent``, the row it answers, or null.
    """
    steps = F.when(F.col("parent").isNull(), 0).otherwise(1).cast("bigint")
    places = links.select("row", F.coalesce("parent", "row").alias("up"), steps.alias("turn"))
    known, open_places = places.where("turn = 0"), places.where("turn > 0")
    while True:  # a place is open until it points to the first message
        above = known.unionByName(open_places)
        above = above.select(F.col("row").alias("up"), F.col("up").alias("further"), F.col("turn").alias("more"))
        moved = checkpointed(open_places.join(above, "up"))
        step = moved.select("row", F.col("further").alias("up"), (F.col("turn") + F.col("more")).alias("turn"), "more")
        known = known.unionByName(step.where("more = 0").drop("more"))
        open_places = step.where("more > 0").drop("more")
        if open_places.isEmpty():
            return known.withColumnRenamed("up", "first")


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: ``conversation_id``, ``turn``, ``message_id``, ``parent_id``, ``role`` and
    ``text`` without quotations.

    ``messages`` needs ``message_id`` (of any type whose order is that of time), ``role`` and ``text``.
    Where several messages match equally well, the earliest is the original. Messages that quote nothing
    known, null and empty ones begin conversations of their own. Rows that repeat a ``message_id`` are
    messages of their own. Those without one can't be put in order: each is returned as a conversation of
    one message, whose ``conversation_id`` is null.
    """
    columns = "own string, offers array<bigint>, asks array<struct<rank:int,key:bigint>>"
    rows = messages.select("message_id", "role", "text", F.monotonically_increasing_id().alias("row"))
    parsed = checkpointed(add_text_columns(rows, "text", columns, lambda texts: list(zip(*map(message_keys, texts)))))

    # Time, then the row's number, so that messages with one id stand in a fixed order.
    placed = parsed.where(F.col("message_id").isNotNull()).withColumn("at", F.struct("message_id", "row"))
    originals = placed.select("at", F.explode("offers").alias("key")).groupBy("key").agg(F.min("at").alias("said"))
    asked = placed.select("at", F.inline("asks"))
    found = asked.join(checkpointed(originals), "key").where("said < at")
    parents = found.groupBy("at").agg(F.min(F.struct("rank", "said")).alias("best"))
    parents = parents.select(F.col("at.row").alias("row"), F.col("best.said.row").alias("parent"), F.col("best.said.message_id").alias("parent_id"))
    links = checkpointed(parsed.select("row", "message_id").join(parents, "row", "left"))
    names = links.select(F.col("row").alias("first"), F.col("message_id").alias("conversation_id"))
    places = conversation_places(links.select("row", "parent")).join(names, "first")
    return (
        parsed.join(links.drop("message_id"), "row")
        .join(places, "row")
        .select("conversation_id", "turn", "message_id", "parent_id", "role", F.col("own").alias("text"))
    )
