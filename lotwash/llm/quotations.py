"""Rebuild conversations from quoted replies, with built-in DataFrame functions only.

A reply quotes what it answers in lines that start with `>`, once more for every further
level. What it quotes on one level stands a level higher in its original. Hashes of lines,
paragraphs and whole levels, free of case and white space, link the two, so a reply that
quotes only a part is linked as well. Following the links up gives each message its
conversation and its place there, and the quotes can go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwash.llm.frames import durable


def _level(line: Column) -> Column:
    """How many quote marks a line starts with; blanks between them don't count."""
    return F.length(F.regexp_replace(F.regexp_extract(line, r"^(?:\s*>)+", 0), r"\s", ""))


def _written(lines: Column, level: Column | int) -> Column:
    """The text of one level without quote marks; lines of other levels leave a blank one."""
    bare = F.transform(lines, lambda line: F.when(line["level"] == level, line["bare"]).otherwise(""))
    return F.regexp_replace(F.array_join(bare, "\n"), r"^\s+|\s+$", "")


def _plain(text: Column) -> Column:
    """The text's distinct lines and paragraphs and the text as a whole, without white space."""
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, r"\n"))
    return F.filter(F.array_distinct(F.transform(parts, lambda part: F.regexp_replace(part, r"\s+", ""))), lambda part: part != "")


def _passages(lines: Column) -> Column:
    """(level, passage): a hash for every line, every paragraph and the whole of each level.

    The whole is also hashed with each passage that it answers, which tells short answers apart.
    """
    def of_level(level: Column) -> Column:
        text = F.lower(_written(lines, level))
        whole = F.regexp_replace(text, r"\s+", "")
        answered = F.when(whole != "", _plain(F.lower(_written(lines, level + 1)))).otherwise(F.array().cast("array<string>"))
        hashes = F.concat(F.transform(_plain(text), lambda part: F.xxhash64(part)), F.transform(answered, lambda part: F.xxhash64(whole, part)))
        return F.transform(hashes, lambda passage: F.struct(level.alias("level"), passage.alias("passage")))

    return F.flatten(F.transform(F.array_distinct(F.transform(lines, lambda line: line["level"])), of_level))


def _keyed(messages: DataFrame, group: str, order: str, text: str) -> DataFrame:
    """Every row with a key `message` of its own and its place `at` in the group, null orders last."""
    rows = messages.select(F.col(group).alias("group"), F.col(order).alias("turn"), F.col(text).alias("text")).withColumn("digest", F.xxhash64("text"))
    equal = Window.partitionBy("group", "turn", "digest").orderBy("digest")
    return (rows.withColumn("copy", F.row_number().over(equal)).withColumn("message", F.xxhash64("group", F.col("turn").isNull(), "turn", "digest", "copy"))
            .withColumn("at", F.struct(F.col("turn").isNull().alias("last"), "turn", "digest", "copy", "message")))


def _originals(read: DataFrame) -> DataFrame:
    """(message, original): the earlier message that each reply quotes, as its place `at`.

    The nearest quoted level that an earlier message wrote itself decides; of several such
    messages, the one that shares most passages with the reply, and the latest of equals.
    To stay linear in the messages, only the latest writer of each quoted passage is
    compared: an earlier one is missed if every passage it shares was written again since.
    """
    held = read.select("group", "message", "at", F.inline("passages"))
    quoted = held.where("level > 0")
    asked = (quoted.withColumn("up", F.lit(1)).withColumn("level", F.col("level") - 1)
             .union(quoted.where("level > 1").withColumn("up", F.col("level")).withColumn("level", F.lit(0))))
    before = Window.partitionBy("group", "passage").orderBy("at", F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    written = held.where("level = 0").withColumn("up", F.lit(0))
    found = (written.union(asked.where("level = 0")).withColumn("original", F.last(F.when(F.col("up") == 0, F.col("at")), ignorenulls=True).over(before))
             .where("up > 0 and original is not null").select("message", "up", "original").distinct())
    shared = (found.join(asked.select("message", "up", "level", "passage"), ["message", "up"])
              .join(held.select(F.col("message").alias("writer"), F.col("level").alias("at_level"), F.col("passage").alias("same")),
                    F.expr("original.message = writer and level = at_level and passage = same"))
              .groupBy("message", "up", "original").count())
    return shared.groupBy("message").agg(F.max(F.struct(-F.col("up"), "count", "original"))["original"].alias("original"))


def link_replies(messages: DataFrame, group: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """(group, order, message, reply_to, reply_to_message, opening, opening_message, depth, quote_levels, own_text) for every row.

    group is the mailbox, list or channel in which messages quote each other, and order
    their order there; message is a key of the row's own, also where group and order repeat.
    reply_to is the earlier message of the group that this one quotes, null if there is
    none; opening is the first message of the conversation and depth the number of replies
    down to this one, so sorting by opening, depth and order gives a conversation in reply
    order. Both are given by order and by key. Messages with a null order come last in their
    group. Null and empty texts quote nothing and are quoted by nobody. An empty table gives
    an empty result; other columns are ignored.
    """
    lines = F.transform(F.split(F.coalesce(F.col("text"), F.lit("")), r"\r?\n"),
                        lambda line: F.struct(_level(line).alias("level"), F.regexp_replace(line, r"^(?:\s*>)+ ?", "").alias("bare")))
    read = durable(_keyed(messages, group, order, text).withColumn("lines", lines)
                   .select("group", "turn", "message", "at", _written(F.col("lines"), 0).alias("own_text"),
                           F.array_max(F.col("lines.level")).alias("quote_levels"), _passages(F.col("lines")).alias("passages")))
    linked = durable(read.select("message", "at").join(_originals(read), "message", "left"))

    # Every message points to one further up; doubling the distance reaches the opening.
    up = linked.select("message", F.coalesce("original", "at").alias("opening"), F.col("original").isNotNull().cast("int").alias("depth"))
    while True:
        further = durable(up.alias("m").join(up.alias("p"), F.expr("m.opening.message = p.message"))
                          .select("m.message", "p.opening", (F.col("m.depth") + F.when(F.expr("m.message = p.message"), 0).otherwise(F.col("p.depth"))).alias("depth"),
                                  F.expr("p.opening.message <> m.opening.message").alias("moved")))
        up = further.drop("moved")
        if not further.where("moved").take(1):
            break
    return (read.join(linked.select("message", "original"), "message").join(up, "message")
            .select(F.col("group").alias(group), F.col("turn").alias(order), "message", F.col("original.turn").alias("reply_to"), F.col("original.message").alias("reply_to_message"),
                    F.col("opening.turn").alias("opening"), F.col("opening.message").alias("opening_message"), "depth", "quote_levels", "own_text"))
