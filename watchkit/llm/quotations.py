"""Turn messages that quote each other into reply-ordered conversations without quotes.

Quote marks at the start of a line give its level. Quoted lines are normalised
and hashed, and the hash finds the latest earlier message of the same thread that
wrote the line. The most quoted message of the shallowest level is the one
answered; of equally quoted ones the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchkit.llm.storage import stored

QUOTE_MARKS = r"^((?:[ \t]*>)+)"


def without_quotes(text: Column) -> Column:
    """A message's own lines."""
    own = F.filter(F.split(text, r"\r?\n"), lambda line: ~line.rlike(QUOTE_MARKS))
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def message_lines(messages: DataFrame) -> DataFrame:
    """Hash and quote level of every line that is not blank, and of all lines of a level together."""
    line = lambda text: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(text, QUOTE_MARKS, 1), r"[^>]", "")).alias("level"),
        F.btrim(F.lower(F.regexp_replace(F.regexp_replace(text, QUOTE_MARKS, ""), r"\s+", " "))).alias("words"),
    )
    block = lambda level: F.struct(
        level.alias("level"),
        F.array_join(F.transform(F.filter("lines", lambda x: x.level == level), lambda x: x.words), "\n").alias("words"),
    )
    lines = messages.select("conv_id", "turn", F.transform(F.split("text", r"\r?\n"), line).alias("lines"))
    lines = lines.withColumn("lines", F.filter("lines", lambda x: x.words != ""))
    blocks = F.transform(F.array_distinct("lines.level"), block)
    lines = lines.select("conv_id", "turn", F.explode(F.array_union("lines", blocks)).alias("line"))
    return lines.select("conv_id", "turn", "line.level", F.sha2("line.words", 256).alias("passage"))


def answered_messages(messages: DataFrame) -> DataFrame:
    """The message that each quoting message answers: ``conv_id, turn, parent_turn``."""
    lines = message_lines(messages.where("conv_id is not null and turn is not null"))
    before = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writer = F.max(F.when(F.col("level") == 0, F.col("turn"))).over(before)
    links = lines.withColumn("writer", writer).where("level > 0 and writer is not null")
    quotes = links.groupBy("conv_id", "turn").agg(F.collect_set(F.struct("level", "writer", "passage")).alias("quotes"))
    shallowest = F.filter("quotes", lambda q: q.level == F.array_min("quotes.level"))
    quotes = quotes.select("conv_id", "turn", shallowest.alias("quotes")).withColumn("writers", F.array_distinct("quotes.writer"))
    quotes = stored(quotes.select("conv_id", "turn", "writers", F.when(F.size("writers") > 1, F.col("quotes.passage")).alias("passages")), "quotes")
    settled = quotes.where("passages is null").select("conv_id", "turn", F.col("writers")[0].alias("parent_turn"))
    doubtful = quotes.where("passages is not null")
    if doubtful.isEmpty():
        return settled
    # A line may have been written again after the message that is answered: count all that each writer wrote.
    pairs = doubtful.select("conv_id", "turn", "passages", F.explode("writers").alias("parent_turn"))
    pairs = pairs.select("conv_id", "turn", "parent_turn", F.explode("passages").alias("passage"))
    written = lines.where("level = 0").select("conv_id", F.col("turn").alias("parent_turn"), "passage")
    votes = pairs.join(written, ["conv_id", "parent_turn", "passage"], "left_semi").groupBy("conv_id", "turn", "parent_turn").count()
    best = F.max_by("parent_turn", F.struct("count", "parent_turn"))
    return settled.union(votes.groupBy("conv_id", "turn").agg(best.alias("parent_turn")))


def reply_threads(messages: DataFrame) -> DataFrame:
    """Order messages by who answers whom, and take the quotes out.

    ``messages`` holds ``conv_id, turn, role, text``. Returns one row per
    message: ``conv_id, root_turn, depth, turn, parent_turn, role, text``;
    sorted by these columns, each conversation reads from its first message
    through the replies. A message that quotes nothing known starts a
    conversation. Null texts stay null and answer nothing; of rows with the
    same ``conv_id`` and ``turn`` each is kept; rows without either key start
    conversations of their own.
    """
    messages = messages.select("conv_id", "turn", "role", "text")
    parents = stored(answered_messages(messages), "answered_messages")
    # Follow the links upwards, twice as far in every round.
    paths = parents.select("conv_id", "turn", F.col("parent_turn").alias("root_turn"), F.lit(1).alias("depth"))
    while True:
        upper = paths.select(
            "conv_id", F.col("turn").alias("root_turn"), F.col("root_turn").alias("higher"), F.col("depth").alias("more")
        )
        joined = stored(paths.join(upper, ["conv_id", "root_turn"], "left"), "reply_paths")
        moved = joined.where("higher is not null").limit(1).count()
        paths = joined.select(
            "conv_id",
            "turn",
            F.coalesce("higher", "root_turn").alias("root_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
        if not moved:
            break
    placed = paths.join(parents, ["conv_id", "turn"])
    return messages.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id",
        F.coalesce("root_turn", "turn").alias("root_turn"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn",
        "parent_turn",
        "role",
        without_quotes(F.col("text")).alias("text"),
    )
