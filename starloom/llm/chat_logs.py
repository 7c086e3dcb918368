"""Training texts from logged chats, each conversation once and at its longest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.store import stored
from starloom.sources.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns ``(conv_id, place, role, text)`` of conversations that no other one
    continues; of equal conversations that with the smallest id stays.

    Every conversation has a rolling hash after each of its turns: the sum of two
    hashes of the turns so far, each with its place.  A conversation whose last
    hash another one passes through is a snapshot of it.  Hashes meet in counts
    and anti-joins only, so a conversation logged a million times is no burden.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("place")
    one, two = (F.sum(F.xxhash64("place", "role", "text", F.lit(seed)).cast("decimal(38,0)")).over(by_turn)
                for seed in ("one", "two"))
    last = F.count("*").over(Window.partitionBy("conv_id"))
    prefixes = turns.select("conv_id", "place", last.alias("length"), one.alias("one"), two.alias("two"))
    key = ["place", "one", "two"]
    seen = prefixes.groupBy(*key).agg(F.max("length").alias("longest"),
                                      F.min(F.when(F.col("length") == F.col("place"), F.col("conv_id"))).alias("first"))
    ends = prefixes.where("place = length")
    continued = ends.join(seen.where("longest > place").select(*key), key).select("conv_id")
    copies = ends.join(seen.select(*key, "first"), key).where("conv_id <> first").select("conv_id")
    return turns.join(continued.unionByName(copies), "conv_id", "left_anti")


def render_chats(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, text)`` per maximal conversation of ``(conv_id, turn, role, text)``.

    Turns are taken in order of ``turn``, then role and text; a null turn comes
    last.  A row that repeats another is one turn.  A null role is ``user``, a
    null text empty.  Rows without a conversation id belong to no conversation
    and are left out.  Markup inside a text is broken up, so that no text can
    pose as another turn.  Other columns are not read.
    """
    spark = conversations.sparkSession
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    turns = stored(spark, rows.withColumn("place", F.row_number().over(order)).drop("turn"), "turns")
    safe = F.replace("text", F.lit("<|"), F.lit("< |"))
    line = F.concat(F.lit(OPEN), "role", F.lit("\n"), safe, F.lit(CLOSE + "\n"))
    return (maximal_conversations(turns).groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.sort_array(F.collect_list(F.struct("place", line.alias("line")))).alias("t"))
            .select("conv_id", "n_turns", F.array_join(F.col("t.line"), "").alias("text")))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """The ``conversations`` table as training texts."""
    return render_chats(read_table(spark, root, "conversations"))
