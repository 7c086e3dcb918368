"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.store import stored
from starloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 1024
GOLDEN = Decimal("0.618033988749894848204587")
CHUNK = 1 << 16
CELLS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    The targets share ``share`` times all words by weight, no source above
    ``most`` times its size.  What a full source leaves goes to the others by
    weight.  In the order of size by weight the full sources come first, so one
    running sum finds the level that the others reach.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    cycle = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = (sizes.withColumn("weight", cycle).withColumn("cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("room", F.col("cap") / F.col("weight")))
    before = F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("cap")
    after = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / after
    rows = rows.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.least("cap", F.coalesce(reached * F.col("weight"), "cap")).alias("target"))


def golden_point(n: Column) -> Column:
    """The n-th multiple of the golden ratio, without its whole part.  Decimals keep the
    points apart up to 10**13 of them, where doubles would let them fall together."""
    return (n.cast("decimal(13,0)") * F.lit(GOLDEN) % 1).cast("double")


def schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(source, block, slot)``: the order in which the blocks of all sources are read.

    Each source owns a part of the unit interval as wide as its share of all
    blocks, and slot n goes to the source that holds the n-th multiple of the
    golden ratio.  A source's slots, ranked, take its blocks in turn; it stops
    at its target.  Among three times as many points as there are blocks each
    stretch of the width of one block holds a point, so every source gets all
    its slots.
    """
    blocks = targets.withColumn("blocks", F.ceil(F.round("target") / block_words)).where("blocks > 0")
    so_far = F.sum("blocks").over(Window.orderBy(F.col("source").asc_nulls_last()))
    total = F.sum("blocks").over(Window.partitionBy())
    owned = blocks.select("source", "blocks", ((so_far - F.col("blocks")) / total).alias("low"),
                          (so_far / total).alias("high"))
    count = blocks.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    cells = owned.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    points = spark.range(3 * count).select(F.col("id").alias("slot"), golden_point(F.col("id")).alias("x"))
    given = (points.withColumn("cell", F.floor(F.col("x") * CELLS)).join(cells, "cell")
             .where("x >= low and x < high")
             .select("source", "blocks", "slot", F.floor(F.col("slot") / CHUNK).alias("chunk")))
    per_chunk = given.groupBy("source", "chunk").count()
    earlier = F.sum("count").over(Window.partitionBy("source").orderBy("chunk")) - F.col("count")
    offsets = per_chunk.select(F.col("source").alias("s"), F.col("chunk").alias("c"), earlier.alias("earlier"))
    rank = F.row_number().over(Window.partitionBy("source", "chunk").orderBy("slot"))
    return (given.withColumn("rank", rank)
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("chunk") == F.col("c")))
            .select("source", (F.col("rank") + F.col("earlier") - 1).alias("block"), "slot", "blocks")
            .where("block < blocks").drop("blocks"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
             block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each row, and every piece of it in reading order.

    The first frame has ``(row, doc_id, source, size, source_size, target)`` per
    row of ``docs``, the second ``(row, copy, low, high, slot, at)``: words low to
    high of that row, read at that slot, in the slot by ``at``.  Sizes are in words.

    Each source's rows are laid end to end in an order shuffled by checksum, and
    again for a second pass, and cut into blocks of ``block_words``.  Positions
    come from sums per slice of the shuffled order, so a source that holds most
    rows is still spread out.

    Rows of null or empty texts have size 0 and are never read.  Null is a source
    of its own, the last.  Repeated rows count each.
    """
    spark = docs.sparkSession
    mixing = F.xxhash64(F.col(id_col), F.lit("shuffled"))
    sized = stored(spark, docs.select(
        F.xxhash64(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        mixing.alias("place")).withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = stored(spark, source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                           weights, share, most), "targets")

    part = F.shiftrightunsigned("place", 52)
    slices = sized.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    start = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    slices = slices.select(F.col("source").alias("s"), F.col("part").alias("p"), start.alias("start"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place", "row")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    placed = (sized.withColumn("part", part).withColumn("inside", inside)
              .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .withColumn("at", F.col("start") + F.col("inside")).drop("s", "p", "start", "inside", "part"))
    goals = targets.select(F.col("source").alias("s"), "source_size", "target")
    placed = placed.join(goals, F.col("source").eqNullSafe(F.col("s"))).drop("s")

    copies = (placed.where("size > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("begin", F.col("at") + F.col("copy") * F.col("source_size"))
              .withColumn("end", F.least(F.col("begin") + F.col("size"), F.round("target").cast("long")))
              .where("begin < end")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / block_words),
                                                        F.floor((F.col("end") - 1) / block_words)))))
    low = F.greatest("begin", F.col("block") * block_words) - F.col("begin")
    high = F.least("end", (F.col("block") + 1) * block_words) - F.col("begin")
    slots = schedule(spark, targets, block_words).select(F.col("source").alias("s"), F.col("block").alias("b"), "slot")
    pieces = (copies.join(slots, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
              .select("row", "key", "copy", low.alias("low"), high.alias("high"), "slot", (F.col("begin") + low).alias("at")))
    return placed.select("row", "doc_id", "source", "size", "source_size", "target"), pieces


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  **options) -> DataFrame:
    """The mix as documents: a row, with all its columns, for each time that it is read,
    sorted by the slot in which its reading starts.

    The document at which a source reaches its target is cut after the last word
    taken.  Options are those of ``plan_mix``.
    """
    _, pieces = plan_mix(docs, id_col, text_col, source_col, **options)
    taken = pieces.groupBy("key", "row", "copy").agg(
        F.max("high").alias("high"), F.min(F.struct("slot", "at")).alias("start")).select(
        F.col("key").alias("mix_key"), F.col("high").alias("mix_words"), F.col("start").alias("mix_start"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        F.xxhash64(id_col, text_col).alias("mix_key")).dropDuplicates(["mix_key"])
    text = F.col("doc").getField(text_col)
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.regexp_count(text, F.lit(WORD)) <= F.col("mix_words"), text).otherwise(
        F.array_join(F.slice(words, F.lit(1), F.col("mix_words").cast("int")), ""))
    return keyed.join(taken, "mix_key").orderBy("mix_start").select(
        *[(cut if c == text_col else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes, repeats counted, and
    the slot in which it is first read."""
    rows, pieces = plan_mix(read_table(spark, root, "documents"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("high") - F.col("low")).alias("taken"),
                                      F.min("slot").alias("first_slot"))
    return rows.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source",
        "first_slot")
