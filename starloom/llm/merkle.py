"""Merkle-tree fingerprints of documents, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.store import stored
from starloom.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+|[\x20\x09-\x0D]++"
# One word in four, by its hash, gets this mark in front of it.
MARK = "\u0000"
# Up to three words, then all up to the next marked one, 28 at most.
PHRASE = rf"(?:{WORD}){{1,3}}+(?:(?!{MARK})(?:{WORD})){{0,28}}+"
AFTER_LINE = r"(?<=\n)"
AFTER_BLANK_LINE = r"(?<=\n\n)"


def digits(value: Column) -> Column:
    return F.lpad(F.hex(value), 6, "0")


def phrase_leaves(text: Column) -> Column:
    """Per paragraph the hashes of its phrases.

    Phrases begin where the words say so, not at fixed places: a word put in or taken
    out changes the leaves around it, and those after it stay as they are.
    """
    def marked(word: Column) -> Column:
        return F.when(F.xxhash64(word).bitwiseAND(F.lit(3)) == 0, F.concat(F.lit(MARK), word)).otherwise(word)

    return F.transform(F.split(text, AFTER_LINE), lambda paragraph: F.transform(
        F.regexp_extract_all(F.array_join(F.transform(F.regexp_extract_all(paragraph, F.lit(WORD), F.lit(0)), marked), ""),
                             F.lit(PHRASE), F.lit(0)),
        lambda phrase: F.xxhash64(phrase).bitwiseAND(F.lit(0xFFFFFF)).cast("int")))


def fingerprint(text: Column, leaves: Column) -> Column:
    """``root;section(paragraph,...)...;leaves,...`` of a text.

    A paragraph is a line, a section ends with a blank line.  A paragraph's digest
    is the SHA-256 of its bytes, a section's that of its paragraphs' digests, the
    root that of the sections'.  Equal roots mean equal texts; below unequal
    roots, the branches that differ show where the texts do.  Below the root,
    digests are cut to eight digits.  The leaves, phrases of up to 31 words and
    about six on average, follow by paragraph, six digits each.
    """
    sections = F.transform(F.split(text, AFTER_BLANK_LINE), lambda section: F.transform(
        F.split(section, AFTER_LINE), lambda paragraph: F.sha2(paragraph, 256)))
    named = F.transform(sections, lambda paragraphs: F.struct(
        F.sha2(F.array_join(paragraphs, ""), 256).alias("digest"),
        F.array_join(F.transform(paragraphs, lambda p: F.substring(p, 1, 8)), ",").alias("below")))
    root = F.sha2(F.array_join(F.transform(named, lambda s: s["digest"]), ""), 256)
    branches = F.array_join(F.transform(named, lambda s: F.concat(
        F.substring(s["digest"], 1, 8), F.lit("("), s["below"], F.lit(")"))), "")
    return F.concat_ws(";", root, branches, F.array_join(
        F.transform(leaves, lambda p: F.array_join(F.transform(p, digits), "")), ","))


def leaf_set(leaves: Column) -> Column:
    return F.array_distinct(F.flatten(leaves))


def likeness(a: Column, b: Column) -> Column:
    """Twice the leaves in common by the leaves of both sets; 1 for two empty sets."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def next_rows(rows: DataFrame) -> DataFrame:
    """``(key, next)``: for each of the distinct ``(doc_id, key)`` the key of the row that
    follows in descending order of id, after the last that of the first.

    Rows are sorted in ranges; only the first key of each range meets the others.
    """
    spark = rows.sparkSession
    order = [F.col("doc_id").desc_nulls_last(), F.col("key")]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(spark, rows.repartitionByRange(ranges, *order).withColumn("range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("range").orderBy(*order)
    ranked = ranged.select("range", "key", F.lead("key").over(inside).alias("next"), F.row_number().over(inside).alias("n"))
    heads = ranked.where("n = 1").select("range", "key")
    along = Window.orderBy("range")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.coalesce(F.lead("key").over(along), F.first("key").over(whole)).alias("head"))
    return ranked.join(heads, "range").select("key", F.coalesce("next", "head").alias("next"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text and an edit of it, and compare both and its neighbour.

    The edit replaces the last half of a text with as many characters from the
    start of the next document, in descending order of id.  Returns ``(doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next)``.

    A null text is empty.  Rows without an id come last.  Rows that repeat both id
    and text have one neighbour in common; a single document is its own.
    Other columns are not read.
    """
    key, text = F.xxhash64(id_col, text_col).alias("key"), F.coalesce(text_col, F.lit("")).alias("text")
    texts = docs.select(key, text)
    sizes = docs.select(key, F.col(id_col).alias("doc_id"), F.floor(F.char_length(text) / 2).cast("int").alias("half"))
    sizes = stored(docs.sparkSession, sizes.distinct(), "sizes")
    follows = next_rows(sizes.select("doc_id", "key")).join(sizes, "key")
    follows = follows.select(F.col("key").alias("before"), F.col("next").alias("key"), "doc_id", "half")
    given = (texts.join(follows, "key").dropDuplicates(["before"])
             .select(F.col("before").alias("key"), "doc_id", F.substring("text", F.lit(1), F.col("half")).alias("new"),
                     leaf_set(phrase_leaves(F.col("text"))).alias("next_set")))
    size = F.char_length("text")
    kept = F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int"))
    both = (texts.join(given, "key").select("doc_id", "text", "next_set", F.concat(kept, "new").alias("edited"))
            .withColumn("leaves", phrase_leaves(F.col("text"))).withColumn("new_leaves", phrase_leaves(F.col("edited")))
            .withColumn("own_set", leaf_set(F.col("leaves"))))
    return both.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text"), F.col("leaves")).alias("fingerprint"),
        fingerprint(F.col("edited"), F.col("new_leaves")).alias("edited_fingerprint"),
        likeness(F.col("own_set"), leaf_set(F.col("new_leaves"))).alias("near_edited"),
        likeness(F.col("own_set"), F.col("next_set")).alias("near_next"))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all ``documents`` and of an edit of each."""
    return compare_with_edits(read_table(spark, root, "documents"))
