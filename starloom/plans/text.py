"""Text analytics: word and line counts, tagged-token counts, a positional index.

Tokenizing is built-in (``split`` on runs of white space, empty tokens
dropped), so every step is a JVM expression followed by an ordinary grouped
count with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import tokens

# Words dropped from the title index (after positions are numbered).
STOP_WORDS = ["a", "an", "and", "at", "of", "the", "to"]

PROPER_NOUN_TAGS = ["NNP", "NNPS"]


def term_count(df: DataFrame, col: str, unit: str = "word", lowercase: bool = False) -> DataFrame:
    """Count whitespace-separated words of ``col`` (or whole values with unit='line')."""
    if unit == "line":
        return df.groupBy(F.col(col).alias("term")).agg(F.count(F.lit(1)).alias("n"))
    return (df.where(F.col(col).isNotNull())
            .select(F.explode(tokens(col, lowercase=lowercase)).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n")))


def tagged_term_count(annotated: DataFrame, tags: list[str] | None = None,
                      pos_col: str = "pos") -> DataFrame:
    """Count words whose part-of-speech tag is in ``tags``.

    ``annotated[pos_col]`` is an array of struct(result: tag, metadata:
    map<string,string> holding the token under 'word').
    """
    tags = tags or PROPER_NOUN_TAGS
    return (annotated.select(F.explode(pos_col).alias("t"))
            .where(F.col("t.result").isin(tags))
            .select(F.try_element_at(F.col("t.metadata"), F.lit("word")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def term_index(docs: DataFrame, id_col: str, text_col: str,
               stop_words: list[str] | None = None) -> DataFrame:
    """Full-text index: (term, document) with the term's ascending token positions.

    Titles are lower-cased and split; positions number the non-empty tokens
    from 0 before stop words are removed.  A document's positions list is
    bounded by its own token count.
    """
    stop = stop_words if stop_words is not None else STOP_WORDS
    exploded = (docs.select(id_col, text_col).distinct()
                .select(id_col, F.posexplode(tokens(text_col, lowercase=True)).alias("position", "term"))
                .where(~F.col("term").isin(stop)))
    return (exploded.groupBy("term", id_col)
            .agg(F.array_sort(F.collect_list(F.col("position").cast("int"))).alias("positions")))


def phrase_hits(phrases: DataFrame, phrase: str, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(phrase, id, text)`` for every document that holds the phrase's words next to
    each other and in order, case aside.

    Each phrase is looked up by its rarest pair of neighbouring words (by its word, if
    it has one), so frequent words do not gather their documents.  The few documents
    that share the pair are then compared with the whole phrase.
    """
    def indexed(df: DataFrame, col: str) -> DataFrame:
        words = tokens(col, lowercase=True)
        line = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return df.withColumn("__words", words).withColumn("__line", line).where(F.size("__words") > 0)

    pairs = F.transform(F.sequence(F.lit(0), F.size("__words") - 2),
                        lambda i: F.concat_ws(" ", F.get("__words", i), F.get("__words", i + 1)))
    pairs = F.when(F.size("__words") > 1, pairs).otherwise(F.array().cast("array<string>"))
    held = indexed(docs.select(id_col, text_col).distinct(), text_col)
    held = held.select(id_col, text_col, F.col("__line").alias("__text"),
                       F.explode(F.array_distinct(F.concat("__words", pairs))).alias("__term"))
    asked = indexed(phrases.select(phrase).distinct(), phrase)
    asked = asked.select(phrase, "__line", F.explode(F.when(F.size("__words") > 1, pairs).otherwise(F.col("__words"))).alias("__term"))
    asked_terms = asked.select("__term").distinct()
    found = held.join(asked_terms, "__term", "left_semi")
    documents = found.groupBy("__term").agg(F.count(F.lit(1)).alias("__n"))
    rarest = (asked.join(documents, "__term", "left").groupBy(phrase, "__line")
              .agg(F.min(F.struct(F.coalesce("__n", F.lit(0)).alias("n"), "__term")).alias("r"))
              .select(phrase, "__line", F.col("r.__term").alias("__term")))
    return (rarest.join(found, "__term").where(F.col("__text").contains(F.col("__line")))
            .select(phrase, id_col, text_col))
