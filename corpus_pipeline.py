"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Every stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables,
and returns the documents it keeps, with the columns of ``docs``; the last
returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_pair import default_vocabulary, encode_and_decode
from starloom.llm.line_quality import THRESHOLD, score_quality, train_from_tables
from starloom.llm.near_duplicates import near_duplicates
from starloom.llm.repeated_passages import remove_repeated_passages
from starloom.llm.source_mix import mix_documents
from starloom.llm.store import in_written_order, stored
from starloom.sources.tables import read_table


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` in the order of ``columns``, with the character counts of their texts."""
    if "n_chars" in columns:
        size = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        docs = docs.withColumn("n_chars", size)
    return docs.select(*[F.col(f"`{c}`") for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the line classifier rejects."""
    scored = score_quality(docs, train_from_tables(spark, docs, root))
    return scored.where(F.col("quality_score") >= THRESHOLD).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and repeated rows once."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").distinct()


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    left = remove_repeated_passages(docs)
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return with_text(left.select("doc.*", text.alias("text")), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target shares."""
    return with_text(mix_documents(docs), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to, in the order of the mix."""
    coded = encode_and_decode(in_written_order(docs), default_vocabulary())
    return coded.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
