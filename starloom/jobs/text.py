"""Runnable text jobs over the song catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import music, text
from starloom.sources.tables import Lake


def term_index(spark: SparkSession, root: str) -> DataFrame:
    catalog = Lake(spark, root).song_catalog
    return text.term_index(catalog, "song_id", "title").select("term", "song_id", "positions")


def tagged_term_count(annotated: DataFrame) -> DataFrame:
    """Proper-noun counts over a part-of-speech annotated frame."""
    return text.tagged_term_count(annotated, text.PROPER_NOUN_TAGS)


def unmatched_title_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalog songs whose title holds a played title that the catalog lacks, as a phrase."""
    lake = Lake(spark, root)
    played = music.plays(lake.listen_log, distinct=False).select("song").distinct()
    catalog = lake.song_catalog.select("song_id", "title")
    lacking = played.join(catalog.select(F.col("title").alias("song")), "song", "left_anti")
    return text.phrase_hits(lacking, "song", catalog, "song_id", "title")
