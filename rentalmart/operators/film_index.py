"""Search of the catalogue by several words, best matches first, through a stored word index.

The index has a row for each word of each film. A search reads the rows of its
own words only, which are sorted by word, and no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SATURATION, LENGTH_WEIGHT = 1.2, 0.75  # of the Okapi BM25 weights
RESULTS = 10


def _words(text):
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)


class FilmIndex:
    """A word index of films under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def build(cls, film: DataFrame, root: str) -> FilmIndex:
        """Write the index of the titles and descriptions of ``film`` to the new folder ``root``."""
        spark = film.sparkSession
        texts = film.select("film_id", "title", _words(F.concat_ws(" ", "title", "description")).alias("words"))
        (texts.select("film_id", F.size("words").alias("length"), F.explode("words").alias("word"))
         .groupBy("word", "film_id", "length").agg(F.count(F.lit(1)).alias("times"))
         .repartitionByRange("word", "film_id").sortWithinPartitions("word", "film_id").write.parquet(f"{root}/words"))
        texts.select("film_id", "title", F.size("words").alias("length")).write.parquet(f"{root}/films")
        return cls(spark, root)

    def search(self, searches: list[str], count: int = RESULTS) -> DataFrame:
        """The ``count`` best films for each text: (search, rank, film_id, title, score), the lower film_id first on ties.

        A film's score adds up, over the different words of the search that it holds, how rare the word is among films
        and how often it comes in this one, less in long texts.
        """
        asked = self.spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string").select(
            "search", F.explode(F.array_distinct(_words("search"))).alias("word"))
        films = self.spark.read.parquet(f"{self.root}/films")
        all_films = films.agg(F.count(F.lit(1)).alias("films"), F.avg("length").alias("mean_length"))
        wanted = [row.word for row in asked.select("word").distinct().collect()]
        held = self.spark.read.parquet(f"{self.root}/words").where(F.col("word").isin(wanted))
        known = held.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
        rarity = F.log(1 + (F.col("films") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
        damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
        weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
        scored = (held.join(F.broadcast(known), "word").join(F.broadcast(all_films)).join(F.broadcast(asked), "word")
                  .groupBy("search", "film_id").agg(F.round(F.sum(weight), 6).alias("score")))
        order = Window.partitionBy("search").orderBy(F.desc("score"), "film_id")
        best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        return best.join(films.select("film_id", "title"), "film_id").select("search", "rank", "film_id", "title", "score")
