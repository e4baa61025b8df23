"""Catalogue search by title fragment.

A film matches when its title contains the fragment, ignoring case; ``%`` and
``_`` in the fragment stay wildcards and a backslash makes the next one
literal. Each matching film gives one row per category name, or one row with
a null category when it has none. Results are ordered by title in Spanish
collation with nulls last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalmart.functions.text import contains_pattern, contains_pattern_col, sort_key
from rentalmart.sources.tables import Sources

RESULT_COLUMNS = ["film_id", "title", "description", "release_year", "category"]


def _with_categories(films: DataFrame, src: Sources) -> DataFrame:
    names = src.category.select("category_id", F.col("name").alias("category"))
    return (films.join(src.film_category.select("film_id", "category_id"), "film_id", "left")
            .join(names, "category_id", "left")
            .select(*RESULT_COLUMNS)
            .dropDuplicates(["film_id", "category"]))


def search_films(src: Sources, title: str | None = None) -> DataFrame:
    """Films whose title contains ``title`` (all films when None), one row per category."""
    films = src.film.select("film_id", "title", "description", "release_year")
    if title is not None:
        films = films.where(F.col("title").ilike(contains_pattern(title)))
    return _with_categories(films, src).orderBy(sort_key("title").asc_nulls_last())


def register_search_function(spark: SparkSession, src: Sources, name: str = "search_films") -> str:
    """Register ``name(title STRING)`` as a SQL table function over the catalogue.

    It filters and sorts the temporary view ``<name>_catalogue``, which holds
    every film with its categories. Returns the function name.
    """
    catalogue = _with_categories(src.film.select("film_id", "title", "description", "release_year"), src)
    catalogue.createOrReplaceTempView(f"{name}_catalogue")
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in catalogue.schema)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(q STRING) RETURNS TABLE ({columns})
        RETURN SELECT * FROM {name}_catalogue WHERE q IS NULL OR title ILIKE {_sql_pattern('q')}
        ORDER BY collate(title, 'es') NULLS LAST
    """)
    return name


def _sql_pattern(arg: str) -> str:
    """SQL text of :func:`contains_pattern_col` applied to the argument ``arg``."""
    tokens = f"regexp_extract_all({arg}, '([^\\\\\\\\]+|\\\\\\\\[\\\\s\\\\S]|\\\\\\\\$)', 1)"
    fixed = (f"transform({tokens}, t -> CASE WHEN t = '\\\\' THEN '\\\\\\\\' "
             f"WHEN startswith(t, '\\\\') AND substr(t, 2, 1) NOT IN ('%', '_', '\\\\') "
             f"THEN substr(t, 2, 1) ELSE t END)")
    return f"concat('%', array_join({fixed}, ''), '%')"


# -------------------------------------------------------------- many searches at once

GRAM = 3


def _pieces(text, n):
    """All substrings of length ``n`` of ``text``; empty when the text is shorter."""
    n = n if not isinstance(n, int) else F.lit(n)
    count = F.length(text) - n + 1
    return F.when(count >= 1, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
                                          lambda i: text.substr(i, n))
                  ).otherwise(F.array().cast("array<string>"))


# Pieces of a search text: an escaped character, a trailing backslash, a
# wildcard, or a run of ordinary characters.
_SEARCH_TOKENS = r"(\\[\s\S]|\\$|[%_]|[^%_\\]+)"


def literal_runs(q):
    """Lower-cased runs of literal characters of a search text, split at wildcards."""
    tokens = F.regexp_extract_all(q, F.lit(_SEARCH_TOKENS), 1)
    literal = F.transform(tokens, lambda t: F.when(t.isin("%", "_"), F.lit("\u0000"))
                          .when(t.startswith("\\") & (F.length(t) == 2), t.substr(F.lit(2), F.lit(1)))
                          .otherwise(t))
    return F.filter(F.split(F.lower(F.array_join(literal, "")), "\u0000"), lambda r: F.length(r) > 0)


def search_films_batch(src: Sources, searches: DataFrame, q: str = "q") -> DataFrame:
    """Answer every search text in ``searches[q]`` at once: (q, film_id, title, category).

    Matching is exactly :func:`search_films`. Instead of testing every search
    against every title, each search is joined only to the titles that share
    its rarest literal piece of three characters (shorter for short texts), and
    those candidates are tested with the full pattern. A search with no literal
    character at all matches every title and is paired with every film.
    """
    qs = (searches.select(F.col(q).alias("q")).where(F.col("q").isNotNull()).distinct()
          .withColumn("pattern", contains_pattern_col(F.col("q")))
          .withColumn("runs", literal_runs(F.col("q"))))
    longest = F.coalesce(F.array_max(F.transform("runs", lambda r: F.length(r))), F.lit(0))
    qs = qs.withColumn("n", F.least(longest, F.lit(GRAM)))

    films = src.film.select("film_id", "title")
    lowered = F.lower(F.col("title"))
    index = None
    for size in range(1, GRAM + 1):
        part = films.select("film_id", F.lit(size).alias("n"),
                            F.explode(F.array_distinct(_pieces(lowered, size))).alias("piece"))
        index = part if index is None else index.unionByName(part)
    freq = index.groupBy("n", "piece").agg(F.count(F.lit(1)).alias("titles"))

    q_pieces = qs.where(F.col("n") > 0).select(
        "q", "n", F.explode(F.flatten(F.transform("runs", lambda r: _pieces(r, F.col("n"))))).alias("piece"))
    rarest = (q_pieces.join(freq, ["n", "piece"], "left")
              .withColumn("titles", F.coalesce("titles", F.lit(0)))
              .withColumn("_r", F.row_number().over(
                  Window.partitionBy("q").orderBy("titles", "piece")))
              .where(F.col("_r") == 1).select("q", "n", "piece"))
    candidates = rarest.join(index, ["n", "piece"]).select("q", "film_id")
    everything = qs.where(F.col("n") == 0).select("q")
    candidates = candidates.unionByName(everything.crossJoin(films.select("film_id")))
    matched = (candidates.join(qs.select("q", "pattern"), "q")
               .join(films, "film_id")
               .where(F.expr("title ILIKE pattern")))
    names = src.category.select("category_id", F.col("name").alias("category"))
    return (matched.select("q", "film_id", "title")
            .join(src.film_category.select("film_id", "category_id"), "film_id", "left")
            .join(names, "category_id", "left")
            .select("q", "film_id", "title", "category")
            .dropDuplicates(["q", "film_id", "category"]))
