"""Rate texts by how far their characters and words diverge from ordinary text of a language.

For every language, the texts labelled with it give two references: how its
characters divide into classes, and how often its commonest words occur among
all words. A text is measured by the Jensen-Shannon distance to the nearest
reference of each sort. Short texts vary by chance and are not judged by words,
nor are texts of a language whose commonest words are too rare to tell it by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.session import new_run_dir

# A language's common words make up this share of all its words, unless that takes too many of them.
COMMON_SHARE = 0.2
MOST_COMMON_WORDS = 100
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_WORDS_TO_COMPARE = 80
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.29

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]+"
# Character classes besides white space, symbols and the rest, most of which are small letters.
_CLASSES = {"capitals": r"\p{Lu}+", "digits": r"\p{Nd}+", "marks": r"[\p{P}&&[^#*%&]]+"}


def _n_matching(text: str, pattern: str) -> Column:
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("double"), lambda total, x: total + x)


def _repeated_words(df: DataFrame, words: str, name: str) -> DataFrame:
    """Count the words in three-word windows that occur more than once in the text.

    Windows are sorted by hash with their position in the low bits; equal
    neighbours are repeats. Sorted again by position, each repeated window
    covers three words or those up to the next one.
    """
    ids, windows, repeats = "_ids", "_windows", "_repeats"
    position = F.expr(f"shiftleft(1L, length(bin(size({words})))) - 1")  # as many bits as positions need

    def same(x: Column, other: Column) -> Column:
        return x.bitwiseAND(F.bitwise_not(F.col("_mask"))) == other.bitwiseAND(F.bitwise_not(F.col("_mask")))

    def window(first: Column, at: Column) -> Column:
        hashed = F.xxhash64(first, F.get(F.col(ids), at + 1), F.get(F.col(ids), at + 2))
        return hashed.bitwiseAND(F.bitwise_not(F.col("_mask"))).bitwiseOR(at.cast("long"))

    def repeat(x: Column, at: Column) -> Column:
        before, after = F.get(F.col(windows), at - 1), F.get(F.col(windows), at + 1)
        return F.when(same(x, before) | same(x, after), x.bitwiseAND(F.col("_mask")))

    def covered(x: Column, at: Column) -> Column:
        return F.least(F.lit(3), F.coalesce(F.get(F.col(repeats), at + 1) - x, F.lit(3)))

    return (
        df.withColumn("_mask", position)
        .withColumn(ids, F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(windows, F.transform(ids, window))
        .withColumn(windows, F.sort_array(F.slice(windows, 1, F.greatest(F.size(ids) - 2, F.lit(0)))))
        .withColumn(repeats, F.sort_array(F.filter(F.transform(windows, repeat), lambda x: x.isNotNull())))
        .withColumn(name, _total(F.transform(repeats, covered)).cast("long"))
        .drop("_mask", ids, windows, repeats)
    )


def _words(text: str) -> Column:
    return F.filter(F.split(text, f"{_SPACE}+"), lambda word: word != "")


def common_words(docs: DataFrame) -> list[str]:
    """The commonest words of every labelled language, in small letters, from all its texts."""
    spark = docs.sparkSession
    written = new_run_dir(spark, "word-counts")
    labelled = docs.filter("lang is not null and text is not null")
    labelled.select("lang", F.explode(_words(F.lower("text"))).alias("word")).groupBy("lang", "word").agg(
        F.count("*").alias("n")).write.parquet(written)
    counts = spark.read.parquet(written)
    left = {row["lang"]: COMMON_SHARE * row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    first = counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$")).withColumn("place", place).filter(
        F.col("place") <= MOST_COMMON_WORDS)
    found = set()
    for row in sorted(first.collect(), key=lambda row: row["place"]):  # at most 100 rows a language
        if left[row["lang"]] > 0:
            found.add(row["word"])
            left[row["lang"]] -= row["n"]
    return sorted(found)


def describe_texts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Counts of every text, with ``doc_id`` and ``lang``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``char_counts`` by class; ``word_counts`` by word of
    ``vocabulary`` and, last, of other words. A null or empty text has 0 throughout.
    """
    places = F.array(*map(F.lit, vocabulary)).cast("array<string>")
    split = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "words", _words("text"))
    counted = _repeated_words(split, "words", "n_repeat_words")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        counted.withColumn("lines", lines)
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", _n_matching("text", _SYMBOLS).cast("long"))
        .withColumn("common", F.filter(F.transform("words", F.lower), lambda word: word.isin(vocabulary)))
        # The places of the common words, doubled, sorted with an odd mark after each place: marks are as far apart
        # as there are words between them.
        .withColumn("marked", F.sort_array(F.concat(
            F.transform("common", lambda word: (2 * F.array_position(places, word)).cast("int")),
            F.sequence(F.lit(1), F.lit(2 * len(vocabulary) + 1), F.lit(2)))))
        .withColumn("marks", F.filter(F.transform("marked", lambda x, at: F.when(x % 2 == 1, at)),
                                      lambda at: at.isNotNull()))
    )
    classes = [_n_matching("text", pattern) for pattern in _CLASSES.values()]
    known = [F.char_length("text") - F.col("word_chars"), F.col("n_symbols"), *classes]
    rest = F.char_length("text") - sum(known[1:], known[0])
    by_word = F.slice(F.transform("marks", lambda x, at: x - F.get(F.col("marks"), at - 1) - 1), 2, len(vocabulary))
    return counted.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", F.array(*[x.cast("long") for x in (*known, rest)]).alias("char_counts"),
        F.concat(by_word, F.array(F.size("words") - F.size("common"))).cast("array<long>").alias("word_counts"),
    )


def base_failed() -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def language_references(described: DataFrame, n_words: int) -> DataFrame:
    """Summed counts of each language's texts that don't fail the base rules: one row a language.

    ``n_words`` is the size of the vocabulary. The word counts are null if even a
    text without any common word would be near them.
    """
    def summed(name: str, size: int) -> Column:
        return F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(size)]).alias(f"{name}_reference")

    words = F.col("word_counts_reference")
    no_common = F.concat(F.array_repeat(F.lit(0), n_words), F.array(F.lit(1))).cast("array<long>")
    return described.filter(~base_failed() & F.col("lang").isNotNull()).groupBy("lang").agg(
        summed("char_counts", len(_CLASSES) + 3), summed("word_counts", n_words + 1)).withColumn(
        "word_counts_reference", F.when(jensen_shannon(words, no_common) > MOST_WORD_DISTANCE, words))


def jensen_shannon(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of counts, or null if one has none."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    totals = F.struct(_total(one).alias("one"), _total(other).alias("other"))
    parts = F.zip_with(one, other, lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def distance(total: Column) -> Column:
        terms = F.transform(parts, lambda x: part(x["a"] / total["one"], x["b"] / total["other"])
                            + part(x["b"] / total["other"], x["a"] / total["one"]))
        return F.when((total["one"] > 0) & (total["other"] > 0), F.sqrt(F.greatest(_total(terms) / 2, F.lit(0.0))))

    return F.get(F.transform(F.array(totals), distance), F.lit(0))


def judge_texts(docs: DataFrame) -> DataFrame:
    """Counts, distances and verdict of every text.

    ``kept`` is false where ``base_failed`` is true, or where the nearest
    reference is further than the limits. Without labelled texts there is no
    reference and the base rules decide. The counts of words and of texts are
    written once each under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    written = new_run_dir(spark, "text-counts")
    vocabulary = common_words(docs)
    describe_texts(docs, vocabulary).write.parquet(written)
    described = spark.read.parquet(written)
    references = language_references(described, len(vocabulary)).agg(F.collect_list(
        F.struct("lang", "char_counts_reference", "word_counts_reference")).alias("references"))  # one small row a language

    def nearest(name: str) -> Column:
        return F.array_min(F.transform("references", lambda x: jensen_shannon(F.col(name), x[f"{name}_reference"])))

    by_words = (F.col("n_words") >= LEAST_WORDS_TO_COMPARE) & ~F.exists(
        "references", lambda x: x["lang"].eqNullSafe(F.col("lang")) & x["word_counts_reference"].isNull())
    measured = described.join(F.broadcast(references)).withColumns({
        "base_failed": base_failed(),
        "char_distance": nearest("char_counts"),
        "word_distance": F.when(by_words, nearest("word_counts")),
    })
    near = (F.coalesce("char_distance", F.lit(0.0)) <= MOST_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MOST_WORD_DISTANCE)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", (~F.col("base_failed") & near).alias("kept"), "char_distance",
                           "word_distance")
