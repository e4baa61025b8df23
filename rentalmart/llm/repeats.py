"""Find long passages that repeat across documents, with a sparse suffix array.

Of all suffixes of the texts, only those are kept that start at a minimiser: the
word group with the smallest hash among its neighbours. The choice depends on
nearby words alone, so a repeated passage has suffixes kept at the same places
in every text. Suffixes are brought together by their first words; each is
compared with the first of its equals, and the matches found along one pair of
texts are joined and extended left and right, word by word.

Where such a match ends, another text may go on alike. The passages that reach
beyond an end, at most ``NEIGHBOURS`` - 1 on each side, are therefore brought
together in the same way, so that none is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.llm.batches import map_slices
from rentalmart.llm.shingles import window_hashes, word_hashes
from rentalmart.llm.work import WorkFolder

PASSAGE_WORDS = 50
GROUP_WORDS = 4
NEIGHBOURS = 16
REACH = NEIGHBOURS - 1  # most words of a passage before its first minimiser
START_WORDS = PASSAGE_WORDS - REACH


def minimisers(words: np.ndarray) -> np.ndarray:
    """Positions of the word groups that are the smallest of some ``NEIGHBOURS`` in a row; the first at a tie."""
    groups = window_hashes(words, GROUP_WORDS)
    if len(groups) < NEIGHBOURS:
        return np.array([], np.int64)
    return np.unique(np.lib.stride_tricks.sliding_window_view(groups, NEIGHBOURS).argmin(axis=1)
                     + np.arange(len(groups) - NEIGHBOURS + 1))


def _suffixes(docs: DataFrame) -> DataFrame:
    """``start`` (hash of a suffix's first words), ``doc_id`` and ``at``, its first word."""
    def make():
        def work(rows):
            starts, at = [np.array([], np.uint64)], [np.array([], np.int64)]
            for text in rows["text"]:
                words = word_hashes(text or "")[0]
                hashes = window_hashes(words, START_WORDS)
                kept = minimisers(words) if len(words) >= PASSAGE_WORDS else np.array([], np.int64)
                at.append(kept[kept < len(hashes)])
                starts.append(hashes[at[-1]])
            return {"start": np.concatenate(starts).view(np.int64),
                    "doc_id": np.repeat(np.array(rows["doc_id"], np.int64), [len(x) for x in at[1:]]),
                    "at": np.concatenate(at)}
        return work

    return map_slices(docs.select("doc_id", "text"), "start long, doc_id long, at int", make)


def _first_places(starts: DataFrame) -> DataFrame:
    """The first place of every ``start`` that several texts have."""
    return (starts.groupBy("start").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("_last"))
            .filter("first.doc_id < _last")
            .select("start", F.col("first.doc_id").alias("first_doc_id"), F.col("first.at").alias("first_at")))


def _matches(starts: DataFrame, firsts: DataFrame, size: int) -> DataFrame:
    """Runs of places that follow one another in the first text too; ``start`` stands for the ``size`` words from one on.

    Returns ``doc_id``, ``first_doc_id``, the words ``begin`` to ``end`` of the
    match and ``shift``, what to add for their place in the first text. That may
    be the same text, further on. ``firsts`` should be a written table: a join
    with it can then be split where very many texts share a start.
    """
    along = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("at")
    paired = (starts.join(firsts, "start").filter("doc_id > first_doc_id or at > first_at")
              .withColumn("shift", F.col("first_at") - F.col("at")))
    apart = F.coalesce(F.col("at") - F.lag("at").over(along) > size, F.lit(True))
    return (paired.withColumn("_run", apart.cast("int")).withColumn("_run", F.sum("_run").over(along))
            .groupBy("doc_id", "first_doc_id", "shift", "_run")
            .agg(F.min("at").alias("begin"), (F.max("at") + size).alias("end")).drop("_run"))


def _surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Hashes of the words before ``begin`` and from ``end`` on, as many as a match can be extended by.

    Where ``own`` is true, ``left`` and ``right`` have the hashes of the
    passages that begin before ``begin`` or end after ``end`` by no more than that.
    """
    wanted = places.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end", "own")).alias("places"))

    def make():
        def work(rows):
            out = {name: [] for name in ("doc_id", "begin", "end", "own", "before", "after", "left", "right")}
            for doc_id, text, places in zip(rows["doc_id"], rows["text"], rows["places"], strict=True):
                words = word_hashes(text)[0]
                passages = window_hashes(words, PASSAGE_WORDS)
                for begin, end, own in ((x["begin"], x["end"], x["own"]) for x in places):
                    values = (doc_id, begin, end, own, words[max(0, begin - REACH):begin].tobytes(),
                              words[end:end + REACH].tobytes(),
                              passages[max(0, begin - REACH):begin].tobytes() if own else None,
                              passages[_first_beyond(end):end + REACH + 1 - PASSAGE_WORDS].tobytes() if own else None)
                    for name, value in zip(out, values, strict=True):
                        out[name].append(value)
            return out
        return work

    texts = docs.select("doc_id", "text").filter("text is not null").join(wanted, "doc_id")
    return map_slices(texts, "doc_id long, begin int, end int, own boolean, before binary, after binary, left binary, "
                             "right binary", make)


def _first_beyond(end: int) -> int:
    """Where the first passage begins that ends after ``end``."""
    return max(0, end + 1 - PASSAGE_WORDS)


def _passages_beyond(row: dict, before: int, after: int) -> dict[int, int]:
    """Hashes, by first word, of the passages that a match extended by so many words doesn't hold."""
    left, right = (np.frombuffer(row[name], np.int64).tolist() for name in ("left", "right"))
    found = {at: x for at, x in enumerate(left, max(0, row["begin"] - REACH)) if at < row["begin"] - before}
    return found | {at: x for at, x in enumerate(right, _first_beyond(row["end"]))
                    if at + PASSAGE_WORDS > row["end"] + after}


def _equal_words(one: bytes, other: bytes) -> int:
    """Number of equal hashes at the start of both."""
    size = min(len(one), len(other)) // 8
    different = np.flatnonzero(np.frombuffer(one, np.uint64, size) != np.frombuffer(other, np.uint64, size))
    return int(different[0]) if len(different) else size


def _turned(words: bytes) -> bytes:
    return np.frombuffer(words, np.uint64)[::-1].tobytes()


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that an earlier document has too, word for word.

    Returns a row for each match with ``doc_id``, ``begin_word``, ``end_word``
    (exclusive), ``first_doc_id`` and ``first_begin_word``; "earlier" means a
    smaller ``doc_id``. Words are what ASCII white space separates, and A to Z
    count as a to z. A text without such passages, a null or an empty one gives
    no row, and repeats inside one document don't count. Of rows that repeat a
    ``doc_id``, one is read.

    The result is written under ``spark.checkpoint.dir``, as are intermediate
    tables, which are deleted.
    """
    with WorkFolder(docs.sparkSession, "repeats") as work:
        return work.keep(_found(docs, work))


def _found(docs: DataFrame, work: WorkFolder) -> DataFrame:
    suffixes = work.write(_suffixes(docs), "suffixes")
    firsts = work.write(_first_places(suffixes), "first-suffixes")
    matches = work.write(_matches(suffixes, firsts, START_WORDS), "matches")
    work.drop("suffixes", "first-suffixes")
    own = matches.select("doc_id", "begin", "end", F.lit(True).alias("own"))
    first = matches.select(F.col("first_doc_id").alias("doc_id"), (F.col("begin") + F.col("shift")).alias("begin"),
                           (F.col("end") + F.col("shift")).alias("end"), F.lit(False).alias("own"))
    around = work.write(_surroundings(docs, own.union(first).distinct()).dropDuplicates(["doc_id", "begin", "end", "own"]),
                        "surroundings")
    around_first = around.filter("not own").select(
        F.col("doc_id").alias("first_doc_id"), F.col("begin").alias("first_begin"), F.col("end").alias("first_end"),
        F.col("before").alias("first_before"), F.col("after").alias("first_after"))
    both = (matches.join(around.filter("own").drop("own"), ["doc_id", "begin", "end"])
            .withColumns({"first_begin": F.col("begin") + F.col("shift"), "first_end": F.col("end") + F.col("shift")})
            .join(around_first, ["first_doc_id", "first_begin", "first_end"]))

    def make():
        def work(columns):
            out = {name: [] for name in ("doc_id", "first_doc_id", "shift", "begin", "end", "start", "at")}
            for values in zip(*columns.values(), strict=True):
                row = dict(zip(columns, values, strict=True))
                before = _equal_words(_turned(row["before"]), _turned(row["first_before"]))
                after = _equal_words(row["after"], row["first_after"])
                beyond = _passages_beyond(row, before, after)
                for name, value in zip(out, (row["doc_id"], row["first_doc_id"], row["shift"], row["begin"] - before,
                                             row["end"] + after, beyond.values(), beyond), strict=True):
                    out[name].append(list(value) if name in ("start", "at") else value)
            return out
        return work

    extended = work.write(map_slices(both, "doc_id long, first_doc_id long, shift int, begin int, end int, "
                                           "start array<long>, at array<int>", make), "extended")
    work.drop("matches", "surroundings")
    beyond = extended.select("doc_id", F.explode(F.arrays_zip("start", "at")).alias("_one")).select(
        "doc_id", "_one.start", "_one.at")
    others = _matches(beyond, work.write(_first_places(beyond), "first-beyond"), PASSAGE_WORDS)
    return (extended.drop("start", "at").unionByName(others)
            .filter((F.col("doc_id") > F.col("first_doc_id")) & (F.col("end") - F.col("begin") >= PASSAGE_WORDS))
            .select("doc_id", F.col("begin").cast("long").alias("begin_word"), F.col("end").cast("long").alias("end_word"),
                    "first_doc_id", (F.col("begin") + F.col("shift")).cast("long").alias("first_begin_word")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut the passages out of ``text`` that an earlier document has too, and correct ``n_chars``.

    Reads and returns doc_id, text, lang, source and n_chars. Each passage stays
    in the first document that has it. A document of which nothing but white
    space would be left goes; others, null texts too, stay.
    """
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_list(F.struct("begin_word", "end_word")).alias("spans"))

    def cut(text: str, spans: list[dict]) -> str:
        _, starts, ends = word_hashes(text)
        data, parts, at = text.encode(), [], 0
        for begin, end in sorted((x["begin_word"], x["end_word"]) for x in spans):
            parts.append(data[at:max(at, starts[begin])])
            at = max(at, ends[end - 1])
        return b"".join([*parts, data[at:]]).decode()

    def make():
        def work(rows):
            spans = rows.pop("spans")
            texts = [cut(text, own) if own else text for text, own in zip(rows["text"], spans, strict=True)]
            sizes = [len(text) if own else n for text, own, n in zip(texts, spans, rows["n_chars"], strict=True)]
            kept = [i for i, own in enumerate(spans) if not own or texts[i].strip()]
            rows |= {"text": texts, "n_chars": sizes}
            return {name: [values[i] for i in kept] for name, values in rows.items()}
        return work

    joined = docs.select("doc_id", "text", "lang", "source", "n_chars").join(spans, "doc_id", "left")
    return map_slices(joined, "doc_id long, text string, lang string, source string, n_chars long", make)
