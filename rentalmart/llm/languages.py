"""Identify the languages of a text as a mixture.

Each language has a model of character triples, learned from labelled texts. A
text is taken as words drawn from a mixture of languages; expectation
maximisation estimates the proportions. Starting with the strongest, languages
are added as long as the likelihood rises after a penalty for each further one.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.batches import map_slices

GRAM_BITS = 16
DOCS_PER_LANGUAGE = 3_000
SMOOTHING = 0.5
ROUNDS = 8
UNDETERMINED = "und"
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)  # odd multipliers that spread the triples


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(sys.maxunicode + 1)])


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed triple around each letter of the texts, where each word starts in them, and each word's text."""
    lowered = [(text or "").lower() for text in texts]
    chars = np.frombuffer(("\n" + "\n".join(lowered) + "\n").encode("utf-32-le"), np.uint32)
    is_letter = _letters()[chars]
    chars = np.where(is_letter, chars, 0)
    middle = np.flatnonzero(is_letter)
    mixed = (chars[middle - 1] * _MIX[0]) ^ (chars[middle] * _MIX[1]) ^ (chars[middle + 1] * _MIX[2])
    grams = (mixed * _MIX[0]) >> np.uint32(32 - GRAM_BITS)
    starts = np.flatnonzero(~is_letter[middle - 1])
    text_ends = np.cumsum([len(text) + 1 for text in lowered])
    return grams, starts, np.searchsorted(text_ends, middle[starts] - 1, "right")


def learn_languages(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Names of the languages, and the log-probability of each triple in each.

    Learns from ``text`` and ``lang`` of about ``docs_per_language`` rows of each
    language, chosen by a hash of ``doc_id``; rows without either don't count.
    """
    usable = labelled.select("doc_id", "text", "lang").filter("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    names = sorted(counts)
    table = np.zeros((1 << GRAM_BITS, len(names)))
    if not names:
        return names, table
    shares = labelled.sparkSession.createDataFrame(
        [(name, min(1.0, docs_per_language / n)) for name, n in counts.items()], "lang string, _share double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = usable.join(F.broadcast(shares), "lang").filter(chance < F.col("_share")).select("lang", "text")

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own = totals.setdefault(row["lang"], np.zeros(1 << GRAM_BITS, np.int64))
                own += np.bincount(_grams([row["text"]])[0], minlength=1 << GRAM_BITS)
        for name, own in totals.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "gram": seen, "n": own[seen]})

    grams = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for lang, gram, n in grams.collect():  # at most 2 ** GRAM_BITS rows a language
        table[gram, names.index(lang)] = n
    table += SMOOTHING
    return names, np.log(table / table.sum(axis=0)).astype(np.float32)


def _proportions(likely: np.ndarray, first: np.ndarray, words: np.ndarray, of: np.ndarray,
                 start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation for many texts at once: proportions and log-likelihoods.

    ``likely`` has the words' likelihoods by language, ``first`` each text's first word, ``words`` its number of
    words, ``of`` each word's text and ``start`` the first proportions; a language that starts at 0 stays out.
    """
    share = start
    for _ in range(ROUNDS):
        joint = likely * share[of]
        total = joint.sum(axis=1, keepdims=True)
        share = np.add.reduceat(joint / total, first) / words[:, None]
    total = (likely * share[of]).sum(axis=1)
    return share, np.add.reduceat(np.log(total), first)


def mixtures(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportion of each language in each text, all 0 where a text has no letter; and which texts are explained.

    A text is explained if its triples are likelier, each word in the language that suits it best, than triples
    drawn at random.
    """
    result, explained = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts), bool)
    grams, starts, text_of = _grams(texts)
    if not len(starts) or not table.shape[1]:
        return result, explained
    by_word = np.add.reduceat(table[grams], starts, dtype=np.float64)
    likely = np.maximum(np.exp(by_word - by_word.max(axis=1, keepdims=True)), 1e-30)
    own, first, words = np.unique(text_of, return_index=True, return_counts=True)
    of = np.repeat(np.arange(len(own)), words)
    letters = np.add.reduceat(np.diff(starts, append=len(grams)), first)
    explained[own] = np.add.reduceat(by_word.max(axis=1), first) > -letters * np.log(1 << GRAM_BITS)
    n = table.shape[1]
    share, _ = _proportions(likely, first, words, of, np.full((len(own), n), 1 / n))
    rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best_score = np.full(len(own), -np.inf)
    for size in range(1, n + 1):
        fitted, likelihood = _proportions(likely, first, words, of, (rank < size) / size)
        score = likelihood - (size - 1) * np.log(words + 1)
        better = score > best_score
        if not better.any():
            break
        result[own[better]] = fitted[better]
        likely, own, rank, words, best_score = likely[better[of]], own[better], rank[better], words[better], score[better]
        first, of = np.cumsum(words) - words, np.repeat(np.arange(len(own)), words)
    return result, explained


def identify_languages(docs: DataFrame, languages: tuple[list[str], np.ndarray]) -> DataFrame:
    """Languages of every text: ``doc_id``, ``lang_pred``, ``score``, ``languages`` and ``explained``.

    ``languages`` maps each language found to its proportion; ``lang_pred`` is
    the strongest, at equal shares the first by name, and ``score`` its
    proportion. ``explained`` is false for texts that none of the languages
    fits better than chance. A text that is null or has no letter is ``und`` with score 0, as
    are all texts if no language was learned.
    """
    names, table = languages

    def make():
        def work(rows):
            shares, explained = mixtures(rows["text"], table)
            found = [[(names[i], float(row[i])) for i in np.flatnonzero(row > 0.001)] for row in shares]
            strongest = [max(x, key=lambda y: y[1], default=(UNDETERMINED, 0.0)) for x in found]
            return {"doc_id": rows["doc_id"], "lang_pred": [x[0] for x in strongest],
                    "score": [min(1.0, x[1]) for x in strongest], "languages": found,
                    "explained": explained.tolist()}
        return work

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, lang_pred string, score double, languages map<string, double>, explained boolean",
                      make)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then identify the languages of all."""
    found = identify_languages(docs, learn_languages(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
