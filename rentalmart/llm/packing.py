"""Pack tokenised documents into as few training sequences as possible.

Documents above a third of a sequence fit at most twice into one, so they are
matched greedily, the largest with the largest partner that still fits; shorter
ones then go where they leave the smallest gap. A document's place depends only
on its length, and there are no more lengths than tokens in a sequence: the
packing is planned on the number of documents of each length and then applied to
the documents as a join on length and rank.
"""

from __future__ import annotations

import base64
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.llm.batches import map_slices
from rentalmart.session import new_run_dir

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # a token of its own, numbered after those with a rank
SEPARATOR = 0
ROWS_PER_GROUP = 20_000
CACHED_WORDS = 800_000
CACHED_CHARS = 40
_WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


class ByteEncoder:
    """Byte-level BPE ids of texts, packed, with the ids of words seen before remembered.

    The split pattern never keeps white space after other characters in one
    token, so a text can be cut before each run of spaces. Texts with other
    white space are encoded whole.
    """

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end_of_text = struct.pack("<I", max(ranks.values()) + 1)
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.encoding.encode_ordinary(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_CHARS:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))
        if _OTHER_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()
        known = self.known.get
        return b"".join([known(w) or self._word(w) for w in _WORDS.findall(text)])


@lru_cache(maxsize=2)
def _encoder(ranks_path: str) -> ByteEncoder:
    return ByteEncoder(ranks_path)


def cut_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise documents, end each with a separator and cut those longer than ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``. A
    null or empty text gives one piece that holds the separator. Returns
    ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    separator = np.array([SEPARATOR], "<u4").tobytes()

    def make():
        encode = _encoder(ranks_path).encode

        def work(rows):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
                ids = encode(text or "") + separator
                total = len(ids) // 4
                starts = [0, *range(total % capacity or capacity, total, capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                    for name, value in zip(out, (doc_id, piece, start, end - start,
                                                 zlib.crc32(ids[4 * start:4 * end])), strict=True):
                        out[name].append(value)
            return out
        return work

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, piece int, start long, length long, ids_crc32 long", make)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan the sequences for ``counts`` pieces of each length.

    Returns rows (length, first rank, first sequence, offset, pieces per
    sequence): from the first rank on, the pieces of this length go to
    consecutive sequences, so many to each, starting at the offset.
    """
    left = {length: n for length, n in counts.items() if n}
    gaps: list[int] = []  # those of begun sequences, ascending
    begun: dict[int, list[tuple[tuple, int]]] = defaultdict(list)  # by gap: ((length, pieces), ...), sequences

    def put(content: tuple, sequences: int) -> None:
        gap = capacity - sum(length * n for length, n in content)
        if gap not in begun or not begun[gap]:
            insort(gaps, gap)
        begun[gap].append((content, sequences))

    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for partner in large:
            if not left[length]:
                break
            if partner > length or length + partner > capacity:
                continue
            pairs = left[length] // 2 if partner == length else min(left[length], left[partner])
            if pairs:
                left[length] -= pairs
                left[partner] -= pairs
                put(((length, 2),) if partner == length else ((length, 1), (partner, 1)), pairs)
        if left[length]:
            put(((length, 1),), left[length])
            left[length] = 0

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            content, sequences = begun[gap].pop() if at < len(gaps) else ((), left[length])
            if at < len(gaps) and not begun[gap]:
                gaps.pop(at)
            each = min(gap // length, left[length])
            filled = min(sequences, left[length] // each)
            left[length] -= filled * each
            put((*content, (length, each)), filled)
            if content and sequences > filled:
                put(content, sequences - filled)

    rows, rank, sequence = [], defaultdict(int), 0
    for content, sequences in (x for same_gap in begun.values() for x in same_gap):
        offset = 0
        for length, each in content:
            rows.append((length, rank[length], sequence, offset, each))
            rank[length] += sequences * each
            offset += length * each
        sequence += sequences
    return rows


def _ranked(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0; frequent lengths are numbered in many groups."""
    spark = pieces.sparkSession
    groups = spark.createDataFrame([(length, n // ROWS_PER_GROUP + 1) for length, n in counts.items()],
                                   "length long, _groups long")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece"), "_groups")).drop("_groups")
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    return (dealt.withColumn("_row", F.row_number().over(within) - 1)
            .join(offsets, ["length", "_group"])
            .withColumn("rank", F.col("_row") + F.col("_before")).drop("_group", "_row", "_before"))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give each piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece``, ``start``, ``length`` (1 to
    ``capacity``) and ``ids_crc32``; it is read twice and should be a written
    table. Repeated rows are packed each. Sequences have no gaps between pieces.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)

    def make():
        at = (plan[:, 0] << 48) + plan[:, 1]

        def work(rows):
            length, rank = (np.array(rows.pop(name), np.int64) for name in ("length", "rank"))
            _, first_rank, first, offset, each = plan[np.searchsorted(at, (length << 48) + rank, "right") - 1].T
            turn = rank - first_rank
            return rows | {"length": length, "sequence_id": first + turn // each,
                           "offset": offset + turn % each * length}
        return work

    return map_slices(_ranked(pieces, counts),
                      "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, "
                      "offset long", make)


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack documents; see ``cut_documents`` and ``pack_pieces``.

    The pieces are written once under ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    written = new_run_dir(spark, "pieces")
    cut_documents(docs, ranks_path, capacity).write.parquet(written)
    return pack_pieces(spark.read.parquet(written), capacity)
