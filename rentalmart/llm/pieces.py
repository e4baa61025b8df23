"""SentencePiece encoding that maps every piece back to bytes of the source text."""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rentalmart.llm.batches import map_slices

SPACE = "▁"  # stands for a space in normalised text
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
CACHED_WORDS = 800_000
CACHED_CHARS = 40


def _char_starts(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


class PieceEncoder:
    """Encodes texts with one model and remembers the ids of words seen before.

    The model's normaliser rewrites a text by the longest matching entry of its
    character map at each place and reports the source character of every
    character written. Merges never cross a word start when no piece of the
    vocabulary holds one inside, so words can be encoded on their own.
    """

    def __init__(self, model_path: str):
        self.model = SentencePieceProcessor(model_file=model_path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.widths = np.array([1 if self.model.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.prefixed = self.model.normalize("a") == SPACE + "a"
        self.by_word = self.prefixed and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.space_id = self.model.piece_to_id(SPACE)
        self.known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.space_id]
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_CHARS:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[word] = packed
        return packed

    def _ids(self, text: str, normal: str) -> np.ndarray:
        if not self.by_word:
            return np.array(self.model.encode(text), "<u4")
        known = self.known.get
        return np.frombuffer(b"".join([known(w) or self._word(w) for w in _WORDS.findall(normal)]), "<u4")

    def _alignment(self, text: str, normal: str) -> np.ndarray:
        """Source character of each normalised character, and of the end."""
        if self.prefixed and normal == SPACE + text.replace(" ", SPACE):
            return np.concatenate(([0], np.arange(len(text) + 1)))
        return np.array(self.model.normalize(text, with_offsets=True)[1])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces and the source byte at which each piece ends.

        A piece starts where the one before it ends; the first starts at 0.
        """
        if not text:
            return np.array([], "<u4"), np.array([], "<u4")
        normal = self.model.normalize(text)
        ids = self._ids(text, normal)
        widths = self.widths[ids]
        if (ids == self.model.unk_id()).any():  # an unknown piece is as long as the text it covers
            widths = np.array([1 if self.model.is_byte(int(i)) else len(p.encode())
                               for i, p in zip(ids, self.model.encode(text, return_type=str), strict=True)])
        ends = np.cumsum(widths)
        source = np.frombuffer(text.encode(), np.uint8)
        written = _char_starts(np.frombuffer(normal.encode(), np.uint8))
        source_at = np.append(np.flatnonzero(_char_starts(source)), len(source))
        written_at = np.append(np.flatnonzero(written), len(written))
        char = np.append(np.cumsum(written) - 1, len(written_at) - 1)[np.minimum(ends, len(written))]
        inside = ends - written_at[char]  # above 0 where a character is spelt in bytes
        return ids, np.minimum(source_at[self._alignment(text, normal)[char]] + inside, len(source)).astype("<u4")


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> PieceEncoder:
    return PieceEncoder(model_path)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, with begin and end ids.

    Returns ``doc_id``, ``ids`` and ``ends``, both packed as little-endian
    unsigned 32-bit integers: piece i covers the bytes ``ends[i-1]`` to
    ``ends[i]`` of the UTF-8 text. Begin and end ids cover no bytes. A null or
    empty text has just these two ids.
    """
    def make():
        encoder = _encoder(model_path)
        begin, end = (np.array([i], "<u4").tobytes() for i in (encoder.model.bos_id(), encoder.model.eos_id()))

        def work(rows):
            ids, ends = [], []
            for text in rows["text"]:
                own_ids, own_ends = encoder.encode(text or "")
                ids.append(begin + own_ids.tobytes() + end)
                last = own_ends[-1:].tobytes() or bytes(4)
                ends.append(bytes(4) + own_ends.tobytes() + last)
            return {"doc_id": rows["doc_id"], "ids": ids, "ends": ends}
        return work

    return map_slices(docs.select("doc_id", "text"), "doc_id long, ids binary, ends binary", make)


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Turn packed ``ids`` back into text; returns ``doc_id``, ``ids``, ``ends`` and ``text``."""
    def make():
        decode = _encoder(model_path).model.decode

        def work(rows):
            return rows | {"text": [decode(np.frombuffer(x, "<u4").tolist()) for x in rows["ids"]]}
        return work

    return map_slices(encoded.select("doc_id", "ids", "ends"),
                      "doc_id long, ids binary, ends binary, text string", make)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Token count and digests of the ids, the piece ends and the decoded text of every document."""
    decoded = decode_documents(encode_documents(docs, model_path), model_path)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("ends_sha256"),
    )
