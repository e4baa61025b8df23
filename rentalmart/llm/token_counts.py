"""Count the tokens of texts under a unigram language model of pieces.

A word's tokens are those of its most probable segmentation. The forward score
of a prefix is the same for every word that starts with it, so distinct words
share a trie: each node holds its prefix's best score and token count, computed
once, and the node at which a word ends has the word's count.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rentalmart.llm.batches import map_slices

WORD_START = "▁"
MAX_NODES = 400_000
ZIPF_SHIFT = 2.7
UNKNOWN_PENALTY = 10.0


def piece_scores(model_path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary.

    The vocabulary lists pieces by falling frequency and gives no
    probabilities, so the piece at rank r gets those of Zipf's law, 1 / (r + 2.7).
    """
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + ZIPF_SHIFT) for rank in range(len(pieces)))
    return {piece: -math.log((rank + ZIPF_SHIFT) * total) for rank, piece in enumerate(pieces)}


class PrefixTrie:
    """Token counts of words; a node is a prefix seen before.

    Of equally probable segmentations the one with the fewest tokens counts. A
    character outside the vocabulary costs a penalty and one token for each of
    its bytes. Beyond ``MAX_NODES`` the trie starts afresh, which bounds memory
    and changes no count.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.best = [(0.0, 0)]  # by node: log-probability, minus the number of tokens
        self.counts: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Number of tokens of a word, its start mark included."""
        known = self.counts.get(word)
        if known is not None:
            return known
        if len(self.best) > MAX_NODES:
            self._clear()
        marked, path = WORD_START + word, [0]
        for at, char in enumerate(marked, 1):
            step = (path[-1], char)
            node = self.children.get(step)
            if node is None:
                node = self.children[step] = len(self.best)
                self.best.append(self._forward(marked, at, path))
            path.append(node)
        self.counts[word] = -self.best[path[-1]][1]
        return self.counts[word]

    def _forward(self, marked: str, end: int, path: list[int]) -> tuple[float, int]:
        score, tokens = self.best[path[end - 1]]
        options = [(score + self.unknown, tokens - len(marked[end - 1].encode()))]
        for start in range(max(0, end - self.longest), end):
            own = self.scores.get(marked[start:end])
            if own is not None:
                score, tokens = self.best[path[start]]
                options.append((score + own, tokens - 1))
        return max(options)


@lru_cache(maxsize=2)
def _trie(model_path: str) -> PrefixTrie:
    return PrefixTrie(piece_scores(model_path))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Words and tokens of every text: ``doc_id``, ``n_words`` and ``n_tokens``.

    Words are what white space separates; white space itself costs nothing. A
    null or empty text has 0 of both.
    """
    def make():
        count = _trie(model_path).count

        def work(rows):
            words = [(text or "").split() for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "n_words": [len(x) for x in words],
                    "n_tokens": [sum(map(count, x)) for x in words]}
        return work

    return map_slices(docs.select("doc_id", "text"), "doc_id long, n_words long, n_tokens long", make)
