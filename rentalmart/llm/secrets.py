"""Find credentials in texts and remove them.

One Aho-Corasick pass over a text finds the keywords that credentials start
with; a kind's pattern is then tried only where its keyword stands. Tokens that
carry a checksum count only if it is right. Runs of hex digits have no keyword
and are found by their own pattern.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.batches import map_slices

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
CHECKSUM_CHARS = 6


def checksum(body: str) -> str:
    """CRC-32 of a token's body as six base-62 digits, the form that GitHub and npm tokens end with."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(CHECKSUM_CHARS):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def _checked(match: re.Match) -> bool:
    body = match[1]
    return checksum(body[:-CHECKSUM_CHARS]) == body[-CHECKSUM_CHARS:]


# Line breaks and what surrounds them in source code, also escaped; and lines such as DEK-Info before an encrypted key.
_BREAK = r"""(?:\s|\\+[nrt]|["'+,])+"""
_HEADERS = rf"(?:{_BREAK}[A-Z][A-Za-z0-9-]*:[^\n\\]*(?=[\n\\]))*"
# The lines of a key whose end is missing; the last one may be short if the text ends there.
_CUT_OFF = rf"(?:{_BREAK}[A-Za-z0-9+/=]{{16,}})+(?:{_BREAK}[A-Za-z0-9+/=]+(?=\s*\Z))?"

# Kind: keywords in lower case, pattern from the keyword on, and what else must hold.
KINDS = {
    "assign": (("password", "passwd", "secret", "token", "api_key", "apikey"),
               re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A),
               lambda m: len(m[2]) >= 6),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": ((), re.compile(r"[0-9a-f]{24,}"), None),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
               _checked),
    "npm": (("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _checked),
    "private_key": (("-----begin ",),
                    re.compile(rf"""-----BEGIN ([A-Z ]*PRIVATE KEY(?: BLOCK)?)-----{_HEADERS}"""
                               rf"""(?:[A-Za-z0-9+/=\s\\"',]+-----END \1-----|{_CUT_OFF})"""),
                    lambda m: True),
}
BASE_KINDS = ("assign", "access", "hex")
# Such as "secret: patience": a value of plain words, not in quotes, is ordinary text.
_PLAIN_WORDS = re.compile(r"\w+\x20*[:=]\x20*[A-Z]?[a-z]+(?:[.-]+[A-Z]?[a-z]*)*")
_ASCII_LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, _, _) in KINDS.items():
        for word in words:
            found.add_word(word, (kind, len(word) - 1))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the credentials in a text, by start, then in the order of ``KINDS``.

    Matches of one kind never overlap: the leftmost wins, also if it then fails
    what else must hold.
    """
    lower = text.lower()
    if len(lower) != len(text):  # some letters grow when lowered, which would shift positions
        lower = text.translate(_ASCII_LOWER)
    hits = sorted((end - before, kind) for end, (kind, before) in _keywords().iter(lower))
    spans, reached = [m.span() + ("hex",) for m in KINDS["hex"][1].finditer(text)], dict.fromkeys(KINDS, 0)
    for start, kind in hits:
        _, pattern, holds = KINDS[kind]
        if start >= reached[kind] and (match := pattern.match(text, start)):
            reached[kind] = match.end()
            if holds(match):
                spans.append((start, match.end(), kind))
    order = list(KINDS)
    return sorted(spans, key=lambda x: (x[0], order.index(x[2])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Credentials of every text: ``doc_id`` and ``spans``, an array of (start, end, kind).

    Positions are characters, the end exclusive. A text without credentials, a
    null or an empty one has an empty array.
    """
    def make():
        def work(rows):
            return {"doc_id": rows["doc_id"],
                    "spans": [[dict(zip(("start", "end", "kind"), span, strict=True)) for span in find_spans(text or "")]
                              for text in rows["text"]]}
        return work

    return map_slices(docs.select("doc_id", "text"),
                      "doc_id long, spans array<struct<start: long, end: long, kind: string>>", make)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace credentials in ``text`` by a mark and correct ``n_chars``; overlapping ones get one mark.

    Plain words that follow a keyword, as in "The secret: patience.", stay.
    Reads and returns doc_id, text, lang, source and n_chars. Other texts, null ones too, stay as they are.
    """
    def redact(text: str | None) -> str | None:
        parts, at = [], 0
        for start, end, kind in find_spans(text or ""):
            if kind == "assign" and _PLAIN_WORDS.fullmatch(text, start, end):
                continue
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if parts else text

    def make():
        def work(rows):
            texts = [redact(text) for text in rows["text"]]
            sizes = [n if new == old else len(new)
                     for new, old, n in zip(texts, rows["text"], rows["n_chars"], strict=True)]
            return rows | {"text": texts, "n_chars": sizes}
        return work

    return map_slices(docs.select("doc_id", "text", "lang", "source", "n_chars"),
                      "doc_id long, text string, lang string, source string, n_chars long", make)


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts by kind and all spans as text, ``kind:start:end`` joined by commas, for every document."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return scan_secrets(docs).select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))).cast("binary"), 256)
        .alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
