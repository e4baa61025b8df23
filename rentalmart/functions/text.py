"""Text rules of the rental application, as Spark column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sort and comparison locale of the rental database: Spanish.
COLLATION = "es"

# A word for capitalisation is a run of letters and digits; everything else
# separates words.
_RUNS = r"([\p{L}\p{N}]+|[^\p{L}\p{N}]+)"
_WORD_START = r"^[\p{L}\p{N}]"


def initcap_words(col: Column | str) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest: ``o'NEIL mary-jane`` becomes ``O'Neil Mary-Jane``.

    Spark's own ``initcap`` only splits on spaces, giving ``O'neil Mary-jane``.
    Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    capped = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(_WORD_START),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(capped, "")


def sort_key(col: Column | str) -> Column:
    """The column under the Spanish collation, for ordering only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, COLLATION)


def contains_pattern(fragment: str) -> str:
    """LIKE pattern matching any text that contains ``fragment``.

    ``%`` and ``_`` in the fragment stay wildcards; a backslash makes the next
    ``%``, ``_`` or backslash literal. A backslash before any other character
    just stands for that character, and a trailing one for a backslash.
    """
    out = []
    i = 0
    while i < len(fragment):
        ch = fragment[i]
        if ch == "\\":
            if i + 1 == len(fragment):
                out.append("\\\\")
            elif fragment[i + 1] in "%_\\":
                out.append(fragment[i:i + 2])
            else:
                out.append(fragment[i + 1])
            i += 2
            continue
        out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"


# Pieces of a search text: a run without backslashes, a backslash with the
# character it escapes, or a backslash at the very end.
_ESCAPE_TOKENS = r"([^\\]+|\\[\s\S]|\\$)"


def contains_pattern_col(fragment: Column) -> Column:
    """Column version of :func:`contains_pattern`."""
    tokens = F.regexp_extract_all(fragment, F.lit(_ESCAPE_TOKENS), 1)
    fixed = F.transform(
        tokens,
        lambda t: F.when(t == F.lit("\\"), F.lit("\\\\"))
        .when(t.startswith("\\") & ~t.substr(F.lit(2), F.lit(1)).isin("%", "_", "\\"), t.substr(F.lit(2), F.lit(1)))
        .otherwise(t),
    )
    return F.concat(F.lit("%"), F.array_join(fixed, ""), F.lit("%"))
