"""Whitespace tokenization with the semantics of Java's ``String.split``.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a no-break space or other Unicode space
does not split.  Splitting at every single white-space character keeps
leading and inner empty tokens; trailing empty tokens are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The white-space characters that split: space, tab, LF, VT, FF, CR.
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_tokens(text: str | Column, max_words: int) -> Column:
    """The first ``max_words`` tokens of ``text``, case and accents intact.

    ``'a  b'`` gives ``['a', '', 'b']``, ``' a'`` gives ``['', 'a']``,
    ``'a b  '`` gives ``['a', 'b']``, ``''`` gives ``['']`` and text made only
    of white space gives ``[]``.  Null gives null.
    """
    if not isinstance(max_words, int) or isinstance(max_words, bool) or max_words < 0:
        raise ValueError("max_words must be an integer of at least 0")
    c = _col(text)
    stripped = F.regexp_replace(c, WHITESPACE + r"+\z", "")
    tokens = F.slice(F.split(stripped, WHITESPACE, -1), 1, max_words)
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", F.slice(F.array(F.lit("")), 1, max_words))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(tokens)
    )


def words(text: str | Column) -> Column:
    """All non-empty tokens of ``text`` split at white space."""
    return F.filter(F.split(_col(text), WHITESPACE, -1), lambda t: t != "")


def token_counts(df: DataFrame, text: str = "description") -> DataFrame:
    """Per token: occurrences over all rows and the number of rows containing it.

    Each row's tokens are sorted once; a token counts towards ``row_count``
    where it differs from its predecessor, so the per-row cost is
    ``m log m`` for ``m`` tokens even on long texts.  The group-by combines on
    the map side, so a very common token costs one partial row per task.
    """
    ordered = df.select(F.array_sort(words(text)).alias("_toks"))
    toks = F.col("_toks")
    marked = F.transform(
        toks,
        lambda tok, i: F.struct(
            tok.alias("token"), F.coalesce(tok != F.get(toks, i - 1), F.lit(True)).alias("first_in_row")
        ),
    )
    exploded = ordered.select(F.inline(marked))
    return exploded.groupBy("token").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(F.col("first_in_row"), 1)).alias("row_count"),
    )
