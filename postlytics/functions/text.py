"""Column expressions that cut post text into tokens, terms and hashtags.

Every function returns a native Spark Column, so it runs inside whole-stage
code generation on batch and streaming DataFrames alike. Regular expressions
are Java patterns; ``\\z`` is used instead of ``$`` because ``$`` also matches
before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a Java character class: space, tab, LF, VT, FF, CR.
ASCII_WS = r"[ \t\n\x0B\f\r]"

# A hashtag found anywhere in a text: start of text or ASCII whitespace, then
# one or more '#' and ASCII letters, digits, '_' or '-'. Group 1 keeps the '#'.
HASHTAG_SCAN = r"(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)"

# The same pattern with the '#' characters left out of the group: the first
# such group of a text is the key of the hashtag lookup table.
HASHTAG_FIRST = r"(?:^|[ \t\n\x0B\f\r])#+([A-Za-z0-9_-]+)"

# A whole token that is a hashtag.
HASHTAG_TOKEN = r"\A#+[A-Za-z0-9_-]+\z"

# Stop words removed when preparing tokens for counting (34 entries).
STOP_WORDS = (
    "a and are as at be but by for if in into is it no not of on or s such t "
    "that the their then there these they this to was will with"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_keeping_leading(text: Column, sep: str) -> Column:
    """Split like Java's ``String.split(sep)``: trailing empty tokens dropped.

    An empty text gives one empty token; a text made only of separators gives
    no token; a leading separator gives one leading empty token.
    """
    trimmed = F.regexp_replace(text, f"(?:{sep})+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, f"(?:{sep})+" if sep != " " else " ", -1))
    )


def split_space(text: Column | str) -> Column:
    """Tokens split on every single space; inner and leading empties kept."""
    return _split_keeping_leading(_col(text), " ")


def split_whitespace(text: Column | str) -> Column:
    """Tokens split on runs of ASCII whitespace; one leading empty kept."""
    return _split_keeping_leading(_col(text), ASCII_WS)


def split_fields(text: Column | str) -> Column:
    """Tab-separated fields of every line, empty ones included, without ASCII whitespace at their ends."""
    fields = F.split(_col(text), "[\t\n]", -1)
    return F.transform(fields, lambda f: F.regexp_replace(f, f"\\A{ASCII_WS}+|{ASCII_WS}+\\z", ""))


def tokenize(text: Column | str, mode: str = "space") -> Column:
    """Tokenize a text column; ``mode`` is ``space``, ``whitespace``, ``tab`` or ``terms``."""
    if mode == "space":
        return split_space(text)
    if mode == "whitespace":
        return split_whitespace(text)
    if mode == "terms":
        return terms(text)
    if mode == "tab":
        return split_fields(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}")


def normalize_text(text: Column | str) -> Column:
    """Delete line feeds and lower-case with full Unicode rules."""
    return F.lower(F.regexp_replace(_col(text), "\n", ""))


def terms(text: Column | str) -> Column:
    """Terms for TF-IDF: LF deleted, lower-cased, split on whitespace, no empties."""
    parts = F.split(normalize_text(text), ASCII_WS + "+", -1)
    return F.filter(parts, lambda x: x != "")


def extract_hashtags(text: Column | str, mode: str = "scan") -> Column:
    """Hashtags of a text.

    ``scan``: every match anywhere, with its leading '#'.
    ``token``: whole space-separated tokens that are hashtags.
    ``first``: the first match without '#', or '' when there is none.
    """
    t = _col(text)
    if mode == "scan":
        return F.regexp_extract_all(t, F.lit(HASHTAG_SCAN), 1)
    if mode == "token":
        return F.filter(split_space(t), lambda x: x.rlike(HASHTAG_TOKEN))
    if mode == "first":
        return F.regexp_extract(t, HASHTAG_FIRST, 1)
    raise ValueError(f"unknown hashtag mode {mode!r}")


def bigrams(tokens: Column | str) -> Column:
    """Adjacent token pairs of an array, as structs ``(w1, w2)``.

    The array is read several times: pass a column that holds it, not the
    expression that splits the text, or every text is split as often.
    """
    toks = _col(tokens)
    n = F.size(toks)
    pairs = F.arrays_zip(F.slice(toks, 1, n - 1).alias("w1"), F.slice(toks, 2, n - 1).alias("w2"))
    return F.when(n >= 2, pairs).otherwise(
        F.array().cast("array<struct<w1:string,w2:string>>")
    )


def strip_trailing_ascii_ws(text: Column | str) -> Column:
    """Remove trailing ASCII whitespace, keeping everything else."""
    return F.regexp_replace(_col(text), ASCII_WS + "+\\z", "")
