"""Tokens, sentences and white space, defined once for embedders and judges."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagelab.functions.scalars import as_column, coalesce_empty_array, coalesce_zero

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_END_PATTERN = r"[.!?\n]"

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches once per sentence: from its first letter or number to its end.
_SENTENCE_PATTERN = r"[\p{L}\p{N}][^.!?\n]*+"
_PYTHON_TOKEN = re.compile(r"[^\W_]+")


def tokens(text: Column | str) -> Column:
    """The runs of letters and numbers in the lower-cased text; null for null."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def tokenize(text: str) -> list[str]:
    """:func:`tokens` for code that runs inside a task."""
    return _PYTHON_TOKEN.findall(text.lower())


def matches_tokens(text: Column | str, words: list[str]) -> Column:
    """Whether the text's tokens are exactly ``words``, which is decided at the first one that differs."""
    gap = r"[^\p{L}\p{N}]"
    return F.lower(text).rlike(rf"\A{gap}*+" + f"{gap}++".join(words) + rf"{gap}*+\z")


def sentence_tokens(text: Column | str) -> Column:
    """The tokens of each sentence. A stretch without a token is not a sentence; null has none."""
    stretches = F.transform(F.split(text, SENTENCE_END_PATTERN), tokens)
    return coalesce_empty_array(F.filter(stretches, lambda words: F.size(words) > 0))


def sentence_count(text: Column | str) -> Column:
    """The number of sentences that :func:`sentence_tokens` finds, without building them."""
    return coalesce_zero(
        F.array_size(F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0))
    )


def has_content(text: Column | str) -> Column:
    """Whether the text holds anything other than white space; false for null."""
    return F.coalesce(as_column(text).rlike(f"[^{WHITE_SPACE}]"), F.lit(False))


def text_digest(text: Column | str) -> Column:
    """A 32-byte join key that stands for the exact text; null for null."""
    return F.unhex(F.sha2(text, 256))
