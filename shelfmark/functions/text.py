"""Column functions for text: flattening, tokenizing, normalising, stop words, stems, sentences.

Everything but stemming and Unicode normalisation is a built-in Spark expression.  Those
two run as Arrow-batched pandas UDFs over whole token arrays, so no per-row Python call
and no shuffle is involved.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A token reaches from the first letter or digit of a piece to its last one, or is one other character.  Pieces are
# separated by space, tab, carriage return or line feed.
TOKEN = r"[\p{L}\p{N}](?:[^ \t\r\n]*[\p{L}\p{N}])?|[^ \t\r\n]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(text: Column | str) -> Column:
    """Word and punctuation tokens: pieces between white space, with every leading and
    trailing character that is not a letter or digit split off as its own token.

    Inner '_', '-' and '.' do not split; null text gives an empty array.
    """
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TOKEN), 0)


def normalize_tokens(tokens: Column | str) -> Column:
    """Lower-case each token, remove every character that is not a Unicode letter, drop empties."""
    cleaned = F.transform(_col(tokens), lambda t: F.regexp_replace(F.lower(t), r"[^\p{L}]", ""))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def english_stop_words() -> list[str]:
    """Spark's standard English stop-word list (181 words)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def remove_stop_words(tokens: Column | str, stop_words: list[str] | None = None) -> Column:
    """Drop tokens equal to a stop word, case-insensitively; order and repeats of the rest kept.

    The stop list is a fixed, small literal set; its lower-cased form is compared with each
    lower-cased token.
    """
    words = sorted({w.lower() for w in (stop_words if stop_words is not None else english_stop_words())})
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(words) if words else t.isNotNull())


@F.pandas_udf(T.ArrayType(T.StringType()))
def stem_tokens(tokens: pd.Series) -> pd.Series:
    """Porter stem of every token, order and repeats kept (Arrow-batched)."""
    from shelfmark.functions.porter import porter_stem

    return tokens.map(lambda ts: None if ts is None else [porter_stem(t) for t in ts])


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form of each string (Arrow-batched)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def clean_tokens(text: Column | str, stop_words: bool = True, stem: bool = True) -> Column:
    """tokenize → normalize → (stop words) → (Porter stems), the text view's token chain."""
    out = normalize_tokens(tokenize(text))
    if stop_words:
        out = remove_stop_words(out)
    if stem:
        out = stem_tokens(out)
    return out


def split_sentences(text: Column | str) -> Column:
    """Sentences: a '.', '!' or '?' followed by white space or the end ends one; each is
    trimmed of surrounding white space and empty ones are dropped; punctuation stays."""
    parts = F.split(F.coalesce(_col(text), F.lit("")), r"(?<=[.!?])\s+", -1)
    trimmed = F.transform(parts, lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda s: s != F.lit(""))


def words(text: Column | str) -> Column:
    """The lower-cased text split on runs of white space (line breaks included), no empty words."""
    return F.filter(F.split(F.lower(_col(text)), r"\s+", -1), lambda w: w != F.lit(""))
