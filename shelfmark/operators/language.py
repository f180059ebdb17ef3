"""Language of a document's text from the stop words it uses.

Function words dominate running text in every language and differ between languages, so
counting each language's stop words in a text identifies its language.  The profiles are
Spark's own stop-word lists for English, French, German and Spanish, folded to lower case
without accents (so case and accents of the text do not matter).  A word shared by
several lists counts for each of them in equal parts.

The profile table is fixed (a few hundred words), so it is broadcast; tokens are exploded
and counted per (document, language) with map-side partial aggregation, leaving at most
four small rows per document for the shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Languages told apart, by Spark's stop-word list name.
LANGUAGES = {"en": "english", "fr": "french", "de": "german", "es": "spanish"}
UNDETERMINED = "und"

# Accented lower-case Latin letters folded to their base letters on the Spark side.
ACCENTED_LETTERS = "àáâãäåāăąçćčďèéêëēėęěìíîïīįñńňòóôõöōőùúûüūůűųýÿźżžśšşřťţ"


def fold(word: str) -> str:
    """Lower case without combining accents."""
    decomposed = unicodedata.normalize("NFD", word.lower())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def fold_column(c: Column) -> Column:
    """The Spark-side twin of ``fold`` for tokens: lower case, accents mapped to base letters,
    stray combining marks removed."""
    plain = "".join(fold(ch) for ch in ACCENTED_LETTERS)
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED_LETTERS, plain), r"\p{M}", "")


def profile_rows() -> list[tuple[str, str, float]]:
    """(word, lang, weight) for every folded stop word; a word in k lists weighs 1/k in each."""
    langs_of: dict[str, set[str]] = defaultdict(set)
    for code, name in LANGUAGES.items():
        for w in StopWordsRemover.loadDefaultStopWords(name):
            f = fold(w)
            if f.isalpha():
                langs_of[f].add(code)
    return [(w, code, 1.0 / len(codes)) for w, codes in sorted(langs_of.items()) for code in sorted(codes)]


def language_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(profile_rows(), "word string, lang string, weight double")


def detect_language(texts: DataFrame, text_col: str = "filetext") -> DataFrame:
    """(entry_id, lang): the language whose stop words weigh most in the text, 'und' without any."""
    words = texts.select("entry_id", F.explode(
        F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{M}]+", -1)).alias("w"))
    folded = words.select("entry_id", fold_column(F.col("w")).alias("word")).where(F.col("word") != "")
    profiles = F.broadcast(language_profiles(texts.sparkSession))
    scores = (folded.join(profiles, "word")
              .groupBy("entry_id", "lang").agg(F.sum("weight").alias("score")))
    best = scores.groupBy("entry_id").agg(
        F.max_by("lang", F.struct("score", F.when(F.col("lang") == "en", 1).otherwise(0))).alias("lang"))
    return (texts.select("entry_id").join(best, "entry_id", "left")
            .select("entry_id", F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang")))
