"""Term statistics and sparse term features: vocabulary, counts, hashed buckets and TF-IDF.

Long-form outputs are one row per (document, term) or (document, bucket).  Per-document
counting happens map-side (partial aggregation of exploded tokens); document frequencies
are one aggregation per term.  Hash buckets come from Spark ML's ``HashingTF``: standard
32-bit MurmurHash3 (x86, seed 42) of the UTF-8 bytes, modulo the bucket count made
non-negative.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUM_BUCKETS = 10000
MIN_DOC_FREQ = 5
VOCAB_SIZE = 10000


def term_counts(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """(entry_id, term, tf): occurrences of each term in each document."""
    exploded = tokens.select("entry_id", F.explode(tokens_col).alias("term"))
    return exploded.groupBy("entry_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def term_document_frequency(tokens: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Per distinct term: documents containing it and its total count over all documents.

    One shuffle by term: Spark plans the distinct count as an aggregation on
    (term, entry_id) partially reduced map-side.
    """
    exploded = tokens.select("entry_id", F.explode(tokens_col).alias("term"))
    return exploded.groupBy("term").agg(F.countDistinct("entry_id").alias("n_documents"),
                                        F.count(F.lit(1)).alias("n_occurrences"))


def idf_value(n_docs: F.Column, df: F.Column, min_doc_freq: int = MIN_DOC_FREQ) -> F.Column:
    """ln((N + 1) / (df + 1)) when df >= min_doc_freq, else 0."""
    return F.when(df >= min_doc_freq, F.log((n_docs + 1) / (df + 1))).otherwise(F.lit(0.0))


def idf_weights(tokens: DataFrame, tokens_col: str = "tokens", min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(entry_id, term, tf, idf, weight) for every term present in every document.

    N counts all documents, empty ones included.  Document frequencies are joined back by
    term; adaptive execution splits the partitions of very common terms.
    """
    n_docs = tokens.count()
    counts = term_counts(tokens, tokens_col)
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = dfs.select("term", idf_value(F.lit(n_docs), F.col("df"), min_doc_freq).alias("idf"))
    return counts.join(idf, "term").select("entry_id", "term", F.col("tf").cast("long").alias("tf"), "idf",
                                           (F.col("tf") * F.col("idf")).alias("weight"))


def count_vocabulary(tokens: DataFrame, tokens_col: str = "tokens", vocab_size: int = VOCAB_SIZE,
                     min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(term, term_index): the ``vocab_size`` terms with the largest total count among those in
    at least ``min_doc_freq`` documents, ties by code point.

    The ordering is a top-k (each task keeps its best ``vocab_size`` rows), never a full sort.
    """
    stats = term_document_frequency(tokens, tokens_col).where(F.col("n_documents") >= min_doc_freq)
    top = stats.orderBy(F.desc("n_occurrences"), F.asc("term")).limit(vocab_size)
    w = Window.orderBy(F.desc("n_occurrences"), F.asc("term"))
    return top.select("term", (F.row_number().over(w) - 1).cast("int").alias("term_index"))


def count_vectorize(tokens: DataFrame, tokens_col: str = "tokens", vocab_size: int = VOCAB_SIZE,
                    min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(entry_id, term, term_index, count) over the count vocabulary.

    The vocabulary is at most ``vocab_size`` rows, a proven bound, so it is broadcast.
    """
    vocab = count_vocabulary(tokens, tokens_col, vocab_size, min_doc_freq)
    counts = term_counts(tokens, tokens_col)
    return counts.join(F.broadcast(vocab), "term").select(
        "entry_id", "term", "term_index", F.col("tf").cast("long").alias("count"))


def hashed_vectors(df: DataFrame, tokens_col: str, out_col: str, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add a sparse vector of raw term counts in ``num_buckets`` hash buckets."""
    return HashingTF(numFeatures=num_buckets, inputCol=tokens_col, outputCol=out_col).transform(df)


def vector_entries(df: DataFrame, vector_col: str, index_name: str = "bucket",
                   value_name: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per stored entry of a sparse vector column: (keep..., index, value)."""
    keep = keep or ["entry_id"]
    u = F.unwrap_udt(vector_col)
    z = df.select(*keep, F.explode(F.arrays_zip(u["indices"].alias("i"), u["values"].alias("v"))).alias("z"))
    return z.select(*keep, F.col("z.i").cast("int").alias(index_name), F.col("z.v").alias(value_name))


def hashing_tf(tokens: DataFrame, tokens_col: str = "tokens", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """(entry_id, bucket, count): tokens per hash bucket; colliding terms add up."""
    v = hashed_vectors(tokens.select("entry_id", tokens_col), tokens_col, "_tf", num_buckets)
    e = vector_entries(v, "_tf", "bucket", "count")
    return e.select("entry_id", "bucket", F.col("count").cast("long").alias("count")).where(F.col("count") > 0)


def bucket_idf(bucket_counts: DataFrame, n_docs: int, min_doc_freq: int = MIN_DOC_FREQ,
               weight_col: str | None = None) -> DataFrame:
    """(bucket, idf) from (owner..., bucket, count) rows; ``weight_col`` counts each row that many times."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    dfs = bucket_counts.groupBy("bucket").agg(F.sum(w).alias("df"))
    return dfs.select("bucket", idf_value(F.lit(n_docs), F.col("df"), min_doc_freq).alias("idf"))


def text_term_view(bucket_counts: DataFrame, n_docs: int, mode: str = "tfidf",
                   min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(entry_id, bucket, value): counts, or counts times the bucket IDF.

    Bucket IDF has at most ``NUM_BUCKETS`` rows, a proven bound, so it is broadcast.
    """
    if mode == "counts":
        return bucket_counts.select("entry_id", "bucket", F.col("count").cast("double").alias("value"))
    if mode != "tfidf":
        raise ValueError(f"unknown mode {mode!r}; use 'tfidf' or 'counts'")
    idf = bucket_idf(bucket_counts, n_docs, min_doc_freq)
    return bucket_counts.join(F.broadcast(idf), "bucket").select(
        "entry_id", "bucket", (F.col("count") * F.col("idf")).alias("value"))


def idf_vector(idf_rows: list, size: int) -> list[float]:
    """Dense IDF weights from collected (bucket, idf) rows (model-sized: one value per bucket)."""
    out = [0.0] * size
    for bucket, idf in idf_rows:
        out[int(bucket)] = float(idf)
    return out


def ln_ratio(n_docs: int, df: int) -> float:
    return math.log((n_docs + 1) / (df + 1))
