"""Batch inference with pretrained text encoders: per document, per token, per distinct token.

The encoders themselves (a sentence encoder, a bidirectional transformer, a language
model's word layer) are supplied by the caller as plain functions over batches; shelfmark
ships no weights.  Each operator runs the encoder inside ``mapInPandas`` over Arrow
batches, so a model is loaded once per Python worker and applied to many rows at a time,
and rows never leave their partition.

* ``encode_documents``: one vector for each document's raw text.
* ``encode_tokens``: one contextual vector per token of each document, mean-pooled per
  document inside the batch (a document's tokens are encoded together, in order).
* ``encode_vocabulary``: distinct tokens are encoded once (an aggregation across the
  corpus), and the resulting (term, vector) table is then looked up per token like
  static word vectors.

An encoder factory is a zero-argument function returning the encoder, so that the model is
built on the executor rather than pickled from the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.embeddings import lookup_word_vectors, mean_pool

# encoder(texts) -> array of shape (len(texts), dim)
TextEncoder = Callable[[list[str]], np.ndarray]
# encoder(token_lists) -> one array of shape (len(tokens), dim) per token list
TokenEncoder = Callable[[list[list[str]]], list[np.ndarray]]


def _check_width(vectors: np.ndarray, n: int, dim: int) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float32)
    if vectors.shape != (n, dim):
        raise ValueError(f"encoder returned shape {vectors.shape}, expected {(n, dim)}")
    return vectors


def encode_documents(docs: DataFrame, make_encoder: Callable[[], TextEncoder], dim: int = 512,
                     key: str = "entry_id", text_col: str = "text", batch_size: int = 64) -> DataFrame:
    """(key, embedding array<float>) with one ``dim``-long vector per document; null text encodes as ''."""
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = make_encoder()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start:start + batch_size]
                texts = ["" if t is None else str(t) for t in part[text_col]]
                vectors = _check_width(encoder(texts), len(texts), dim)
                yield pd.DataFrame({key: part[key].to_numpy(), "embedding": list(vectors)})

    return docs.select(key, text_col).mapInPandas(run, schema)


def encode_tokens(tokens: DataFrame, make_encoder: Callable[[], TokenEncoder], dim: int = 768,
                  key: str = "entry_id", tokens_col: str = "tokens", batch_size: int = 16) -> DataFrame:
    """(key, n_tokens, embedding): the mean of each document's contextual token vectors.

    Documents without tokens get zeros.  Pooling happens inside the batch, so only one
    vector per document leaves the Python worker.
    """
    schema = T.StructType([T.StructField(key, tokens.schema[key].dataType),
                           T.StructField("n_tokens", T.LongType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = make_encoder()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start:start + batch_size]
                lists = [[] if ts is None else [str(t) for t in ts] for ts in part[tokens_col]]
                encoded = encoder(lists)
                pooled = []
                for ts, vecs in zip(lists, encoded):
                    if not ts:
                        pooled.append(np.zeros(dim, dtype=np.float32))
                        continue
                    pooled.append(_check_width(vecs, len(ts), dim).mean(axis=0))
                yield pd.DataFrame({key: part[key].to_numpy(), "n_tokens": [len(ts) for ts in lists],
                                    "embedding": pooled})

    return tokens.select(key, tokens_col).mapInPandas(run, schema)


def vocabulary_vectors(tokens: DataFrame, make_encoder: Callable[[], TextEncoder], dim: int = 512,
                       tokens_col: str = "tokens", batch_size: int = 256) -> DataFrame:
    """(term, vector) for every distinct lower-cased token, each encoded exactly once."""
    terms = tokens.select(F.explode(tokens_col).alias("t")).select(F.lower("t").alias("term")).distinct()
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("vector", T.ArrayType(T.FloatType()))])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = make_encoder()
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                part = batch.iloc[start:start + batch_size]
                words = [str(t) for t in part["term"]]
                vectors = _check_width(encoder(words), len(words), dim)
                yield pd.DataFrame({"term": words, "vector": list(vectors)})

    return terms.mapInPandas(run, schema)


def encode_vocabulary(tokens: DataFrame, make_encoder: Callable[[], TextEncoder], dim: int = 512,
                      key: str = "entry_id", tokens_col: str = "tokens",
                      vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Context-free vectors: (per-token rows, per-document mean) from the encoded vocabulary.

    ``vocabulary`` may be a stored result of ``vocabulary_vectors``; otherwise it is built.
    Per-token rows are those of ``lookup_word_vectors``; the mean counts every token.
    """
    vocab = vocabulary if vocabulary is not None else vocabulary_vectors(tokens, make_encoder, dim, tokens_col)
    looked = lookup_word_vectors(tokens, vocab, keys=[key], tokens_col=tokens_col, dim=dim)
    return looked, mean_pool(looked, tokens, keys=[key], dim=dim)
