"""What a single word contributes to a class probability of a linear view model.

All views hash words into buckets and weight each bucket, so taking a word away shifts the class scores by its
count times one row of a (bucket, class) table.  These tables have a fixed size and go to the tasks with the code.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from shelfmark.ml.models import ViewModel
from shelfmark.operators.terms import NUM_BUCKETS

# Below this sum of class weights, rounding could hide a class that only gains weight once a word is gone.
LEAST_SUM = 1e-200
# Stands for the infinite score of a model's only class.
CERTAIN = 1e12


@lru_cache(maxsize=1_000_000)
def word_bucket(word: str, num_buckets: int = NUM_BUCKETS) -> int:
    """The bucket that Spark's ``HashingTF`` gives a word: 32-bit MurmurHash3 with seed 42, modulo the buckets."""
    data = word.encode("utf-8")
    mask, h = 0xFFFFFFFF, 42

    def scramble(k: int) -> int:
        k = k * 0xCC9E2D51 & mask
        return (k << 15 | k >> 17) * 0x1B873593 & mask

    whole = len(data) // 4 * 4
    for i in range(0, whole, 4):
        h ^= scramble(int.from_bytes(data[i:i + 4], "little"))
        h = ((h << 13 | h >> 19) & mask) * 5 + 0xE6546B64 & mask
    if whole < len(data):
        h ^= scramble(int.from_bytes(data[whole:], "little"))
    h ^= len(data)
    h = (h ^ h >> 16) * 0x85EBCA6B & mask
    h = (h ^ h >> 13) * 0xC2B2AE35 & mask
    h ^= h >> 16
    return (h - (1 << 32) if h >> 31 else h) % num_buckets


def bucket_scores(models: dict[str, ViewModel]) -> dict[str, np.ndarray]:
    """Per source of words, what one occurrence in a bucket adds to each class score: (bucket, class) tables.

    ``models``: the TF-IDF models of one target, by view.
    """
    weights = {view: m.classifier.coefficientMatrix.toArray() for view, m in models.items()}
    idf = {view: m.doc_model.stages[1].idf.toArray() for view, m in models.items()}
    siblings = models["hierarchy"].folder_model.stages[0].getScalingVec().toArray()
    return {"text": (weights["text"] * idf["text"]).T,
            "folders": (weights["properties"][:, :NUM_BUCKETS] * idf["properties"]).T,
            "name": (weights["hierarchy"][:, :NUM_BUCKETS] * idf["hierarchy"]).T,
            "neighbours": (weights["hierarchy"][:, NUM_BUCKETS:] * siblings).T}


def lost_probability(scores: np.ndarray, classes: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """By how much each document's class becomes less likely without each word, as a (document, word) table.

    ``scores``: class scores per document; ``classes``: one class index per document; ``removed``: what each word had
    added to the class scores.
    """
    scores = np.nan_to_num(scores, posinf=CERTAIN, neginf=-CERTAIN)
    rows = np.arange(len(scores))
    own = np.exp(scores - scores.max(axis=1, keepdims=True))
    before = own[rows, classes] / own.sum(axis=1)
    shift = -removed - (-removed).max(axis=1, keepdims=True)
    factors = np.exp(shift)
    total = own @ factors.T
    after = own[rows, classes][:, None] * factors[:, classes].T / np.maximum(total, LEAST_SUM)
    for i, w in zip(*np.nonzero(total < LEAST_SUM)):
        left = scores[i] + shift[w]
        left = np.exp(left - left.max())
        after[i, w] = left[classes[i]] / left.sum()
    return before[:, None] - after
