"""Vote weights chosen from data: every mix of the three views is tried on documents set aside for that."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.ml.views import VIEWS
from shelfmark.operators.common import md5_bucket
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.labels import TARGETS
from shelfmark.plans.training import TIE_TOLERANCE, VOTE_WEIGHTS, dictionaries, fit_ensemble, per_label, side_by_side, training_documents
from shelfmark.session import write_table

REFERENCE = tuple(w / sum(VOTE_WEIGHTS) for w in VOTE_WEIGHTS)
CHOICE_PERCENT = 25
BLOCK_ROWS = 500

Weights = tuple[float, float, float]


def weight_grid(steps: int = 20) -> list[Weights]:
    """All weights of three views that are multiples of 1 / ``steps`` and add up to 1."""
    return [(i / steps, j / steps, (steps - i - j) / steps) for i in range(steps + 1) for j in range(steps + 1 - i)]


def count_hits(scores: DataFrame, candidates: list[Weights]) -> DataFrame:
    """(target, candidate, hits, n_rows): for how many rows each candidate's vote names the label.

    ``scores``: target, ``label_index`` and the views' probabilities (p_text, p_properties, p_hierarchy), and ``n_rows``
    if a row stands for several.  Each task tries all candidates on its rows and passes on one count for each, so the
    search is one pass over the data.
    """
    weights = np.array(candidates)

    def count(batches):
        hits: dict[str, np.ndarray] = {}
        rows: dict[str, int] = {}
        for b in batches:
            targets = np.array(b.column("target").to_pylist(), object)
            for target in set(targets):
                own = b.filter(pa.array(targets == target))
                for at in range(0, own.num_rows, BLOCK_ROWS):
                    block = own.slice(at, BLOCK_ROWS)
                    p = np.stack([np.array(block.column(f"p_{v}").to_pylist(), float) for v in VIEWS])
                    votes = np.einsum("cv,vnk->nck", weights, p)
                    voted = (votes >= votes.max(axis=2, keepdims=True) - TIE_TOLERANCE).argmax(axis=2)
                    right = voted == block.column("label_index").to_numpy(zero_copy_only=False)[:, None]
                    n = block.column("n_rows").to_numpy()
                    hits[target] = hits.get(target, 0) + n @ right
                    rows[target] = rows.get(target, 0) + int(n.sum())
        for target, found in hits.items():
            yield pa.RecordBatch.from_pydict({
                "target": pa.array([target] * len(found)), "candidate": pa.array(range(len(found)), pa.int64()),
                "hits": pa.array(found, pa.int64()), "n_rows": pa.array([rows[target]] * len(found), pa.int64())})

    n_rows = F.col("n_rows") if "n_rows" in scores.columns else F.lit(1).cast("long").alias("n_rows")
    counted = scores.select("target", "label_index", n_rows, *[f"p_{v}" for v in VIEWS]).mapInArrow(
        count, "target string, candidate long, hits long, n_rows long")
    return counted.groupBy("target", "candidate").agg(F.sum("hits").alias("hits"), F.sum("n_rows").alias("n_rows"))


def choose_weights(hits: dict[int, int], candidates: list[Weights]) -> Weights:
    """The candidate with the most hits; of equals the one nearest to the reference weights."""
    def order(i: int):
        return -hits.get(i, 0), round(sum((a - b) ** 2 for a, b in zip(candidates[i], REFERENCE)), 9), candidates[i]

    return candidates[min(range(len(candidates)), key=order)]


def _hits(scores: DataFrame, candidates: list[Weights]) -> dict[str, dict[int, tuple[int, int]]]:
    found: dict[str, dict[int, tuple[int, int]]] = {t: {} for t in TARGETS}
    for r in count_hits(scores, candidates).collect():
        found[r["target"]][r["candidate"]] = r["hits"], r["n_rows"]
    return found


def tune_vote_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chosen weights of each target beside the fixed ones, with their accuracy on set-aside and on held-out rows.

    A quarter of the training documents is set aside to choose the weights; the models learn from the rest.
    Held-out rows are only read once the choice is made.  The chosen weights are written as table ``vote_weights``.
    """
    corpus = Corpus.of(spark, source_dir)
    labels = dictionaries(corpus)

    def build():
        aside = (F.col("split") == "train") & (md5_bucket(F.col("entry_id"), seed=101) < CHOICE_PERCENT)
        rows = training_documents(corpus).withColumn("split", F.when(aside, "choice").otherwise(F.col("split")))
        scores = per_label(side_by_side(fit_ensemble(corpus, rows, labels, "choice"), ["entry_id", "split", "target", "labels"]))
        index = F.lit(None).cast("long")
        for t in TARGETS:
            index = F.when(F.col("target") == t, F.array_position(F.array(*map(F.lit, labels[t])), F.col("label")) - 1).otherwise(index)
        return scores.withColumn("label_index", index)

    scores = corpus.stored("weight_scores", build)
    grid = weight_grid()
    tried = _hits(scores.where("split = 'choice'"), grid)
    chosen = {t: choose_weights({i: h for i, (h, _) in tried[t].items()}, grid) for t in TARGETS}
    schemes = [REFERENCE, *chosen.values()]
    held_out = _hits(scores.where("split = 'test'"), schemes)
    reference = min(range(len(grid)), key=lambda i: sum((a - b) ** 2 for a, b in zip(grid[i], REFERENCE)))

    def share(found: tuple[int, int]) -> float | None:
        return found[0] / found[1] if found[1] else None

    out = []
    for k, t in enumerate(TARGETS):
        for scheme, w, at, i in (("reference", REFERENCE, reference, 0), ("tuned", chosen[t], grid.index(chosen[t]), k + 1)):
            test = held_out[t].get(i, (0, 0))
            out.append((t, scheme, *w, share(tried[t].get(at, (0, 0))), test[1], share(test)))
    result = spark.createDataFrame(out, "target string, scheme string, w_text double, w_properties double, w_hierarchy double, "
                                        "choice_accuracy double, n_test bigint, accuracy double")
    write_table(result.where("scheme = 'tuned'").select("target", *[f"w_{v}" for v in VIEWS]), corpus.path("vote_weights"))
    return result
