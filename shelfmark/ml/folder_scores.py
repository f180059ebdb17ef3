"""Hierarchy scores with each folder scored once.

The hierarchy model is linear up to its last step, so a document's class scores are those of its own name
plus those of the names in its folder.  The second part is the same for all documents of a folder: it is
computed once, as one number per class, and only these numbers are joined to the documents.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.ml.models import ViewModel
from shelfmark.ml.views import folder_vectors, prepare
from shelfmark.operators.terms import NUM_BUCKETS


def softmax(scores: F.Column) -> F.Column:
    """Class probabilities from class scores; an infinite score takes all."""
    top = F.array_repeat(F.array_max(scores), F.size(scores))
    powers = F.zip_with(scores, top, lambda x, m: F.nanvl(F.exp(x - m), F.lit(1.0)))
    total = F.array_repeat(F.aggregate(powers, F.lit(0.0), lambda a, x: a + x), F.size(scores))
    return F.zip_with(powers, total, lambda x, n: x / n)


def _with_empty_block(rows: DataFrame) -> DataFrame:
    none = rows.withColumn("_no_tokens", F.array().cast("array<string>"))
    return HashingTF(numFeatures=NUM_BUCKETS, inputCol="_no_tokens", outputCol="_empty_block").transform(none).drop("_no_tokens")


def _add_raw_scores(rows: DataFrame, models: dict[str, ViewModel], name: str) -> DataFrame:
    """``rows`` with the class scores of its ``_features`` for each target, as arrays called ``name`` and the target."""
    for target, model in models.items():
        scorer = model.classifier.copy().setFeaturesCol("_features").setRawPredictionCol("_raw").setPredictionCol("").setProbabilityCol("")
        rows = scorer.transform(rows).withColumn(f"{name}{target}", vector_to_array("_raw")).drop("_raw")
    return rows.drop("_features", "_empty_block")


def hierarchy_raw_scores(docs: DataFrame, folders: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    """``docs`` with ``raw_hierarchy_<target>``, the class scores of each target's multinomial logistic model.

    ``models`` (by target) share their featurisers.  ``folders``: distinct (parent_id, name) pairs or counted vectors.
    """
    featurizer = next(iter(models.values())).featurizer
    named = featurizer.doc_model.transform(prepare("hierarchy", docs))
    name_col = "name_tfidf" if "name_tfidf" in named.columns else "name_tf"
    named = VectorAssembler(inputCols=[name_col, "_empty_block"], outputCol="_features").transform(_with_empty_block(named))
    own = _add_raw_scores(named, models, "_own_").drop("name_tokens", "name_tf", "name_tfidf")

    weighted = _with_empty_block(folder_vectors(featurizer.folder_model, folders))
    weighted = VectorAssembler(inputCols=["_empty_block", "sibling_vector"], outputCol="_features").transform(weighted)
    shares = _add_raw_scores(weighted, models, "_all_")
    nothing = Vectors.sparse(2 * NUM_BUCKETS, [], [])
    base = {t: F.array(*[F.lit(float(x)) for x in m.classifier.predictRaw(nothing)]) for t, m in models.items()}
    shares = shares.select(F.col("parent_id").alias("_folder_id"), *[
        F.zip_with(f"_all_{t}", base[t], lambda x, b: F.nanvl(x - b, F.lit(0.0))).alias(f"_folder_{t}") for t in models])

    out = own.join(shares, F.col("parent_id").eqNullSafe(F.col("_folder_id")), "left")
    for t in models:
        total = F.when(F.col(f"_folder_{t}").isNull(), F.col(f"_own_{t}")).otherwise(
            F.zip_with(f"_own_{t}", f"_folder_{t}", lambda a, b: a + b))
        out = out.withColumn(f"raw_hierarchy_{t}", total).drop(f"_own_{t}", f"_folder_{t}")
    return out.drop("_folder_id")


def hierarchy_scores(docs: DataFrame, folders: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    """``docs`` with ``p_hierarchy_<target>``, the class probabilities that follow from the class scores."""
    out = hierarchy_raw_scores(docs, folders, models)
    for t in models:
        out = out.withColumn(f"p_hierarchy_{t}", softmax(F.col(f"raw_hierarchy_{t}"))).drop(f"raw_hierarchy_{t}")
    return out
