"""Fitted view models: featurisers, classifier and class dictionary kept and saved together.

A ``ViewModel`` scores any document table row by row: its IDF weights and indexes were
fitted once on training documents and are stored with it, so a document's scores do not
depend on which other documents are scored with it, and loading a saved model in a new
session gives identical scores.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier,
                                       LogisticRegression, LogisticRegressionModel, NaiveBayes, NaiveBayesModel,
                                       OneVsRest, OneVsRestModel, RandomForestClassificationModel,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.ml import views as V

CLASSIFIERS = ("logistic_regression", "one_vs_rest", "decision_tree", "random_forest", "naive_bayes")

_MODEL_CLASSES = {
    "logistic_regression": LogisticRegressionModel,
    "one_vs_rest": OneVsRestModel,
    "decision_tree": DecisionTreeClassificationModel,
    "random_forest": RandomForestClassificationModel,
    "naive_bayes": NaiveBayesModel,
}


def make_classifier(name: str, seed: int = 42, max_bins: int = 32, parallelism: int = 8):
    """The estimator for a classifier name, with the settings the archive's models use."""
    if name == "logistic_regression":
        return LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.0, family="multinomial",
                                  standardization=True, fitIntercept=True)
    if name == "one_vs_rest":
        # The per-class models are independent, so several are fitted at once.
        return OneVsRest(classifier=LogisticRegression(maxIter=10, tol=1e-6, regParam=0.0, fitIntercept=True,
                                                       family="binomial"), parallelism=parallelism)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=3, impurity="gini", maxBins=max_bins, seed=seed)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=4, maxBins=max_bins, seed=seed)
    if name == "naive_bayes":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    raise ValueError(f"unknown classifier {name!r}; choose one of {CLASSIFIERS}")


def argmax_index(p: F.Column) -> F.Column:
    """0-based index of the largest value, the lowest index on ties."""
    return (F.array_position(p, F.array_max(p)) - 1).cast("double")


def label_indexer(labels: list[str], input_col: str, output_col: str = "label") -> StringIndexerModel:
    """Class name to index with a fixed dictionary; unknown names are an error."""
    return StringIndexerModel.from_labels(labels, inputCol=input_col, outputCol=output_col, handleInvalid="error")


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


@dataclass
class ViewModel:
    """One view's fitted featurisers and classifier for one target."""

    view: str
    target: str
    labels: list[str]
    classifier_name: str
    doc_model: PipelineModel
    classifier: object
    folder_model: PipelineModel | None = None
    weighting: str = "tfidf"
    stem: bool = True
    featurizer_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    seen_classes: list[int] | None = None

    # Features ----------------------------------------------------------------------------
    @property
    def featurizer(self) -> "Featurizer":
        return Featurizer(self.view, self.doc_model, self.folder_model, self.weighting, self.stem,
                          self.featurizer_id)

    def features(self, docs: DataFrame, folders: DataFrame | None = None) -> DataFrame:
        """Document rows with a ``features`` vector (hierarchy needs the folder name pairs)."""
        return self.featurizer.features(docs, folders)

    # Scores ------------------------------------------------------------------------------
    def predict_features(self, featured: DataFrame, keep: list[str]) -> DataFrame:
        """(keep..., probability, prediction) from rows that already carry ``features``.

        probability has one value per dictionary class (empty for one-vs-rest, which has none);
        prediction is a dictionary index.
        """
        out = self.classifier.transform(featured.select(*keep, "features"))
        if self.classifier_name == "one_vs_rest":
            return out.select(*keep, F.array().cast("array<double>").alias("probability"),
                              F.col("prediction").cast("double").alias("prediction"))
        p = vector_to_array("probability")
        if self.classifier_name == "naive_bayes" and self.seen_classes is not None:
            # Naive Bayes numbers the classes seen in training 0..k-1; map back to the dictionary.
            seen = F.array(*[F.lit(float(c)) for c in self.seen_classes])
            return out.select(*keep, p.alias("probability"),
                              F.element_at(seen, argmax_index(p).cast("int") + 1).alias("prediction"))
        return out.select(*keep, p.alias("probability"), argmax_index(p).alias("prediction"))

    def score(self, docs: DataFrame, folders: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
        keep = keep or ["entry_id"]
        return self.predict_features(self.features(docs, folders), keep)

    def decode(self, index: F.Column) -> F.Column:
        """Class name of a dictionary index (an index outside the dictionary raises an error)."""
        names = F.array(*[F.lit(x) for x in self.labels])
        i = index.cast("int")
        return F.when(i.between(0, len(self.labels) - 1), F.element_at(names, i + 1)).otherwise(
            F.raise_error(F.concat(F.lit("class index missing from the dictionary: "), index.cast("string"))))

    # Persistence -------------------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"view": self.view, "target": self.target, "classifier": self.classifier_name,
                "weighting": self.weighting, "stem": self.stem, "featurizer_id": self.featurizer_id,
                "seen_classes": self.seen_classes}
        _write_text(spark, f"{path}/meta", json.dumps(meta))
        label_indexer(self.labels, self.target).write().overwrite().save(f"{path}/dictionary")
        self.doc_model.write().overwrite().save(f"{path}/doc_features")
        if self.folder_model is not None:
            self.folder_model.write().overwrite().save(f"{path}/folder_features")
        self.classifier.write().overwrite().save(f"{path}/classifier")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ViewModel":
        meta = json.loads(_read_text(spark, f"{path}/meta"))
        labels = list(StringIndexerModel.load(f"{path}/dictionary").labelsArray[0])
        folder_model = PipelineModel.load(f"{path}/folder_features") if meta["view"] == "hierarchy" else None
        return cls(view=meta["view"], target=meta["target"], labels=labels, classifier_name=meta["classifier"],
                   doc_model=PipelineModel.load(f"{path}/doc_features"),
                   classifier=_MODEL_CLASSES[meta["classifier"]].load(f"{path}/classifier"),
                   folder_model=folder_model, weighting=meta["weighting"], stem=meta["stem"],
                   featurizer_id=meta["featurizer_id"], seen_classes=meta.get("seen_classes"))


@dataclass
class Featurizer:
    """A view's fitted featurisers, shared by the models of both targets."""

    view: str
    doc_model: PipelineModel
    folder_model: PipelineModel | None
    weighting: str
    stem: bool
    featurizer_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def features(self, docs: DataFrame, folders: DataFrame | None = None) -> DataFrame:
        """Document rows with a ``features`` vector (hierarchy needs the folder name pairs)."""
        prepared = V.prepare(self.view, docs, self.stem)
        out = self.doc_model.transform(prepared)
        if self.view == "hierarchy":
            if folders is None:
                raise ValueError("the hierarchy view needs the folder name pairs")
            out = V.assemble_hierarchy(out, V.folder_vectors(self.folder_model, folders))
        return out


def fit_featurizer(view: str, train_docs: DataFrame, folders: DataFrame | None = None,
                   weighting: str = "tfidf", stem: bool = True) -> Featurizer:
    """Fit a view's featurisers on distinct training documents (one row per document)."""
    prepared = V.prepare(view, train_docs, stem)
    doc_model = V.fit_document_pipeline(view, prepared, weighting)
    folder_model = V.fit_folder_pipeline(train_docs, folders, weighting) if view == "hierarchy" else None
    return Featurizer(view, doc_model, folder_model, weighting, stem)


def in_fixed_order(rows: DataFrame, rows_per_part: int = 100_000) -> DataFrame:
    """Training rows dealt and sorted by their keys, so that a seeded draw by position repeats."""
    parts = max(8, -(-rows.count() // rows_per_part))
    return rows.repartition(parts, "entry_id", "sheet_row").sortWithinPartitions("entry_id", "sheet_row")


def in_few_parts(rows: DataFrame, rows_per_part: int = 5_000, most_rows: int = 50_000) -> DataFrame:
    """The same rows in no more partitions than their number deserves.

    A logistic model reads its rows in a dozen or more short jobs, and each partition sends sums as large as the model.
    So beyond one partition for each core, partitions grow to ``most_rows`` rows before there are more of them.
    """
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(-(-n // rows_per_part), max(cores, -(-n // most_rows)))))


def weigh_rows(estimator, rows: DataFrame):
    """Let a row with ``n_rows`` = n count as n equal rows.

    For logistic regression Spark estimates a feature's variance from weighted rows with another divisor than from repeated ones, which scales
    all features alike and so changes the penalty's strength; the penalty is corrected by the ratio of the two.
    """
    if isinstance(estimator, LogisticRegression):
        n, squares = rows.agg(F.sum("n_rows"), F.sum(F.col("n_rows").cast("double") * F.col("n_rows"))).first()
        if n and n > 1:
            estimator.setRegParam(estimator.getRegParam() * (n - squares / n) / (n - 1))
    return estimator.setWeightCol("n_rows")


def fit_view_model(featurizer: Featurizer, featured_train: DataFrame, target: str, labels: list[str],
                   classifier_name: str = "logistic_regression", seed: int = 42, max_bins: int = 32) -> ViewModel:
    """Fit a classifier on training rows that already carry ``features`` and the target column.

    Rows may carry ``n_rows``, the number of equal rows that each stands for, except for random forests, which draw
    single rows.
    """
    indexed = label_indexer(labels, target).transform(featured_train)
    if classifier_name == "random_forest":
        indexed = in_fixed_order(indexed)
    elif classifier_name in ("logistic_regression", "one_vs_rest"):
        indexed = in_few_parts(indexed)
    estimator = make_classifier(classifier_name, seed, max_bins)
    if "n_rows" in indexed.columns:
        estimator = weigh_rows(estimator, indexed)
    if classifier_name == "logistic_regression":
        # Gradients are as large as the model: with more partitions, more of them are added up before they reach the driver.
        estimator.setAggregationDepth(max(2, math.ceil(math.log(max(1, indexed.rdd.getNumPartitions()), 4))))
    model = estimator.fit(indexed)
    seen = None
    if classifier_name == "naive_bayes":
        seen = [int(r[0]) for r in indexed.select("label").distinct().orderBy("label").collect()]
    return ViewModel(view=featurizer.view, target=target, labels=labels, classifier_name=classifier_name,
                     doc_model=featurizer.doc_model, classifier=model, folder_model=featurizer.folder_model,
                     weighting=featurizer.weighting, stem=featurizer.stem,
                     featurizer_id=featurizer.featurizer_id, seen_classes=seen)
