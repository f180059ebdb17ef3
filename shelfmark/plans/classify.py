"""Scoring documents with the saved view models and combining them by weighted vote.

All six models score a document on one row: each view's features are computed once (the
text, properties and hierarchy pipelines add distinct columns) and each classifier writes
its own probability column, so no join between view scores is needed.  The scores table
is stored once and every report reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.list_literals import parse_file_lists as parse_lists
from shelfmark.ml.folder_scores import hierarchy_scores
from shelfmark.ml.models import ViewModel, argmax_index
from shelfmark.ml.views import VIEWS
from shelfmark.plans.corpus import Corpus
from shelfmark.operators import metrics as M
from shelfmark.operators.labels import class_counts, class_totals
from shelfmark.operators.labels import join_labels_by_location as match_by_location
from shelfmark.plans.labels import TARGETS, rank_classes, split_column
from shelfmark.plans.training import (VOTE_WEIGHTS, _with_vote, all_folder_names, ensemble_models, fit_ensemble, model_path,
                                      per_label, vote, vote_index)
from shelfmark.session import write_table


def score_documents(docs: DataFrame, folders: DataFrame, models: dict[tuple[str, str], ViewModel],
                    keep: list[str] | None = None) -> DataFrame:
    """Wide scores: (keep..., p_<view>_<target>) probability arrays for all six models, one row per document.

    Featurisers shared by the two targets of a view are applied once.  What a folder's names say about its documents is
    scored once per folder (see ``hierarchy_scores``).
    """
    from pyspark.ml.functions import vector_to_array

    keep = keep or ["entry_id", "filename"]
    df = hierarchy_scores(docs, folders, {t: models[("hierarchy", t)] for t in TARGETS})
    own_names = [v for v in VIEWS if v != "hierarchy"]
    for view in own_names:
        featurizer = models[(view, TARGETS[0])].featurizer
        df = featurizer.features(df, folders).withColumnRenamed("features", f"features_{view}")
    for view in own_names:
        for target in TARGETS:
            clf = models[(view, target)].classifier.copy()
            suffix = f"{view}_{target}"
            clf.setFeaturesCol(f"features_{view}").setPredictionCol(f"pred_{suffix}")
            clf.setProbabilityCol(f"prob_{suffix}").setRawPredictionCol(f"raw_{suffix}")
            df = clf.transform(df)
    return df.select(*keep, *[F.col(f"p_{v}_{t}") if v == "hierarchy" else vector_to_array(f"prob_{v}_{t}").alias(f"p_{v}_{t}")
                              for v in VIEWS for t in TARGETS])


def document_scores(corpus: Corpus) -> DataFrame:
    """The stored wide scores of every current document."""
    def build():
        models = ensemble_models(corpus)
        docs = corpus.document_table().join(corpus.text_view_tokens(), "entry_id")
        return score_documents(docs, all_folder_names(corpus), models)
    return corpus.stored("document_scores", build)


def _names(labels: list[str]) -> F.Column:
    return F.array(*[F.lit(x) for x in labels])


def decode(index: F.Column, labels: list[str]) -> F.Column:
    """Class name for a dictionary index; an index missing from the dictionary raises an error."""
    i = index.cast("int")
    return F.when(i.between(0, len(labels) - 1), F.element_at(_names(labels), i + 1)).otherwise(
        F.raise_error(F.concat(F.lit("class index missing from the dictionary: "), index.cast("string"))))


def voted(scores: DataFrame, weights=VOTE_WEIGHTS) -> DataFrame:
    """Add v_<target> (vote probabilities) and i_<target> (voted index) columns."""
    out = scores
    for t in TARGETS:
        out = out.withColumn(f"v_{t}", vote([F.col(f"p_{v}_{t}") for v in VIEWS], weights))
        out = out.withColumn(f"i_{t}", vote_index(F.col(f"v_{t}")))
    return out


def _dictionaries(corpus: Corpus) -> dict[str, list[str]]:
    models = ensemble_models(corpus)
    return {t: models[(VIEWS[0], t)].labels for t in TARGETS}


def predictions(corpus: Corpus) -> DataFrame:
    """(entry_id, filename, category1, category2): the stored vote labels of every current document."""
    def build():
        labels = _dictionaries(corpus)
        v = voted(document_scores(corpus))
        return v.select("entry_id", "filename",
                        *[decode(F.col(f"i_{t}"), labels[t]).alias(t) for t in TARGETS])
    return corpus.stored("predictions", build)


# Jobs --------------------------------------------------------------------------------------

def classify_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every current document by a 1:2:2 vote of the saved view models (predictions table written)."""
    return predictions(Corpus.of(spark, source_dir))


def classify_documents_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every current document by models that learned from labels matched by name and folder together.

    Held-out accuracy per target and the predictions are written as tables.
    """
    corpus = Corpus.of(spark, source_dir)

    def build():
        matched = class_counts(match_by_location(corpus.documents(), corpus.archive.record_labels), ["entry_id"], TARGETS)
        docs = corpus.document_table().join(corpus.text_view_tokens(), "entry_id")
        rows = corpus.materialize(docs.drop("filetext", "translatedtext").join(matched, "entry_id")
                                  .withColumn("split", split_column(F.col("entry_id"))), "rows_by_location")
        labels: dict[str, list[str]] = {t: [] for t in TARGETS}
        for r in rank_classes(class_totals(rows, TARGETS)).orderBy("target", "class_index").collect():
            labels[r["target"]].append(r["label"])
        held = _with_vote(fit_ensemble(corpus, rows, labels, "by_location").drop("split"), labels)
        write_table(M.summary(per_label(held), ["target", "view"]), corpus.path("evaluation_by_location"))
        models = {(v, t): ViewModel.load(spark, model_path(corpus, v, t, "by_location")) for v in VIEWS for t in TARGETS}
        v = voted(score_documents(docs, all_folder_names(corpus), models))
        return v.select("entry_id", "filename", *[decode(F.col(f"i_{t}"), labels[t]).alias(t) for t in TARGETS])
    return corpus.stored("predictions_by_location", build)


def score_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class probabilities and predicted index per document, for each saved view model."""
    s = document_scores(Corpus.of(spark, source_dir))
    stacked = s.select("entry_id", F.explode(F.array(*[
        F.struct(F.lit(v).alias("view"), F.lit(t).alias("target"), F.col(f"p_{v}_{t}").alias("probability"))
        for v in VIEWS for t in TARGETS])).alias("s"))
    return stacked.select("entry_id", "s.view", "s.target", "s.probability",
                          argmax_index(F.col("s.probability")).alias("prediction"))


def join_view_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three views' probabilities and predictions side by side per document and target."""
    s = document_scores(Corpus.of(spark, source_dir))
    per_target = [F.struct(F.lit(t).alias("target"),
                           *[F.col(f"p_{v}_{t}").alias(f"probability_{v}") for v in VIEWS]) for t in TARGETS]
    stacked = s.select("entry_id", F.explode(F.array(*per_target)).alias("s")).select("entry_id", "s.*")
    cols = []
    for v in VIEWS:
        cols += [F.col(f"probability_{v}"), argmax_index(F.col(f"probability_{v}")).alias(f"prediction_{v}")]
    return stacked.select("entry_id", "target", *cols)


def soft_vote(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weighted mean (1:2:2) of the three views' probabilities and its top class, per document and target."""
    v = voted(document_scores(Corpus.of(spark, source_dir)))
    stacked = v.select("entry_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(f"v_{t}").alias("probability"), F.col(f"i_{t}").alias("prediction"))
        for t in TARGETS])).alias("s"))
    return stacked.select("entry_id", "s.target", "s.probability", "s.prediction")


def decode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Voted class indices turned back into class names with each target's dictionary."""
    corpus = Corpus.of(spark, source_dir)
    labels = _dictionaries(corpus)
    v = voted(document_scores(corpus))
    stacked = v.select("entry_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), decode(F.col(f"i_{t}"), labels[t]).alias("label")) for t in TARGETS]))
        .alias("s"))
    return stacked.select("entry_id", "s.target", "s.label")


def labels_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's labels as one list, category1 first."""
    p = predictions(Corpus.of(spark, source_dir))
    return p.select("entry_id", "filename", F.array(*[F.col(t) for t in TARGETS]).alias("labels"))


def _share(condition: F.Column) -> F.Column:
    return F.avg(condition.cast("double"))


def view_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the views agree with each other and with the vote, per target."""
    s = document_scores(Corpus.of(spark, source_dir))
    rows = []
    for t in TARGETS:
        idx = {v: argmax_index(F.col(f"p_{v}_{t}")) for v in VIEWS}
        full = vote_index(vote([F.col(f"p_{v}_{t}") for v in VIEWS], VOTE_WEIGHTS))
        no_hierarchy = vote_index(vote([F.col(f"p_{v}_{t}") for v in VIEWS], (VOTE_WEIGHTS[0], VOTE_WEIGHTS[1], 0.0)))
        rows.append(s.agg(
            F.lit(t).alias("target"), F.count(F.lit(1)).alias("n_documents"),
            _share((idx["text"] == idx["properties"]) & (idx["properties"] == idx["hierarchy"])).alias("all_three"),
            _share(full == idx["properties"]).alias("vote_matches_properties"),
            _share(full == idx["hierarchy"]).alias("vote_matches_hierarchy"),
            _share(full != no_hierarchy).alias("hierarchy_changed_vote")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def misfiled_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose predicted category1 differs from their folder's majority labelled class."""
    from pyspark.sql import Window

    from shelfmark.operators.labels import join_labels_by_location

    corpus = Corpus.of(spark, source_dir)
    docs = corpus.documents().select("entry_id", "parent_id")
    matched = join_labels_by_location(corpus.documents(), corpus.archive.record_labels)
    labelled = matched.join(corpus.archive.record_labels.select("sheet_row", "entered_at"), "sheet_row")
    per_doc_class = labelled.select("entry_id", "category1").distinct().join(docs, "entry_id")
    counts = per_doc_class.groupBy("parent_id", "category1").agg(F.count(F.lit(1)).alias("n"))
    n_labelled = labelled.select("entry_id").distinct().join(docs, "entry_id").groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_labelled"))
    w = Window.partitionBy("parent_id").orderBy(F.desc("n"), F.asc("category1"))
    majority = (counts.where(F.col("category1").isNotNull())
                .withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
                .join(n_labelled, "parent_id").where(F.col("n_labelled") >= 3)
                .select("parent_id", F.col("category1").alias("majority")))
    own = labelled.groupBy("entry_id").agg(
        F.max_by("category1", F.struct("entered_at", "sheet_row")).alias("labelled"))
    pred = predictions(corpus).select("entry_id", F.col("category1").alias("predicted"))
    j = docs.join(majority, "parent_id").join(pred, "entry_id").join(own, "entry_id", "left")
    return j.where(F.col("predicted") != F.col("majority")).select(
        "entry_id", "parent_id", "majority", "predicted", "labelled")


def parse_file_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per requested path of each request; unparseable requests flagged and quarantined."""
    corpus = Corpus.of(spark, source_dir)
    requests = corpus.archive.predict_requests
    parsed = corpus.materialize(parse_lists(requests), "request_paths")
    bad = requests.join(parsed.where(~F.col("valid")).select("request_id"), "request_id", "left_semi")
    write_table(bad, corpus.path("requests_quarantined"))
    return parsed


def answer_requests(parsed: DataFrame, documents: DataFrame, preds: DataFrame) -> DataFrame:
    """(request_id, position, path, entry_id, category1, category2) for valid requested paths."""
    valid = parsed.where(F.col("valid"))
    docs = documents.select(F.col("path").alias("doc_path"), "entry_id")
    j = valid.join(docs, valid.path == docs.doc_path, "left")
    labelled = j.join(preds.select("entry_id", *TARGETS), "entry_id", "left")
    return labelled.select("request_id", "position", "path", "entry_id", *TARGETS)


def classify_requested_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each requested path with its document and two labels; misses reported, bad requests quarantined."""
    corpus = Corpus.of(spark, source_dir)
    parsed = parse_file_lists(spark, source_dir)
    answers = corpus.materialize(answer_requests(parsed, corpus.documents(), predictions(corpus)), "request_answers")
    write_table(answers.where(F.col("entry_id").isNull()), corpus.path("requested_paths_missing"))
    return answers


def save_load_model(spark: SparkSession, source_dir: str, view: str = "properties",
                    target: str = "category1") -> DataFrame:
    """Scores of one saved view model before and after a save and reload, per document."""
    from shelfmark.session import new_folder

    corpus = Corpus.of(spark, source_dir)
    model = ensemble_models(corpus)[(view, target)]
    folder = new_folder(spark, source_dir, f"model_copy_{view}_{target}")
    model.save(spark, folder)
    loaded = ViewModel.load(spark, folder)
    if loaded.labels != model.labels:
        raise ValueError("the reloaded class dictionary differs from the saved one")
    folders = all_folder_names(corpus)
    docs = corpus.document_table()
    before = model.score(docs, folders).select("entry_id", F.col("probability").alias("probability_before"))
    after = loaded.score(docs, folders).select("entry_id", F.col("probability").alias("probability_after"))
    j = before.join(after, "entry_id")
    diff = F.array_max(F.zip_with("probability_before", "probability_after", lambda a, b: F.abs(a - b)))
    return j.select("entry_id", "probability_before", "probability_after", F.coalesce(diff, F.lit(0.0))
                    .alias("max_abs_diff"))

