"""Training and evaluating the view classifiers and their weighted vote.

One split (by entry_id) serves all views and both targets and is drawn before any
featuriser is fitted.  Each view's featurisers are fitted once on the distinct training
documents and shared by the two targets; features are computed once per view, kept in
memory while the classifiers iterate over them, and released afterwards.  The six fitted
models are saved with their featurisers and class dictionaries; held-out predictions are
stored so that every evaluation reads them instead of retraining.

Common file names ("Untitled.pdf") are shared by many documents and many sheet rows, and each pair is a training
row.  Models therefore read every document once, with the number of rows for each of its classes.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from shelfmark.ml.models import ViewModel, fit_featurizer, fit_view_model
from shelfmark.ml.views import VIEWS
from shelfmark.operators import documents as doc_ops
from shelfmark.operators import metrics as M
from shelfmark.operators.labels import MISSING, class_counts, class_totals
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.labels import (TARGETS, class_dictionary, join_labels_table, join_node_labels_table, rank_classes,
                                    split_column)
from shelfmark.session import table_exists, write_table

# Weights of the text, properties and hierarchy views in the vote.
VOTE_WEIGHTS = (1.0, 2.0, 2.0)
# All that a classifier and its evaluation read; texts and tokens are not kept while models learn.
LEARNING_COLUMNS = ["entry_id", "sheet_row", "split", *TARGETS, "features"]
TIE_TOLERANCE = 1e-12


def all_folder_names(corpus: Corpus) -> DataFrame:
    """(parent_id, sibling_tf): hashed word counts of the names in every current folder.

    The counts depend on the listing only, not on any fitted state, so they are built
    once per archive and stored; the hierarchy view only weights and joins them.
    """
    from shelfmark.ml.views import folder_count_vectors

    return corpus.stored("folder_term_counts",
                         lambda: folder_count_vectors(doc_ops.folder_names(corpus.current_files())))


def training_rows(corpus: Corpus) -> DataFrame:
    """Training rows with their split and the document columns every view needs."""
    def build():
        rows = join_labels_table(corpus)
        docs = corpus.document_table().select("entry_id", "filename", "filepath")
        return (rows.join(docs, "entry_id").join(corpus.text_view_tokens(), "entry_id")
                .withColumn("split", split_column(F.col("entry_id"))))
    return corpus.stored("training_rows_split", build)


def labelled_documents(corpus: Corpus, sheet: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Documents that sheet rows name, with their split, the columns that the views read and their ``class_counts``.

    One row per document, or per document and ``keys`` (columns of the sheet).
    """
    docs = corpus.document_table().select("entry_id", "filename", "filepath", "filetype", "filesize", "parent_id")
    classes = class_counts(sheet, ["document_name", *keys], TARGETS)
    return (docs.join(classes, docs.filename == classes.document_name).drop("document_name")
            .join(corpus.text_view_tokens(), "entry_id").withColumn("split", split_column(F.col("entry_id"))))


def training_documents(corpus: Corpus) -> DataFrame:
    """Every labelled document once, as ``labelled_documents`` gives it."""
    return corpus.stored("training_documents", lambda: labelled_documents(corpus, corpus.archive.record_labels))


def dictionaries(corpus: Corpus) -> dict[str, list[str]]:
    """Class names in index order per target, over all training rows (one list per target)."""
    table = corpus.stored("class_dictionary", lambda: rank_classes(class_totals(training_documents(corpus), TARGETS)))
    rows = table.orderBy("target", "class_index").collect()
    out: dict[str, list[str]] = {t: [] for t in TARGETS}
    for r in rows:
        out[r["target"]].append(r["label"])
    return out


def node_dictionaries(corpus: Corpus) -> dict[str, list[str]]:
    """Class names in the order of ``dictionaries``, followed by those that only labelled nodes have."""
    table = corpus.stored("node_class_dictionary", lambda: class_dictionary(join_node_labels_table(corpus)))
    out = {t: list(names) for t, names in dictionaries(corpus).items()}
    for r in table.orderBy("target", "class_index").collect():
        if r["label"] not in out[r["target"]]:
            out[r["target"]].append(r["label"])
    return out


def model_path(corpus: Corpus, view: str, target: str, run: str = "ensemble") -> str:
    return corpus.path(f"models/{run}/{view}_{target}")


def _held_out_rows(model: ViewModel, featured_test: DataFrame, view: str) -> DataFrame:
    target = model.target
    scored = model.predict_features(featured_test, ["entry_id", "split", target])
    return scored.select("entry_id", "split", F.lit(target).alias("target"), F.lit(view).alias("view"),
                         F.col(target).alias("labels"), model.decode(F.col("prediction")).alias("prediction"),
                         "probability")


def per_label(scores: DataFrame) -> DataFrame:
    """Scores with one row per class of ``labels``: ``label``, and ``n_rows`` for the sheet rows that name it."""
    return scores.select("*", F.explode("labels").alias("_l")).select("*", "_l.label", "_l.n_rows").drop("_l", "labels")


def rows_to_learn(featured: DataFrame, target: str) -> DataFrame:
    """(features, <target>, n_rows) of the training documents, one row per document and class."""
    return (featured.where(F.col("split") == "train").select("features", F.explode(target).alias("_l"))
            .select("features", F.col("_l.label").alias(target), "_l.n_rows"))


def vote(probabilities: list[F.Column], weights=VOTE_WEIGHTS) -> F.Column:
    """Weighted mean of equally long probability arrays."""
    total = float(sum(weights))

    def add(weight: float):
        return lambda a, b: a + b * F.lit(weight)

    acc = F.transform(probabilities[0], lambda x: x * F.lit(weights[0]))
    for p, w in zip(probabilities[1:], weights[1:]):
        acc = F.zip_with(acc, p, add(w))
    return F.transform(acc, lambda x: x / F.lit(total))


def vote_index(p: F.Column, tolerance: float = TIE_TOLERANCE) -> F.Column:
    """Index of the largest value; values within ``tolerance`` of it tie and the lowest index wins."""
    # The maximum enters as a second input array, so the lambda never re-evaluates it.
    top = F.array_repeat(F.array_max(p), F.size(p))
    near_top = F.zip_with(p, top, lambda x, m: x >= m - F.lit(tolerance))
    return (F.array_position(near_top, True) - 1).cast("double")


def fit_ensemble(corpus: Corpus, rows: DataFrame, labels: dict[str, list[str]], run: str) -> DataFrame:
    """Fit the view models on the 'train' rows, save them under ``run``, and store their scores of all other rows.

    ``rows``: as ``labelled_documents`` gives them; ``labels``: the classes of each target to learn.
    Columns: entry_id, split, target, view, labels (the document's ``class_counts``), prediction, probability.
    """
    folders = all_folder_names(corpus)
    train_docs = rows.where(F.col("split") == "train").dropDuplicates(["entry_id"])

    def train_view(view: str) -> None:
        featurizer = fit_featurizer(view, train_docs, folders)
        featured = (featurizer.features(rows, folders).select("entry_id", "split", *labels, "features")
                    .persist(StorageLevel.MEMORY_AND_DISK))

        def train_target(target: str) -> DataFrame:
            model = fit_view_model(featurizer, rows_to_learn(featured, target), target, labels[target])
            model.save(corpus.spark, model_path(corpus, view, target, run))
            return _held_out_rows(model, featured.where(F.col("split") != "train"), view)

        with ThreadPoolExecutor(max_workers=len(labels)) as pool:
            held_out = list(pool.map(train_target, labels))
        write_table(_union(held_out), corpus.path(f"heldout/{run}/{view}"))
        featured.unpersist()

    # The views and targets are independent jobs over cached features; submitting them
    # together lets the scheduler fill the executors while each waits on its own steps.
    with ThreadPoolExecutor(max_workers=len(VIEWS)) as pool:
        list(pool.map(train_view, VIEWS))
    return _union([corpus.spark.read.parquet(corpus.path(f"heldout/{run}/{v}")) for v in VIEWS])


def train_ensemble_run(corpus: Corpus) -> DataFrame:
    """Fit and save the six view models; return the stored held-out predictions.

    Columns: entry_id, target, view (text, properties, hierarchy or vote), labels, prediction, probability.
    """
    def build():
        labels = dictionaries(corpus)
        return _with_vote(fit_ensemble(corpus, training_documents(corpus), labels, "ensemble").drop("split"), labels)
    return corpus.stored("ensemble_heldout", build)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def side_by_side(per_view: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., p_text, p_properties, p_hierarchy): the views' probabilities of each row."""
    return per_view.groupBy(*keys).agg(*[F.max(F.when(F.col("view") == v, F.col("probability"))).alias(f"p_{v}") for v in VIEWS])


def vote_rows(per_view: DataFrame, labels: dict[str, list[str]], keys: list[str]) -> DataFrame:
    """(keys..., prediction, probability): the 1:2:2 vote of the views' probabilities; ``keys`` hold the target."""
    p = vote([F.col(f"p_{v}") for v in VIEWS])
    name = F.lit(None).cast("string")
    for t, names in labels.items():
        name = F.when(F.col("target") == t, F.element_at(F.array(*map(F.lit, names)), vote_index(p).cast("int") + 1)).otherwise(name)
    return side_by_side(per_view, keys).select(*keys, name.alias("prediction"), p.alias("probability"))


def _with_vote(per_view: DataFrame, labels: dict[str, list[str]]) -> DataFrame:
    """Add the vote's rows to those of the three views."""
    votes = vote_rows(per_view, labels, ["entry_id", "target", "labels"])
    return per_view.unionByName(votes.withColumn("view", F.lit("vote")))


def ensemble_models(corpus: Corpus) -> dict[tuple[str, str], ViewModel]:
    """The six saved models, training them first when absent."""
    train_ensemble_run(corpus)
    return {(v, t): ViewModel.load(corpus.spark, model_path(corpus, v, t)) for v in VIEWS for t in TARGETS}


# Jobs --------------------------------------------------------------------------------------

def train_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train all views for both targets, save six models, and report held-out quality per view and vote."""
    corpus = Corpus.of(spark, source_dir)
    held = per_label(train_ensemble_run(corpus))
    report = M.summary(held, ["target", "view"])
    return write_table(report, corpus.path("ensemble_evaluation"))


def _view_classifier_output(corpus: Corpus, view: str) -> DataFrame:
    held = train_ensemble_run(corpus).where(F.col("view") == view)
    write_table(M.classification_report(per_label(held)), corpus.path(f"report_{view}"))
    return per_sheet_row(corpus, held)


def per_sheet_row(corpus: Corpus, held: DataFrame) -> DataFrame:
    """Held-out scores of documents (entry_id, target, prediction, probability) repeated for each of their label rows."""
    names = corpus.document_table().select("entry_id", "filename")
    sheet = corpus.archive.record_labels.select("sheet_row", F.col("document_name").alias("filename"), F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.coalesce(t, F.lit(MISSING)).alias("label")) for t in TARGETS])).alias("s"))
    rows = sheet.select("sheet_row", "filename", "s.*")
    return held.join(names, "entry_id").join(rows, ["filename", "target"]).select(
        "entry_id", "sheet_row", "target", "label", "prediction", "probability")


def train_text_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of the text classifier for both targets (model saved, report written)."""
    return _view_classifier_output(Corpus.of(spark, source_dir), "text")


def train_properties_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of the properties classifier for both targets (model saved, report written)."""
    return _view_classifier_output(Corpus.of(spark, source_dir), "properties")


def train_hierarchy_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out predictions of the hierarchy classifier trained on labelled File nodes.

    Evidence is the node's own name and its folder's sibling names; folders are never
    expanded pairwise.
    """
    corpus = Corpus.of(spark, source_dir)
    out_path = corpus.path("hierarchy_nodes_heldout")
    if not table_exists(spark, out_path):
        nodes = join_node_labels_table(corpus).where(F.col("node_kind") == "File")
        rows = (nodes.withColumnRenamed("node_name", "filename")
                .withColumn("split", split_column(F.col("entry_id"))))
        labels = node_dictionaries(corpus)
        folders = all_folder_names(corpus)
        train_docs = rows.where(F.col("split") == "train").dropDuplicates(["entry_id"])
        featurizer = fit_featurizer("hierarchy", train_docs, folders)
        featured = featurizer.features(rows, folders).select(*LEARNING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        outs = []
        for target in TARGETS:
            model = fit_view_model(featurizer, featured.where(F.col("split") == "train"), target, labels[target])
            model.save(spark, model_path(corpus, "hierarchy", target, run="nodes"))
            scored = model.predict_features(featured.where(F.col("split") == "test"), ["entry_id", "sheet_row", target])
            outs.append(scored.select("entry_id", "sheet_row", F.lit(target).alias("target"), F.col(target).alias("label"),
                                      model.decode(F.col("prediction")).alias("prediction"), "probability"))
        write_table(_union(outs), out_path)
        featured.unpersist()
    out = spark.read.parquet(out_path).select("entry_id", "sheet_row", "target", "label", "prediction",
                                              "probability")
    write_table(M.classification_report(out), corpus.path("report_hierarchy_nodes"))
    return out


def _properties_held_out(spark: SparkSession, source_dir: str) -> DataFrame:
    held = train_ensemble_run(Corpus.of(spark, source_dir))
    return per_label(held.where(F.col("view") == "properties"))


def accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the properties classifier per target."""
    return M.accuracy(_properties_held_out(spark, source_dir))


def classification_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class report of the properties classifier per target."""
    return M.classification_report(_properties_held_out(spark, source_dir))


def weighted_f1(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support-weighted F1 of the properties classifier per target."""
    return M.weighted_f1(_properties_held_out(spark, source_dir))


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Confusion counts of the properties classifier per target."""
    return M.confusion_matrix(_properties_held_out(spark, source_dir))


def evaluate_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-class held-out report of the weighted vote, per target (written as the report table)."""
    corpus = Corpus.of(spark, source_dir)
    held = per_label(train_ensemble_run(corpus).where(F.col("view") == "vote"))
    return write_table(M.classification_report(held), corpus.path("ensemble_report"))


def accuracy_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out vote accuracy by top-level area folder and by file type."""
    from shelfmark.functions.paths import area

    corpus = Corpus.of(spark, source_dir)
    held = per_label(train_ensemble_run(corpus).where(F.col("view") == "vote"))
    docs = corpus.documents().select("entry_id", area("path").alias("area"))
    types = corpus.document_table().select("entry_id", F.col("filetype").cast("string").alias("ft"))
    j = held.join(docs, "entry_id", "left").join(types, "entry_id", "left")
    seg = j.select("target", "label", "prediction", "n_rows", F.explode(F.array(
        F.struct(F.lit("area").alias("segment_kind"), F.col("area").alias("segment")),
        F.struct(F.lit("filetype").alias("segment_kind"), F.col("ft").alias("segment")))).alias("s"))
    return M.accuracy(seg.select("target", "s.*", "label", "prediction", "n_rows"), ["target", "segment_kind", "segment"])


def label_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class names in index order as stored with the saved models."""
    corpus = Corpus.of(spark, source_dir)
    models = ensemble_models(corpus)
    rows = []
    for t in TARGETS:
        dicts = {tuple(models[(v, t)].labels) for v in VIEWS}
        if len(dicts) != 1:
            raise ValueError(f"views of {t} disagree on the class dictionary")
        rows += [(t, float(i), name) for i, name in enumerate(dicts.pop())]
    return spark.createDataFrame(rows, "target string, class_index double, label string")
