"""Why a document got its category1: the words that spoke most for it.

A word's effect is what the vote for the document's class loses once the word is taken out of one source: the text,
the folder names, the file's own name or the names beside it.  The words beside a document are those of its whole
folder.  Of the words of one bucket the more frequent ones have the greater effect, so a folder keeps the few most
frequent words of each bucket and stays of bounded size.  Large folders are worked on in several groups of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions.text import normalize_tokens, tokenize
from shelfmark.ml.explain import bucket_scores, lost_probability, word_bucket
from shelfmark.ml.folder_scores import hierarchy_raw_scores
from shelfmark.ml.models import ViewModel
from shelfmark.ml.views import VIEWS
from shelfmark.operators import documents as doc_ops
from shelfmark.plans.classify import decode, document_scores, voted
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.training import VOTE_WEIGHTS, all_folder_names, ensemble_models
from shelfmark.session import new_folder, write_table

N_WORDS = 5
DOCUMENTS_PER_GROUP = 5_000
CELLS_PER_BLOCK = 2_000_000
SHARE = dict(zip(VIEWS, (w / sum(VOTE_WEIGHTS) for w in VOTE_WEIGHTS)))
VIEW_OF = {"text": "text", "folders": "properties", "name": "hierarchy", "neighbours": "hierarchy"}
EFFECTS = "entry_id long, source string, word string, effect double"


def documents_to_explain(docs: DataFrame, folders: DataFrame, models: dict[str, ViewModel]) -> DataFrame:
    """(entry_id, parent_id, words per source, raw class scores per view) of document rows with their ``text_tokens``."""
    out = hierarchy_raw_scores(docs, folders, {"own": models["hierarchy"]}).withColumnRenamed("raw_hierarchy_own", "raw_hierarchy")
    for view in ("text", "properties"):
        scorer = models[view].classifier.copy().setRawPredictionCol("_raw").setPredictionCol("").setProbabilityCol("")
        out = scorer.transform(models[view].features(out)).withColumn(f"raw_{view}", vector_to_array("_raw")).drop("_raw", "features")
    no_words = F.array().cast("array<string>")
    return out.select("entry_id", "parent_id", *[f"raw_{v}" for v in VIEWS],
                      F.when(F.col("translatedtext").isNotNull(), F.col("text_tokens")).otherwise(no_words).alias("text"),
                      normalize_tokens(tokenize(F.array_join("filepath", " "))).alias("folders"),
                      normalize_tokens(tokenize("filename")).alias("name"))


def _greatest(effects: np.ndarray, count: int = N_WORDS) -> np.ndarray:
    """Positions of the greatest effects above 0."""
    top = np.argpartition(-effects, count - 1)[:count] if len(effects) > count else np.arange(len(effects))
    return top[effects[top] > 0]


def effects_of_own_words(docs: DataFrame, tables: dict[str, np.ndarray]) -> DataFrame:
    """The words of each document's text, folders and name with the greatest effects.  ``docs`` have a ``class_index``."""
    sources = ("text", "folders", "name")

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc in batch.itertuples():
                for source in sources:
                    counts = Counter(w for w in getattr(doc, source) if w is not None)
                    if not counts:
                        continue
                    words, view = list(counts), VIEW_OF[source]
                    removed = tables[source][[word_bucket(w) for w in words]] * np.array(list(counts.values()))[:, None]
                    scores = np.array(getattr(doc, f"raw_{view}"), float)[None]
                    lost = SHARE[view] * lost_probability(scores, np.array([doc.class_index]), removed)[0]
                    found += [(doc.entry_id, source, words[i], lost[i]) for i in _greatest(lost)]
            yield pd.DataFrame(found, columns=["entry_id", "source", "word", "effect"])

    return docs.select("entry_id", "class_index", *sources, *[f"raw_{v}" for v in VIEWS]).mapInPandas(explain, EFFECTS)


def folder_words(names: DataFrame) -> DataFrame:
    """(parent_id, word, bucket, n): per folder and bucket, the words found most often in the folder's names."""
    @F.pandas_udf("int")
    def bucket(words: pd.Series) -> pd.Series:
        return words.map(word_bucket)

    counts = (names.select("parent_id", F.explode(normalize_tokens(tokenize("name"))).alias("word"))
              .groupBy("parent_id", "word").agg(F.count(F.lit(1)).alias("n")).withColumn("bucket", bucket("word")))
    order = Window.partitionBy("parent_id", "bucket").orderBy(F.desc("n"), "word")
    return counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= N_WORDS).drop("_rank")


def effects_of_neighbours(docs: DataFrame, words: DataFrame, table: np.ndarray) -> DataFrame:
    """The words in the names of each document's folder with the greatest effects."""
    def explain(group: pd.DataFrame, beside: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(group) and len(beside):
            removed = table[beside["bucket"].to_numpy()] * beside["n"].to_numpy()[:, None]
            names = beside["word"].to_numpy()
            step = max(1, CELLS_PER_BLOCK // len(beside))
            for at in range(0, len(group), step):
                block = group.iloc[at:at + step]
                lost = lost_probability(np.array(block["raw_hierarchy"].tolist(), float), block["class_index"].to_numpy(), removed)
                for entry_id, own in zip(block["entry_id"], SHARE["hierarchy"] * lost):
                    found += [(entry_id, "neighbours", names[i], own[i]) for i in _greatest(own)]
        return pd.DataFrame(found, columns=["entry_id", "source", "word", "effect"])

    n_groups = F.ceil(F.count(F.lit(1)) / DOCUMENTS_PER_GROUP).cast("int")
    groups = docs.groupBy("parent_id").agg(n_groups.alias("n_groups"))
    dealt = (docs.select("entry_id", "parent_id", "class_index", "raw_hierarchy").join(groups, "parent_id")
             .withColumn("part", F.pmod(F.xxhash64("entry_id"), "n_groups").cast("int")).drop("n_groups"))
    copies = words.join(groups, "parent_id").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_groups") - 1))).drop("n_groups")
    keys = ["parent_id", "part"]
    return dealt.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInPandas(explain, EFFECTS)


def explain_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per current document, up to five words that spoke most for its category1, with their source and effect.

    ``effect`` is what the vote for the class loses without the word.  The saved models are used as they are.
    """
    corpus = Corpus.of(spark, source_dir)
    models = {v: m for (v, t), m in ensemble_models(corpus).items() if t == "category1"}
    docs = corpus.document_table().join(corpus.text_view_tokens(), "entry_id")
    classes = voted(document_scores(corpus)).select("entry_id", F.col("i_category1").cast("int").alias("class_index"))
    scored = write_table(documents_to_explain(docs, all_folder_names(corpus), models).join(classes, "entry_id"),
                         new_folder(spark, source_dir, "documents_to_explain"))
    tables = bucket_scores(models)
    effects = effects_of_own_words(scored, tables).unionByName(
        effects_of_neighbours(scored, folder_words(doc_ops.folder_names(corpus.current_files())), tables["neighbours"]))
    order = Window.partitionBy("entry_id").orderBy(F.desc("effect"), "source", "word")
    best = effects.withColumn("position", F.row_number().over(order)).where(F.col("position") <= N_WORDS)
    return best.join(classes, "entry_id").select("entry_id", "position", decode(F.col("class_index"), models["text"].labels).alias("category1"),
                                                 "source", "word", "effect")
