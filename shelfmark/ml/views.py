"""The three feature views of a document, as fitted Spark ML pipelines.

* text: the English body text, cleaned and stemmed, hashed into 10,000 buckets, TF-IDF.
* properties: words of the folder names (hashed, TF-IDF), the indexed file type and the size.
* hierarchy: words of the file's own name (hashed, TF-IDF) and, as a second block, words of
  its folder's sibling names (hashed, TF-IDF with its own document frequencies).

Token preparation has no fitted state and is applied by ``prepare``; everything fitted
(IDF weights, the file-type index) lives in a ``PipelineModel`` saved with the model, so
a document's features never depend on the batch it is scored in.

The hierarchy view never gathers a folder's names into one list and never copies them to
its documents: the sibling block is counted from distinct (folder, name) pairs by
aggregation, weighted once per folder, and its document frequency is the number of
documents per folder summed over the folders containing a bucket.  Only the weighted
sparse vector (at most 10,000 entries) is joined to the documents by parent_id.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import clean_tokens, normalize_tokens, tokenize
from shelfmark.operators.labels import MISSING
from shelfmark.operators.terms import MIN_DOC_FREQ, NUM_BUCKETS, bucket_idf, idf_vector, vector_entries

VIEWS = ("text", "properties", "hierarchy")


def prepare(view: str, docs: DataFrame, stem: bool = True) -> DataFrame:
    """Add the view's token and value columns to document rows (no fitted state)."""
    if view == "text":
        if stem and "text_tokens" in docs.columns:
            # Stemmed tokens already read from a stored token table.
            return docs
        # Documents without text read as the fill value the training rows carry.
        text = F.coalesce(F.col("translatedtext"), F.lit(MISSING))
        return docs.withColumn("text_tokens", clean_tokens(text, stop_words=True, stem=stem))
    if view == "properties":
        return (docs.withColumn("path_tokens", normalize_tokens(tokenize(F.array_join("filepath", " "))))
                .withColumn("filetype_code", F.col("filetype").cast("string"))
                .withColumn("size_value", F.coalesce(F.col("filesize"), F.lit(0)).cast("double")))
    if view == "hierarchy":
        return docs.withColumn("name_tokens", normalize_tokens(tokenize(F.col("filename"))))
    raise ValueError(f"unknown view {view!r}")


def folder_bucket_counts(folders: DataFrame) -> DataFrame:
    """(parent_id, bucket, count): hashed counts of the words of the names in each folder.

    ``folders`` holds distinct (parent_id, name) pairs.  Words are counted per (folder,
    word) with partial aggregation, so a folder holding a large share of all entries is
    spread over many tasks; each distinct word is hashed once, with the same hashing as
    the document blocks.  A folder's result has at most ``NUM_BUCKETS`` rows.
    """
    words = (folders.select("parent_id", F.explode(normalize_tokens(tokenize(F.col("name")))).alias("word"))
             .groupBy("parent_id", "word").agg(F.count(F.lit(1)).alias("n")))
    vocabulary = words.select("word").distinct().select("word", F.array("word").alias("_one"))
    hashed = HashingTF(numFeatures=NUM_BUCKETS, inputCol="_one", outputCol="_tf").transform(vocabulary)
    buckets = vector_entries(hashed, "_tf", "bucket", "_c", keep=["word"]).select("word", "bucket")
    return (words.join(buckets, "word").groupBy("parent_id", "bucket")
            .agg(F.sum("n").cast("double").alias("count")))


@F.udf(VectorUDT())
def _sparse_block(entries):
    # One call per folder, on at most NUM_BUCKETS sorted (bucket, count) pairs.
    return Vectors.sparse(NUM_BUCKETS, [int(e[0]) for e in entries], [float(e[1]) for e in entries])


def folder_count_vectors(folders: DataFrame) -> DataFrame:
    """(parent_id, sibling_tf): each folder's hashed word counts as a sparse vector."""
    entries = folder_bucket_counts(folders).groupBy("parent_id").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("entries"))
    return entries.select("parent_id", _sparse_block("entries").alias("sibling_tf"))


def fit_document_pipeline(view: str, train_docs: DataFrame, weighting: str = "tfidf") -> PipelineModel:
    """Fit the per-document stages of a view on prepared, distinct training documents."""
    if weighting not in ("tfidf", "counts"):
        raise ValueError(f"unknown weighting {weighting!r}")
    tfidf = weighting == "tfidf"
    if view == "text":
        stages = [HashingTF(numFeatures=NUM_BUCKETS, inputCol="text_tokens", outputCol="text_tf")]
        if tfidf:
            stages.append(IDF(minDocFreq=MIN_DOC_FREQ, inputCol="text_tf", outputCol="text_tfidf"))
        stages.append(VectorAssembler(inputCols=["text_tfidf" if tfidf else "text_tf"], outputCol="features"))
    elif view == "properties":
        stages = [HashingTF(numFeatures=NUM_BUCKETS, inputCol="path_tokens", outputCol="path_tf")]
        if tfidf:
            stages.append(IDF(minDocFreq=MIN_DOC_FREQ, inputCol="path_tf", outputCol="path_tfidf"))
        stages += [StringIndexer(inputCol="filetype_code", outputCol="filetype_index", handleInvalid="keep",
                                 stringOrderType="frequencyDesc"),
                   VectorAssembler(inputCols=["path_tfidf" if tfidf else "path_tf", "filetype_index", "size_value"],
                                   outputCol="features", handleInvalid="keep")]
    elif view == "hierarchy":
        stages = [HashingTF(numFeatures=NUM_BUCKETS, inputCol="name_tokens", outputCol="name_tf")]
        if tfidf:
            stages.append(IDF(minDocFreq=MIN_DOC_FREQ, inputCol="name_tf", outputCol="name_tfidf"))
    else:
        raise ValueError(f"unknown view {view!r}")
    return Pipeline(stages=stages).fit(train_docs)


def fit_folder_pipeline(train_docs: DataFrame, folders: DataFrame, weighting: str = "tfidf") -> PipelineModel:
    """Fit the sibling-name block: document frequency counted per training document.

    ``train_docs`` holds distinct training documents with parent_id; ``folders`` the
    distinct (parent_id, name) pairs or their counted (parent_id, sibling_tf) vectors.  A folder's buckets count once for each training
    document in it.  Only the IDF vector (``NUM_BUCKETS`` values) reaches the driver.
    """
    if weighting == "counts":
        return Pipeline(stages=[]).fit(train_docs.limit(0))
    per_folder = (train_docs.groupBy(F.col("parent_id").alias("_folder_id"))
                  .agg(F.count(F.lit(1)).alias("n_docs")))
    n_docs = train_docs.count()
    if "sibling_tf" in folders.columns:
        counts = vector_entries(folders, "sibling_tf", "bucket", "count", keep=["parent_id"])
    else:
        counts = folder_bucket_counts(folders)
    entries = counts.join(per_folder, F.col("parent_id").eqNullSafe(F.col("_folder_id"))).drop("_folder_id")
    idf_rows = bucket_idf(entries, n_docs, MIN_DOC_FREQ, weight_col="n_docs").collect()
    scaling = ElementwiseProduct(scalingVec=Vectors.dense(idf_vector(idf_rows, NUM_BUCKETS)),
                                 inputCol="sibling_tf", outputCol="sibling_tfidf")
    return Pipeline(stages=[scaling]).fit(train_docs.limit(0))


def folder_vectors(folder_model: PipelineModel, folders: DataFrame) -> DataFrame:
    """(parent_id, sibling_vector) for every folder, weighted by the fitted block.

    ``folders`` is either distinct (parent_id, name) pairs or, already counted, the
    (parent_id, sibling_tf) table of ``folder_count_vectors``.
    """
    counted = folders if "sibling_tf" in folders.columns else folder_count_vectors(folders)
    out = folder_model.transform(counted.select("parent_id", "sibling_tf"))
    col = "sibling_tfidf" if "sibling_tfidf" in out.columns else "sibling_tf"
    return out.select("parent_id", F.col(col).alias("sibling_vector"))


def assemble_hierarchy(doc_features: DataFrame, folder_vecs: DataFrame) -> DataFrame:
    """Join each document to its folder's sibling vector and assemble [name block, sibling block].

    Documents whose folder has no row get an empty sibling block.
    """
    name_col = "name_tfidf" if "name_tfidf" in doc_features.columns else "name_tf"
    fv = folder_vecs.withColumnRenamed("parent_id", "_folder_id")
    j = doc_features.join(fv, doc_features.parent_id.eqNullSafe(fv._folder_id), "left").drop("_folder_id")
    # An empty block of the right width, for documents whose folder has no row.
    j = HashingTF(numFeatures=NUM_BUCKETS, inputCol="_no_tokens", outputCol="_empty_block").transform(
        j.withColumn("_no_tokens", F.array().cast("array<string>")))
    j = j.withColumn("sibling_vector", F.coalesce(F.col("sibling_vector"), F.col("_empty_block")))
    out = VectorAssembler(inputCols=[name_col, "sibling_vector"], outputCol="features").transform(j)
    return out.drop("_no_tokens", "_empty_block")
