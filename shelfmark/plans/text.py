"""Jobs over document text: routing, translation, language, duplicates, tokens, terms and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.paths import area, file_type_code
from shelfmark.functions import text as text_fn
from shelfmark.ml import views as V
from shelfmark.operators import documents as doc_ops
from shelfmark.operators import duplicates as dup_ops
from shelfmark.operators import embeddings as emb_ops
from shelfmark.operators import extraction as ext_ops
from shelfmark.operators import language as lang_ops
from shelfmark.operators import terms as term_ops
from shelfmark.operators.common import bounded_broadcast
from shelfmark.operators.listing import document_flag
from shelfmark.plans.corpus import Corpus
from shelfmark.plans.sql_parts import (ENGLISH_CTE, FLAT_CHAIN, LATEST_ATTEMPTS_CTE, LATEST_TRANSLATIONS_CTE,
                                       ROUTED_CHAIN, with_ctes)
from shelfmark.session import write_table

# Largest lemma lexicon broadcast to every task: a million (form, lemma) pairs of short
# words is some tens of megabytes; a larger lexicon is joined by shuffle.
MAX_BROADCAST_FORMS = 1_000_000


def dedupe_extractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest extraction attempt per file and method."""
    return ext_ops.dedupe_extractions(Corpus.of(spark, source_dir).archive.extractions)


def route_scanned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's body text: text layer unless scanned, then OCR."""
    return Corpus.of(spark, source_dir).routed_text()


def plan_extractions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extractions still to run on current documents: none yet, older than the file, or failed."""
    corpus = Corpus.of(spark, source_dir)
    documents = corpus.current_files().where(document_flag()).select(
        "entry_id", "path", "size_bytes", "modified_at", file_type_code("path").alias("filetype"))
    return ext_ops.extractions_due(documents, corpus.archive.extractions)


def flatten_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed text without line feeds (and without text-layer three-space runs)."""
    return ext_ops.flatten_text(Corpus.of(spark, source_dir).routed_text())


def detect_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document's flattened text."""
    return lang_ops.detect_language(flatten_text(spark, source_dir))


def latest_translations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current translation per source text."""
    return ext_ops.latest_translations(Corpus.of(spark, source_dir).archive.translations)


def route_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    """English body text per document: stored translation or the text itself."""
    corpus = Corpus.of(spark, source_dir)
    routed = corpus.routed_text()
    return ext_ops.route_translation(routed, ext_ops.flatten_text(routed),
                                     ext_ops.latest_translations(corpus.archive.translations))


def text_quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simple signs of junk text per document."""
    return ext_ops.text_quality_flags(Corpus.of(spark, source_dir).routed_text())


def exact_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose flattened text equals another document's."""
    return dup_ops.exact_duplicate_texts(flatten_text(spark, source_dir))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of documents with nearly the same 5-word shingles (Jaccard at least 0.8)."""
    return dup_ops.near_duplicate_documents(Corpus.of(spark, source_dir).routed_text(), "text")


def tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word and punctuation tokens of each document's English text."""
    return Corpus.of(spark, source_dir).tokens().select("entry_id", "tokens")


def normalize_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case letter-only tokens."""
    return Corpus.of(spark, source_dir).tokens().select("entry_id", F.col("normalized").alias("tokens"))


def remove_stop_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised tokens without English stop words."""
    return Corpus.of(spark, source_dir).tokens().select("entry_id", F.col("cleaned").alias("tokens"))


def stem_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Porter stems of the stop-word-free tokens."""
    return Corpus.of(spark, source_dir).stems()


def lemmatize(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each token replaced by its lemma (smallest by code point when a form has several).

    Tokens are exploded with their positions, looked up in the broadcast lexicon, and
    gathered back per document in position order (partial aggregation keeps one list per
    document and task before the shuffle).
    """
    lemmas = bounded_broadcast(lexicon.groupBy("form").agg(F.min("lemma").alias("lemma")), MAX_BROADCAST_FORMS)
    exploded = tokens.select("entry_id", F.posexplode("tokens").alias("pos", "token"))
    looked = exploded.join(lemmas, exploded.token == lemmas.form, "left").select(
        "entry_id", "pos", F.coalesce("lemma", "token").alias("t"))
    gathered = looked.groupBy("entry_id").agg(F.sort_array(F.collect_list(F.struct("pos", "t"))).alias("s"))
    return (tokens.select("entry_id").join(gathered, "entry_id", "left")
            .select("entry_id", F.coalesce(F.transform("s", lambda x: x["t"]), F.array().cast("array<string>"))
                    .alias("tokens")))


def lemmatize_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised tokens replaced by their dictionary forms."""
    return lemmatize(normalize_tokens(spark, source_dir), Corpus.of(spark, source_dir).archive.lemma_lexicon)


def sentences(corpus: Corpus) -> DataFrame:
    return corpus.document_table().select(
        "entry_id", F.posexplode(text_fn.split_sentences("translatedtext")).alias("position", "sentence")).select(
        "entry_id", F.col("position").cast("int").alias("position"), "sentence")


def split_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per sentence of each document's English text."""
    return sentences(Corpus.of(spark, source_dir))


def assemble_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sentence rebuilt from its normalised, stop-word-free tokens."""
    s = sentences(Corpus.of(spark, source_dir))
    return s.select("entry_id", "position",
                    F.array_join(remove_stop_words_col(F.col("sentence")), " ").alias("text"))


def remove_stop_words_col(text: F.Column) -> F.Column:
    return text_fn.remove_stop_words(text_fn.normalize_tokens(text_fn.tokenize(text)))


def term_document_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corpus vocabulary of stems with document frequency and total count."""
    return term_ops.term_document_frequency(Corpus.of(spark, source_dir).stems())


def count_vectorize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stem counts over the 10,000 most frequent stems found in at least 5 documents."""
    return term_ops.count_vectorize(Corpus.of(spark, source_dir).stems())


def hashing_tf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stem counts per document in 10,000 hash buckets."""
    return term_ops.hashing_tf(Corpus.of(spark, source_dir).stems())


def idf_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """TF-IDF weight of each stem in each document, rare stems weighted zero."""
    return term_ops.idf_weights(Corpus.of(spark, source_dir).stems())


def text_term_view(spark: SparkSession, source_dir: str, mode: str = "tfidf") -> DataFrame:
    """Hashed stem counts or TF-IDF weights per document and bucket."""
    corpus = Corpus.of(spark, source_dir)
    stems = corpus.stems()
    return term_ops.text_term_view(term_ops.hashing_tf(stems), stems.count(), mode)


def approx_distinct_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct normalised words per top-level area folder (HyperLogLog, 1% error)."""
    corpus = Corpus.of(spark, source_dir)
    docs = corpus.documents().select("entry_id", area("path").alias("area"))
    per_area = docs.groupBy("area").agg(F.count(F.lit(1)).alias("n_documents"))
    words = (corpus.tokens().select("entry_id", F.explode("normalized").alias("w")).join(docs, "entry_id")
             .groupBy("area").agg(F.approx_count_distinct("w", 0.01).alias("distinct_terms")))
    return per_area.join(words, "area", "left").select(
        "area", "n_documents", F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"))


def properties_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sparse property features per document: folder-word TF-IDF (0-9999), file type index, size."""
    from shelfmark.ml.models import fit_featurizer

    corpus = Corpus.of(spark, source_dir)
    docs = corpus.document_table()
    featurizer = fit_featurizer("properties", docs)
    featured = featurizer.features(docs)
    entries = term_ops.vector_entries(featured, "features", "feature", "value")
    return entries.where(F.col("value") != 0.0)


def hierarchy_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name TF-IDF per document (features 0-9999) and sibling-name TF-IDF per folder (10000-19999)."""
    from shelfmark.ml.models import fit_featurizer

    corpus = Corpus.of(spark, source_dir)
    docs = corpus.document_table()
    # Block B covers the folders holding documents, as the folder_siblings table does.
    doc_folders = docs.select(F.col("parent_id").alias("_doc_folder")).distinct()
    folders = doc_ops.folder_names(corpus.current_files()).join(
        doc_folders, F.col("parent_id").eqNullSafe(F.col("_doc_folder")), "left_semi")
    featurizer = fit_featurizer("hierarchy", docs, folders)
    named = featurizer.doc_model.transform(V.prepare("hierarchy", docs))
    name_col = "name_tfidf" if "name_tfidf" in named.columns else "name_tf"
    doc_rows = term_ops.vector_entries(named, name_col, "feature", "value").select(
        F.lit("document").alias("owner"), F.col("entry_id").alias("owner_id"), "feature", "value")
    fv = V.folder_vectors(featurizer.folder_model, folders)
    folder_rows = term_ops.vector_entries(fv, "sibling_vector", "feature", "value", keep=["parent_id"]).select(
        F.lit("folder").alias("owner"), F.col("parent_id").alias("owner_id"),
        (F.col("feature") + term_ops.NUM_BUCKETS).alias("feature"), "value")
    return doc_rows.unionByName(folder_rows).where(F.col("value") != 0.0)


def _cleaned(corpus: Corpus) -> DataFrame:
    return corpus.tokens().select("entry_id", F.col("cleaned").alias("tokens"))


def lookup_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Static vector of every cleaned token; zeros for unknown words."""
    corpus = Corpus.of(spark, source_dir)
    return emb_ops.lookup_word_vectors(_cleaned(corpus), corpus.archive.term_vectors)


def pooled_embeddings(corpus: Corpus) -> DataFrame:
    def build():
        tv = corpus.archive.term_vectors
        dim = emb_ops.vector_size(tv)
        looked = emb_ops.lookup_word_vectors(_cleaned(corpus), tv, dim=dim)
        return emb_ops.mean_pool(looked, corpus.documents(), dim=dim)
    return corpus.stored("document_embeddings", build)


def mean_pool(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of each document's token vectors, unknown words counting as zeros."""
    return pooled_embeddings(Corpus.of(spark, source_dir))


def explode_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One mean-pooled vector per sentence of each document."""
    corpus = Corpus.of(spark, source_dir)
    s = sentences(corpus).select("entry_id", F.col("position").alias("sentence"),
                                 remove_stop_words_col(F.col("sentence")).alias("tokens"))
    tv = corpus.archive.term_vectors
    dim = emb_ops.vector_size(tv)
    keys = ["entry_id", "sentence"]
    looked = emb_ops.lookup_word_vectors(s, tv, keys=keys, dim=dim)
    pooled = emb_ops.mean_pool(looked, s, keys=keys, dim=dim)
    return pooled.select("entry_id", F.col("sentence").alias("position"), F.col("embedding").alias("vector"))


def drop_zero_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents whose pooled vector has some non-zero value."""
    return emb_ops.drop_zero_vectors(pooled_embeddings(Corpus.of(spark, source_dir)))


def text_embedding_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense text features per document from static word vectors (non-zero ones only)."""
    kept = emb_ops.drop_zero_vectors(pooled_embeddings(Corpus.of(spark, source_dir)))
    return kept.select("entry_id", F.col("embedding").alias("features"))


def train_word_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word vectors learned from the corpus itself (saved as a term-vector table)."""
    corpus = Corpus.of(spark, source_dir)
    vectors = emb_ops.train_word_vectors(_cleaned(corpus), seed=42)
    return write_table(vectors, corpus.path("learned_term_vectors"))


# Reference statements (DuckDB) of what the jobs above return ------------------------------

DEDUPE_EXTRACTIONS_SQL = with_ctes([LATEST_ATTEMPTS_CTE], "SELECT * FROM latest_attempts")

ROUTE_SCANNED_SQL = with_ctes(ROUTED_CHAIN, "SELECT entry_id, source, flagged, text FROM routed")

FLATTEN_TEXT_SQL = with_ctes(FLAT_CHAIN, "SELECT entry_id, filetext FROM flat")

LATEST_TRANSLATIONS_SQL = with_ctes([LATEST_TRANSLATIONS_CTE], "SELECT * FROM current_translations")

ROUTE_TRANSLATION_SQL = with_ctes(FLAT_CHAIN + [LATEST_TRANSLATIONS_CTE, ENGLISH_CTE], "SELECT * FROM english")

TEXT_QUALITY_FLAGS_SQL = with_ctes(ROUTED_CHAIN, """
SELECT r.entry_id, CAST(length(r.text) AS BIGINT) AS n_chars,
       CAST(CASE WHEN r.text IS NULL THEN 0 ELSE len(string_split(r.text, chr(10))) END AS BIGINT) AS n_lines,
       CAST(coalesce(m.max_line_repeat, 0) AS BIGINT) AS max_line_repeat,
       coalesce(contains(r.text, chr(65533)), false) AS has_replacement, r.flagged
FROM routed r
LEFT JOIN (
  SELECT entry_id, max(n) AS max_line_repeat FROM (
    SELECT entry_id, line, count(*) AS n
    FROM (SELECT entry_id, unnest(string_split(text, chr(10))) AS line FROM routed WHERE text IS NOT NULL)
    GROUP BY entry_id, line)
  GROUP BY entry_id) m USING (entry_id)""")

EXACT_DUPLICATE_TEXTS_SQL = with_ctes(FLAT_CHAIN, """
SELECT entry_id, text_sha256, group_size, first_entry_id FROM (
  SELECT entry_id, sha256(filetext) AS text_sha256,
         count(*) OVER (PARTITION BY filetext) AS group_size,
         min(entry_id) OVER (PARTITION BY filetext) AS first_entry_id
  FROM flat WHERE filetext IS NOT NULL AND trim(filetext) <> '')
WHERE group_size >= 2""")

PLAN_EXTRACTIONS_SQL = with_ctes(ROUTED_CHAIN + ["""
needed AS (
  SELECT entry_id, CASE filetype WHEN 0.0 THEN 'text_layer' WHEN 1.0 THEN 'docx' ELSE 'plain' END AS method FROM documents
  UNION ALL SELECT entry_id, 'ocr' FROM routed WHERE flagged),
judged AS (
  SELECT n.entry_id, n.method, d.path, d.size_bytes, coalesce(a.n_attempts, 0) AS n_attempts,
         CASE WHEN a.entry_id IS NULL THEN 'missing' WHEN a.extracted_at < f.modified_at THEN 'outdated'
              WHEN a.error IS NOT NULL THEN 'failed' END AS reason
  FROM needed n JOIN documents d USING (entry_id) JOIN current_files f USING (entry_id)
  LEFT JOIN latest_attempts a ON a.entry_id = n.entry_id AND a.method = n.method)"""], """
SELECT entry_id, method, path, size_bytes, reason, n_attempts FROM judged j
WHERE reason IS NOT NULL AND NOT (method = 'ocr' AND EXISTS (
  SELECT 1 FROM judged t WHERE t.entry_id = j.entry_id AND t.method = 'text_layer' AND t.reason IN ('missing', 'outdated')))""")
