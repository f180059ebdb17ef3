"""Choosing each document's body text from extraction attempts, and its English form.

A pdf has an embedded text layer and often an OCR attempt; scanned pdfs give a text layer
that is empty or junk.  Attempts are retried, so the latest attempt per file and method
wins.  Translations are looked up by the SHA-256 of the routed text, so identical texts
share one translation.

Which attempt wins, and which translation belongs to it, is decided on ids, times and digests.
Texts are fetched by id afterwards, so no aggregation carries them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METHODS = ("text_layer", "ocr", "docx", "plain")


def dedupe_extractions(extractions: DataFrame) -> DataFrame:
    """The latest attempt per (entry_id, method): greatest extracted_at, then extraction_id.

    A failed latest attempt is kept; an earlier success does not replace it.
    """
    winners = (extractions.groupBy("entry_id", "method")
               .agg(F.max_by("extraction_id", F.struct("extracted_at", "extraction_id")).alias("extraction_id"),
                    F.count(F.lit(1)).alias("n_attempts")).select("extraction_id", "n_attempts"))
    return (extractions.join(winners.hint("shuffle_hash"), "extraction_id")
            .select("entry_id", "method", "extraction_id", "text", "error", "extracted_at", "n_attempts"))


def usable_text_layer(text: F.Column) -> F.Column:
    """False when a text layer looks scanned: null, under 10 single-space pieces, or no ASCII letter."""
    return (text.isNotNull()
            & (F.size(F.split(text, " ", -1)) >= 10)
            & text.rlike("[A-Za-z]"))


def choose_attempts(documents: DataFrame, extractions: DataFrame) -> DataFrame:
    """Which attempt gives each document its body text, without the text itself.

    A pdf takes its text layer unless it looks scanned, then its OCR text; other files have one method.  ``documents``
    needs entry_id and filetype.  Columns: entry_id, ``source`` (the method), ``flagged`` (a pdf that looks scanned),
    ``extraction_id`` (null: no attempt) and ``text_sha256``.
    """
    m, text = F.col("method"), F.col("text")
    usable = F.coalesce((m == "text_layer") & usable_text_layer(text), F.lit(False))
    attempts = extractions.where(m.isin(*METHODS)).select(
        "entry_id", "method", F.struct("extracted_at", "extraction_id").alias("order"),
        F.struct("extraction_id", usable.alias("usable"), F.sha2(text, 256).alias("text_sha256")).alias("attempt"))
    per_file = attempts.groupBy("entry_id").agg(*[
        F.max_by("attempt", F.when(m == method, F.col("order"))).alias(method) for method in METHODS])
    usable = F.coalesce(F.col("text_layer.usable"), F.lit(False))
    is_pdf = F.col("filetype") == 0.0
    source = (F.when(is_pdf, F.when(usable, "text_layer").when(F.col("ocr").isNotNull(), "ocr"))
              .when(F.col("filetype") == 1.0, "docx").otherwise("plain"))
    chosen = (F.when(is_pdf, F.when(usable, F.col("text_layer")).otherwise(F.col("ocr")))
              .when(F.col("filetype") == 1.0, F.col("docx")).otherwise(F.col("plain")))
    return (documents.select("entry_id", "filetype").join(per_file, "entry_id", "left")
            .select("entry_id", source.alias("source"), (is_pdf & ~usable).alias("flagged"), chosen.alias("attempt"))
            .select("entry_id", "source", "flagged", "attempt.extraction_id", "attempt.text_sha256"))


def fetch_by_id(rows: DataFrame, table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``rows`` with ``text_col`` of the row of ``table`` that their ``id_col`` names, else null.

    Rows without an id are dealt by their entry_id, so they don't meet in one task.
    """
    own = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("none "), F.col("entry_id").cast("string")))
    texts = table.select(F.col(id_col).cast("string").alias("_id"), text_col)
    return rows.withColumn("_id", own).join(texts, "_id", "left").drop("_id")


def route_scanned(documents: DataFrame, extractions: DataFrame) -> DataFrame:
    """Each document's body text: a pdf's text layer unless it looks scanned, then its OCR text."""
    chosen = choose_attempts(documents, extractions).select("entry_id", "source", "flagged", "extraction_id")
    return fetch_by_id(chosen.hint("shuffle_hash"), extractions, "extraction_id", "text").drop("extraction_id")


def flatten(text: F.Column, source: F.Column | None = None, replacement: str = "") -> F.Column:
    """Replace every line feed by ``replacement``; for text-layer sources then delete each
    run of three spaces, left to right without overlap (five spaces leave two)."""
    if replacement not in ("", " "):
        raise ValueError("replacement must be '' or ' '")
    out = F.replace(text, F.lit("\n"), F.lit(replacement))
    if source is None:
        return out
    return F.when(source == "text_layer", F.replace(out, F.lit("   "), F.lit(""))).otherwise(out)


def flatten_text(routed: DataFrame, replacement: str = "") -> DataFrame:
    """Routed text without line feeds (and without text-layer three-space runs)."""
    return routed.select("entry_id", flatten(F.col("text"), F.col("source"), replacement).alias("filetext"))


def latest_translations(translations: DataFrame) -> DataFrame:
    """The current translation per source text: greatest translated_at, then translation_id."""
    winners = latest_versions(translations).select("translation_id", "n_versions")
    return (translations.join(winners.hint("shuffle_hash"), "translation_id")
            .select("source_sha256", "translation_id", "engine", "source_lang", "translated_text", "n_versions"))


def latest_versions(translations: DataFrame) -> DataFrame:
    """(source_sha256, translation_id, n_versions): which translation of each source text is current."""
    return translations.groupBy("source_sha256").agg(
        F.max_by("translation_id", F.struct("translated_at", "translation_id")).alias("translation_id"),
        F.count(F.lit(1)).alias("n_versions"))


def route_translation(routed: DataFrame, flattened: DataFrame, current_translations: DataFrame,
                      replacement: str = "") -> DataFrame:
    """English body text per document: its stored translation when one exists, else itself.

    The lookup key is the lower-case hex SHA-256 of the UTF-8 bytes of the unflattened text.
    ``flattened`` holds (entry_id, filetext).
    """
    docs = routed.select("entry_id", "text").join(flattened, "entry_id").withColumn("h", F.sha2(F.col("text"), 256))
    tr = current_translations.select(F.col("source_sha256").alias("h"), "translation_id", "translated_text")
    j = docs.join(tr, "h", "left")
    matched = F.col("translation_id").isNotNull() & F.col("text").isNotNull()
    translated_text = flatten(F.col("translated_text"), None, replacement)
    return j.select(
        "entry_id",
        F.when(F.col("text").isNull(), F.lit(None).cast("string"))
        .when(matched, translated_text).otherwise(F.col("filetext")).alias("translatedtext"),
        matched.alias("translated"),
        F.when(matched, F.col("translation_id")).alias("translation_id"))


def _longest_run(sorted_values: F.Column) -> F.Column:
    """Length of the longest run of equal neighbours in a sorted array, 0 when empty."""
    init = F.struct(F.lit(None).cast("string").alias("prev"), F.lit(0).cast("long").alias("run"),
                    F.lit(0).cast("long").alias("best"))

    def step(acc, x):
        run = F.when(acc["prev"] == x, acc["run"] + 1).otherwise(F.lit(1).cast("long"))
        return F.struct(x.alias("prev"), run.alias("run"), F.greatest(acc["best"], run).alias("best"))

    return F.aggregate(sorted_values, init, step, lambda acc: acc["best"])


def text_quality_flags(routed: DataFrame) -> DataFrame:
    """Per document: length, line count, most repeated line, replacement characters, scan flag.

    All per-row array work; no shuffle.
    """
    t = F.col("text")
    lines = F.split(t, "\n", -1)
    return routed.select(
        "entry_id",
        F.char_length(t).cast("long").alias("n_chars"),
        F.when(t.isNull(), F.lit(0)).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.when(t.isNull(), F.lit(0)).otherwise(_longest_run(F.sort_array(lines))).cast("long")
        .alias("max_line_repeat"),
        F.coalesce(F.instr(t, "\ufffd") > 0, F.lit(False)).alias("has_replacement"),
        "flagged")


def extractions_due(documents: DataFrame, extractions: DataFrame) -> DataFrame:
    """The text extractions that current documents still need, with the ``reason`` for each.

    ``documents`` needs entry_id, path, size_bytes, modified_at and filetype.  Each needs the method of its
    type; a pdf whose text layer looks scanned needs ``ocr`` too, once that text layer is up to date.  A latest
    attempt can be ``missing``, ``outdated`` (older than the file's last change) or ``failed``.
    """
    latest = dedupe_extractions(extractions).select("entry_id", "method", "error", "extracted_at", "n_attempts")
    attempt = F.struct("error", "extracted_at", "n_attempts")
    own = (F.when(F.col("filetype") == 0.0, "text_layer").when(F.col("filetype") == 1.0, "docx").otherwise("plain"))
    flagged = choose_attempts(documents, extractions).select("entry_id", "flagged")

    def reason(of: str) -> F.Column:
        return (F.when(F.col(of).isNull(), "missing").when(F.col(f"{of}.extracted_at") < F.col("modified_at"), "outdated")
                .when(F.col(f"{of}.error").isNotNull(), "failed"))

    def due(method: F.Column, of: str, why: F.Column) -> F.Column:
        return F.struct(method.alias("method"), why.alias("reason"), F.coalesce(F.col(f"{of}.n_attempts"), F.lit(0)).cast("long").alias("n_attempts"))

    waits = F.coalesce(reason("first").isin("missing", "outdated"), F.lit(False))
    rows = (documents.withColumn("method", own).join(latest.select("entry_id", "method", attempt.alias("first")), ["entry_id", "method"], "left")
            .join(latest.where("method = 'ocr'").select("entry_id", attempt.alias("second")), "entry_id", "left")
            .join(flagged, "entry_id"))
    both = F.array(due(F.col("method"), "first", reason("first")),
                   due(F.lit("ocr"), "second", F.when(F.col("flagged") & ~waits, reason("second"))))
    return (rows.select("entry_id", "path", "size_bytes", F.explode(both).alias("due")).where("due.reason is not null")
            .select("entry_id", "due.method", "path", "size_bytes", "due.reason", "due.n_attempts"))
