"""Plain-SQL definitions (DuckDB dialect) of the derived tables many jobs share.

Each constant is one common-table-expression definition over the source tables,
registered under their own names.  The jobs' reference statements are built from these,
and the tests run them in DuckDB to check the Spark jobs row for row.
"""

CURRENT_FILES_CTE = """
current_files AS (
  SELECT DISTINCT entry_id, parent_id, path, is_folder, size_bytes, modified_at, listed_at
  FROM folder_listing
  WHERE crawl_id = (SELECT max(crawl_id) FROM folder_listing)
)"""

DOCUMENTS_CTE = """
current_entries AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS name FROM current_files
),
documents AS (
  SELECT entry_id, path, size_bytes, parent_id, name,
         regexp_extract(path, '[^.]*$') AS ext,
         CASE regexp_extract(path, '[^.]*$') WHEN 'pdf' THEN 0.0 WHEN 'docx' THEN 1.0 ELSE 2.0 END AS filetype
  FROM current_entries
  WHERE NOT is_folder
    AND (suffix(name, '.pdf') OR suffix(name, '.docx') OR suffix(name, '.doc'))
    AND NOT starts_with(name, '.')
)"""

LATEST_ATTEMPTS_CTE = """
latest_attempts AS (
  SELECT entry_id, method, extraction_id, text, error, extracted_at, n_attempts FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id, method ORDER BY extracted_at DESC, extraction_id DESC) AS rn,
           count(*) OVER (PARTITION BY entry_id, method) AS n_attempts
    FROM extractions) WHERE rn = 1
)"""

ROUTED_CTE = """
attempts_per_file AS (
  SELECT entry_id,
         bool_or(method = 'ocr') AS has_ocr,
         max(CASE WHEN method = 'text_layer' THEN text END) AS text_layer,
         max(CASE WHEN method = 'ocr' THEN text END) AS ocr,
         max(CASE WHEN method = 'docx' THEN text END) AS docx,
         max(CASE WHEN method = 'plain' THEN text END) AS plain
  FROM latest_attempts GROUP BY entry_id
),
routed_input AS (
  SELECT d.entry_id, d.filetype, a.*,
         coalesce(a.text_layer IS NOT NULL AND len(string_split(a.text_layer, ' ')) >= 10
                  AND regexp_matches(a.text_layer, '[A-Za-z]'), false) AS usable
  FROM documents d LEFT JOIN attempts_per_file a USING (entry_id)
),
routed AS (
  SELECT entry_id,
         CASE WHEN filetype = 0.0 THEN (CASE WHEN usable THEN 'text_layer' WHEN coalesce(has_ocr, false) THEN 'ocr' END)
              WHEN filetype = 1.0 THEN 'docx' ELSE 'plain' END AS source,
         CASE WHEN filetype = 0.0 THEN NOT usable ELSE false END AS flagged,
         CASE WHEN filetype = 0.0 THEN (CASE WHEN usable THEN text_layer WHEN coalesce(has_ocr, false) THEN ocr END)
              WHEN filetype = 1.0 THEN docx ELSE plain END AS text
  FROM routed_input
)"""

FLAT_CTE = """
flat AS (
  SELECT entry_id,
         CASE WHEN source = 'text_layer' THEN replace(replace(text, chr(10), ''), '   ', '')
              ELSE replace(text, chr(10), '') END AS filetext
  FROM routed
)"""

LATEST_TRANSLATIONS_CTE = """
current_translations AS (
  SELECT source_sha256, translation_id, engine, source_lang, translated_text, n_versions FROM (
    SELECT *, row_number() OVER (PARTITION BY source_sha256 ORDER BY translated_at DESC, translation_id DESC) AS rn,
           count(*) OVER (PARTITION BY source_sha256) AS n_versions
    FROM translations) WHERE rn = 1
)"""

ENGLISH_CTE = """
english AS (
  SELECT r.entry_id,
         CASE WHEN r.text IS NULL THEN NULL
              WHEN t.translation_id IS NOT NULL THEN replace(t.translated_text, chr(10), '')
              ELSE f.filetext END AS translatedtext,
         (r.text IS NOT NULL AND t.translation_id IS NOT NULL) AS translated,
         CASE WHEN r.text IS NOT NULL THEN t.translation_id END AS translation_id
  FROM routed r JOIN flat f USING (entry_id)
  LEFT JOIN current_translations t ON t.source_sha256 = sha256(r.text)
)"""

DOCUMENT_TABLE_CTE = """
document_table AS (
  SELECT d.entry_id, d.name AS filename,
         list_filter(string_split(regexp_extract(d.path, '^(.*)/[^/]*$', 1), '/'), lambda x: x <> '') AS filepath,
         d.filetype, d.size_bytes AS filesize, f.filetext, e.translatedtext, e.translated, d.parent_id
  FROM documents d JOIN flat f USING (entry_id) JOIN english e USING (entry_id)
)"""

# The chains of definitions each statement needs, in dependency order.
DOCUMENT_CHAIN = [CURRENT_FILES_CTE, DOCUMENTS_CTE]
ROUTED_CHAIN = DOCUMENT_CHAIN + [LATEST_ATTEMPTS_CTE, ROUTED_CTE]
FLAT_CHAIN = ROUTED_CHAIN + [FLAT_CTE]
DOCUMENT_TABLE_CHAIN = FLAT_CHAIN + [LATEST_TRANSLATIONS_CTE, ENGLISH_CTE, DOCUMENT_TABLE_CTE]


def with_ctes(ctes: list[str], select: str) -> str:
    """A statement: the given definitions followed by a final SELECT."""
    return "WITH " + ",".join(ctes) + "\n" + select
