"""Column functions over '/'-separated archive paths.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document extensions, compared case-sensitively on the base name.
DOCUMENT_SUFFIXES = (".pdf", ".docx", ".doc")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """Text after the last '/', kept exactly."""
    return F.substring_index(_col(path), "/", -1)


def parent_path(path: Column | str) -> Column:
    """The path without its last '/' and what follows; empty when there is no '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def folder_parts(path: Column | str) -> Column:
    """Folder names above the base name, in order, without empty parts: '/a//b/x' gives [a, b]."""
    return F.filter(F.split(parent_path(path), "/", -1), lambda part: part != F.lit(""))


def extension(path: Column | str) -> Column:
    """Text after the last '.'."""
    return F.substring_index(_col(path), ".", -1)


def file_type_code(path: Column | str) -> Column:
    """0.0 for a 'pdf' extension, 1.0 for 'docx', 2.0 otherwise; case-sensitive."""
    ext = extension(path)
    return (F.when(ext == "pdf", F.lit(0.0))
            .when(ext == "docx", F.lit(1.0))
            .otherwise(F.lit(2.0)))


def is_document_name(name: Column | str) -> Column:
    """A base name that ends with a document suffix (case-sensitive) and does not start with '.'."""
    name = _col(name)
    suffix = F.lit(False)
    for s in DOCUMENT_SUFFIXES:
        suffix = suffix | name.endswith(s)
    return suffix & ~name.startswith(".")


def area(path: Column | str) -> Column:
    """The second non-empty '/'-separated part of the path: '/records/Finance/x.pdf' gives 'Finance'."""
    parts = F.filter(F.split(_col(path), "/", -1), lambda part: part != F.lit(""))
    return F.try_element_at(parts, F.lit(2))


def lower_extension(path: Column | str) -> Column:
    """Lower-cased text after the last '.' of the base name, or '' when the name has no '.'."""
    name = base_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
