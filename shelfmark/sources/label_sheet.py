"""Reading the label sheet as records staff export it: a CSV with spaced headers.

The export names its columns for people ("Category 1 (Mandatory)"); they are renamed to
the sheet's table names in one projection, the retention class is dropped, and every
missing category string is filled.  The schema is declared, so no inference pass runs
over the file, and quoted fields may hold commas, quotes and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmark.operators.labels import MISSING

# Header of the exported sheet, and the table column each one becomes.
EXPORT_HEADERS = {
    "Document Name": "document_name",
    "Location": "location",
    "Category 1 (Mandatory)": "category1",
    "Category 2 (Optional)": "category2",
    "Category 3 (Optional)": "category3",
}

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def read_label_sheet_csv(spark: SparkSession, path: str, keep_retention: bool = False,
                         fill: str | None = MISSING) -> DataFrame:
    """The exported sheet as (document_name, location, category1, category2[, category3]).

    ``fill`` replaces nulls in every string column (None keeps them); empty strings stay.
    """
    schema = T.StructType([T.StructField(h, T.StringType()) for h in EXPORT_HEADERS])
    raw = spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)
    renamed = raw.withColumnsRenamed(EXPORT_HEADERS)
    if not keep_retention:
        renamed = renamed.drop("category3")
    if fill is not None:
        renamed = renamed.na.fill(fill)
    return renamed


def write_label_sheet_csv(labels: DataFrame, path: str) -> None:
    """Write a label table back in the export's layout (spaced headers, quoted fields)."""
    back = {v: k for k, v in EXPORT_HEADERS.items()}
    cols = [F.col(c).alias(back[c]) for c in EXPORT_HEADERS.values() if c in labels.columns]
    labels.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "true").csv(path)
