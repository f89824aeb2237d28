"""CSV files: typed loads and writes that round-trip text exactly.

Writes go to a folder of part files (one per partition), so writing scales with the cluster. The
writer keeps leading and trailing spaces, doubles embedded quotes, and marks NULL with a string that
no text holds by chance, so that NULL, the empty string and ``\\N`` stay distinct when the file is
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NULL_MARK = "\\N:null:5b1f0c7e"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "nullValue": NULL_MARK, "encoding": "UTF-8"}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row and no index column into the new folder ``path``.

    Fails if ``path`` already exists: callers write each version to a fresh folder.
    """
    (df.write.mode("errorifexists").options(**_COMMON)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false").csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: str, multiline: bool = False,
             failfast: bool = True) -> DataFrame:
    """Read CSV with a declared schema, binding columns by position after the header.

    Large files are read by many tasks. ``multiline`` allows quoted values with line breaks, at the cost
    of reading each file in one task (:func:`write_csv` writes many files, so that stays parallel).
    ``failfast`` makes a row that does not fit the schema fail the read.
    """
    reader = (spark.read.schema(schema).options(**_COMMON)
              .option("multiLine", str(multiline).lower())
              .option("mode", "FAILFAST" if failfast else "PERMISSIVE"))
    return reader.csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read CSV taking column names from the header and inferring types (one extra pass);
    ``multiline`` as in :func:`read_csv`."""
    return spark.read.options(**_COMMON, inferSchema="true", multiLine=str(multiline).lower()).csv(path)
