"""CSV input and output.

A large CSV file is split across tasks, one line being one record.  Text that holds quoted line
breaks needs ``multi_line``; each file is then read by one task, which is why ``write_csv`` writes a
folder of many part files that are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Microsecond timestamps with an offset, so a round trip keeps the exact instant.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_SHARED_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str, **options: str) -> str:
    """Write ``df`` as a folder of UTF-8 CSV files with a header line; NULL becomes an empty field.

    Blanks around text are kept and every timestamp keeps its microseconds.  Returns ``path``.
    """
    opts = {**_SHARED_OPTIONS, "nullValue": "", **options}
    df.write.mode("errorifexists").options(**opts).csv(path)
    return path


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    infer_schema: bool = False,
    sampling_ratio: float = 1.0,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read a UTF-8 CSV file or folder with a header line.

    With ``schema`` the types are given and no inference pass is made.  Otherwise, with
    ``infer_schema``, Spark scans the data (or a ``sampling_ratio`` share of it) to find each
    column's type; without either every column is text.  ``multi_line`` allows quoted line breaks.
    """
    opts = {**_SHARED_OPTIONS, "multiLine": str(multi_line).lower(), **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", "true").option("samplingRatio", str(sampling_ratio))
    return reader.csv(path)
