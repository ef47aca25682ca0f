"""Read and write CSV with a header, using options that round-trip every value losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is null and a quoted one is an empty string. Spark only distinguishes
# them if `nullValue` is non-empty, so use a Unicode noncharacter as a sentinel.
CSV_READ_OPTIONS = {
    "nullValue": "\ufdd0",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Multiline CSV files are not splittable across tasks, so limit the rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of CSV files whose names sort in row order."""
    df.write.options(**CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE).csv(
        path
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match `schema`."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, **CSV_READ_OPTIONS, lineSep="\n")
        .csv(path)
    )
