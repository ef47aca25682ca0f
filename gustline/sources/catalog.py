"""Read and write the city catalog as CSV, preserving row order."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gustline import schemas
from gustline.errors import MissingDataError
from gustline.sources import csv_files
from gustline.sources.locations import Location

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_LINES_PER_TASK = 2**33
_BYTES_PER_FILE = 2**40


def read_catalog(
    spark: SparkSession, path: str, line_breaks_in_values: bool = True
) -> DataFrame:
    """Read the catalog from a CSV file or directory, resolving columns by name.

    `src_order` increases monotonically, with gaps, by file name and then by row position.
    A missing catalog, a missing column or non-numeric text in a numeric column raises an error.
    Files are read in parallel, and are also splittable if `line_breaks_in_values` is false.
    """
    if not Location(spark, path).exists():
        raise MissingDataError(f"there is no city catalog at {path}")
    reader = spark.read.options(**csv_files.CSV_OPTIONS, **csv_files.CSV_READ_OPTIONS)
    raw_df = reader.csv(path, multiLine=line_breaks_in_values)
    fields = [field for field in schemas.CATALOG if field.name != "src_order"]
    if missing_columns := sorted(
        {field.name for field in fields} - set(raw_df.columns)
    ):
        raise MissingDataError(
            f"the city catalog at {path} lacks the columns {missing_columns}"
        )

    file_names = sorted(file.rsplit("/", 1)[-1] for file in raw_df.inputFiles())
    file_offsets_df = spark.createDataFrame(
        pa.table(
            {
                "file": file_names,
                "start": [i * _BYTES_PER_FILE for i in range(len(file_names))],
            }
        )
    )
    typed_df = raw_df.selectExpr(
        "_metadata.file_name AS file",
        f"_metadata.file_block_start + monotonically_increasing_id() % {_LINES_PER_TASK} AS line",
        *(
            (
                field.name
                if field.dataType == schemas.STRING
                else f"{field.dataType.simpleString()}(nullif({field.name}, '')) AS {field.name}"
            )
            for field in fields
        ),
    )
    return typed_df.join(file_offsets_df, "file", "left").selectExpr(
        "start + line AS src_order", *(field.name for field in fields)
    )


def write_catalog(catalog_df: DataFrame, path: str) -> None:
    """Write the catalog to a new directory of CSV files, sorted by `src_order`."""
    csv_files.write_csv(catalog_df.orderBy("src_order").drop("src_order"), path)
