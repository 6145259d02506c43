"""Read and write CSV files with headers, preserving IDs exactly."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from stayrank.sources.folders import Folder
from stayrank.sources.schemas import STAY_COUNTS, TEXT

# Standard quoting, with no whitespace trimming on read or write.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keep files small, since quoted values may contain line breaks that make a file unsplittable.
ROWS_PER_FILE = 2_000_000

# Unlike a double, this represents every 64-bit count exactly.
WIDE_DECIMAL_TYPE = "decimal(38, 12)"

MALFORMED_LINE = "malformed_line"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a DataFrame as CSV, replacing any previous export in the directory.

    The previous files stay in place until all new files are staged. They are then archived under ``_earlier``,
    which CSV readers ignore. ``_SUCCESS`` is absent while the files are being swapped.
    """
    folder = Folder(df.sparkSession, path)
    run_id = uuid.uuid4().hex
    write_csv(df, f"{path}/_drafts/{run_id}")
    for name in _export_files(folder):
        folder.move(name, f"_earlier/{run_id}/{name}")
    for name in reversed(
        _export_files(Folder(df.sparkSession, f"{path}/_drafts/{run_id}"))
    ):
        folder.move(f"_drafts/{run_id}/{name}", name)


def scan_csv_typed(
    spark: SparkSession,
    path: str,
    overrides: Mapping[str, DataType],
    multiline: bool = False,
    infer: bool = True,
) -> DataFrame:
    """Read CSV using the column types in ``overrides`` and inferring the rest.

    Types are applied during parsing, because a later cast could not distinguish the ID 007 from 7. Schema inference
    is skipped if every column is overridden, or if ``infer`` is false, which leaves the rest as strings. A malformed
    record fails the job.

    Large files are split across tasks. Set ``multiline`` if values may contain line breaks; this disables splitting.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline, mode="FAILFAST")
    schema = reader.csv(path).schema
    _require_columns(path, schema, overrides)
    if infer and set(schema.names) != set(overrides):
        schema = reader.csv(path, inferSchema=True).schema
    fields = [
        StructField(field.name, overrides.get(field.name, field.dataType))
        for field in schema.fields
    ]
    return reader.schema(StructType(fields)).csv(path)


def scan_csv_permissive(
    spark: SparkSession, path: str, required: Iterable[str], multiline: bool = False
) -> DataFrame:
    """Read CSV as strings. Records with the wrong field count are kept, with their raw text in ``MALFORMED_LINE``.

    Spark checks the field count only when it reads every column, so materialize the result before selecting a subset.
    Mismatched headers across files fail the job.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multiline)
    schema = reader.csv(path).schema
    _require_columns(path, schema, required)
    permissive_reader = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED_LINE, enforceSchema=False
    )
    return permissive_reader.schema(
        StructType([*schema.fields, StructField(MALFORMED_LINE, TEXT)])
    ).csv(path)


def read_stay_counts(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a confirmed stays export in one pass, with the count as a decimal and all other columns as strings."""
    stays = scan_csv_typed(
        spark, path, dict.fromkeys(STAY_COUNTS.names, TEXT), multiline, infer=False
    )
    return parse_number(stays, STAY_COUNTS.names[-1])


def parse_number(df: DataFrame, column: str) -> DataFrame:
    """Parse values such as 3, 3.0 or 3e0 as exact decimals. Blanks and NaN become null; other text fails the job."""
    text = F.col(column).cast("string")
    number = F.coalesce(
        text.try_cast(WIDE_DECIMAL_TYPE),
        F.raise_error(F.concat(F.lit(f"{column} is not a number: "), text)),
    )
    return df.withColumn(column, F.when(~text.rlike(r"(?i)^\s*(nan)?\s*$"), number))


def _require_columns(path: str, schema: StructType, required: Iterable[str]) -> None:
    if missing := sorted(set(required) - set(schema.names)):
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def _export_files(folder: Folder) -> list[str]:
    """List Spark's CSV output files in a directory, with the ``_SUCCESS`` marker first."""
    return [
        name for name in folder.names() if re.fullmatch(r"_SUCCESS|part-.*\.csv", name)
    ]
