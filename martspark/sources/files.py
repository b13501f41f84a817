"""Schema-enforced reads and lossless writes for CSV, JSON and Parquet files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from martspark.functions.columns import any_of
from martspark.runtime import session_setting

_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CORRUPT_RECORD_COLUMN = "_unparsed"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its reader and writer options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def writing_with(self, **options: str) -> FileFormat:
        return replace(self, write_options={**self.write_options, **options})


def csv_format(
    separator: str = ",", encoding: str = "UTF-8", *, line_breaks: bool = True
) -> FileFormat:
    """Return a CSV format with a header and doubled-quote escaping. Reads fail on a header mismatch or malformed row.

    An empty field is null and ``""`` is an empty string. ``line_breaks`` allows multiline values but makes
    files non-splittable (one task per file); disable it for large files known to have no multiline values.
    """
    dialect = {"header": "true", "sep": separator, "encoding": encoding, "escape": '"'}
    read_options = {
        "multiLine": str(line_breaks).lower(),
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "unescapedQuoteHandling": "RAISE_ERROR",
        # Empty fields are null with any nullValue, but the default would also read a quoted "" as null.
        "nullValue": "\x00null\x00",
    }
    write_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_MICROSECOND_TIMESTAMP_OPTIONS,
    }
    return FileFormat("csv", dialect | read_options, dialect | write_options)


CSV = csv_format()
JSON = FileFormat("json", {"multiLine": "true"})
JSON_LINES = FileFormat("json", {"mode": "FAILFAST"}, _MICROSECOND_TIMESTAMP_OPTIONS)
PARQUET = FileFormat("parquet")

FORMATS_BY_SUFFIX = {"parquet": PARQUET, "csv": CSV, "jsonl": JSON_LINES, "json": JSON}


def infer_file_format(path: str) -> FileFormat:
    """Infer the format from the extension of a file or directory."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix not in FORMATS_BY_SUFFIX:
        raise ValueError(
            f"Cannot tell the format of {path}; expected one of {sorted(FORMATS_BY_SUFFIX)}."
        )
    return FORMATS_BY_SUFFIX[suffix]


def allow_legacy_encodings(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow legacy charsets such as Windows-1257 for the reads and writes that run inside the block."""
    return session_setting(spark, "spark.sql.legacy.javaCharsets", "true")


def read_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Read files or directories with an explicit schema."""
    if file_format is JSON:
        return read_json_documents(spark, paths, schema)
    return (
        spark.read.schema(schema)
        .options(**file_format.read_options)
        .load(paths, file_format.name)
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Write a DataFrame to a new directory, failing if the path already exists."""
    writer = df.write.options(**file_format.write_options)
    writer.save(path, file_format.name, "errorifexists", list(partition_by) or None)


def read_json_documents(
    spark: SparkSession, paths: str | Sequence[str], schema: str
) -> DataFrame:
    """Read JSON files that each contain an array of records, a single record or ``null``.

    ``null`` documents and all-null records are skipped. Any other document that does not match
    the schema fails the read, so a corrupt file is never mistaken for an empty one.
    """
    reader = spark.read.schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string").options(
        **JSON.read_options
    )
    records_df = reader.json(paths, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    data_columns = [
        column for column in records_df.columns if column != _CORRUPT_RECORD_COLUMN
    ]
    is_corrupt = ~col(_CORRUPT_RECORD_COLUMN).rlike(r"\A\uFEFF?\s*null\s*\z")
    malformed_error = raise_error(
        concat(lit("Malformed JSON document in "), "_metadata.file_path")
    )
    has_values = any_of(col(column).isNotNull() for column in data_columns)
    return records_df.filter(
        when(is_corrupt, malformed_error).otherwise(has_values)
    ).select(data_columns)


def query_csv(
    spark: SparkSession,
    path: str,
    type_overrides: Mapping[str, str] | None = None,
    file_format: FileFormat = CSV,
) -> DataFrame:
    """Read CSV for ad hoc queries, taking column names from the header and inferring types from the data.

    ``type_overrides`` replaces the inferred type of the given columns. These are parsed directly from the
    raw text, so an amount becomes a decimal without an intermediate floating-point conversion.
    """
    inferred_dtypes = (
        spark.read.options(**file_format.read_options)
        .csv(path, inferSchema=True)
        .dtypes
    )
    unknown_columns = set(type_overrides or ()) - {name for name, _ in inferred_dtypes}
    if unknown_columns:
        raise ValueError(f"{path} has no column {sorted(unknown_columns)}.")
    schema = ", ".join(
        f"`{name}` {(type_overrides or {}).get(name, dtype)}"
        for name, dtype in inferred_dtypes
    )
    return read_files(spark, path, schema, file_format)
