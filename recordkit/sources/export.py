"""File exports: headed CSV and JSON lines, each with a matching read-back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV writer options: quote with '"', double inner quotes, keep values untrimmed, and write both
# null and empty text as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
}

# Timestamps as 'yyyy-MM-ddTHH:mm:ss', with fractional seconds only when present.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

# Most rows in one compressed JSON-lines file.
COMPRESSED_FILE_ROWS = 1_000_000


def csv_record(*columns: Column) -> Column:
    """One CSV record: fields are quoted only where needed, null and empty text are both nothing."""

    def field(column: Column) -> Column:
        text = F.coalesce(column.cast("string"), F.lit(""))
        return F.when(text.rlike('[,"\r\n]'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    return F.concat_ws(",", *[field(c) for c in columns])


def write_csv(df: DataFrame, path: str) -> str:
    """Write headed CSV part files (no index column) to a new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back with every column as text; empty fields come back as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .options(header="true", quote='"', escape='"', multiLine="true", enforceSchema="false")
        .csv(path)
    )


def _iso_text(df: DataFrame) -> DataFrame:
    """Zone-free timestamps as 'yyyy-MM-ddTHH:mm:ss', with fractional seconds only when present.

    Spark's own text form of a TIMESTAMP_NTZ drops a zero fraction ('04:20:59', '04:20:59.5'); a
    format pattern with an optional fraction would always print it.
    """
    return df.select(
        *[
            F.regexp_replace(F.col(f"`{f.name}`").cast("string"), " ", "T").alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_jsonl(df: DataFrame, path: str, compression: str = "none") -> str:
    """Write one JSON object per line, keeping null members, to a new folder ``path``.

    Every line repeats all member names, so a whole table's files shrink many times with ``gzip``.
    A compressed file is read by one task; long ones are split by rows, to be read side by side.
    """
    (
        _iso_text(df).write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("compression", compression)
        .option("maxRecordsPerFile", 0 if compression == "none" else COMPRESSED_FILE_ROWS)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )
    return path


def read_jsonl_export(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines back, either parsed with ``schema`` or as raw ``value`` lines."""
    if schema is None:
        return spark.read.text(path)
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )

