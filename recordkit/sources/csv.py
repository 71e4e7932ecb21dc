"""Headed CSV input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordkit.sources.store import TableStore

# Text that a headed CSV read treats as missing, besides an empty field.
DEFAULT_NULL_TOKENS = ("NA",)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS, infer: bool = True, multi_line: bool = True) -> DataFrame:
    """Read headed CSV with quoted fields; a missing path is an error.

    With ``schema`` the file is read once with those types. Without it types are inferred (one extra
    pass), or every column stays text as written when ``infer`` is off. Fields equal to the first of
    ``null_tokens`` are missing in every column, also for inference; the others in text columns.
    Files whose fields hold no line breaks can be read in several tasks each with ``multi_line`` off.
    """
    reader = spark.read.options(header="true", quote='"', escape='"', multiLine=multi_line, mode="PERMISSIVE")
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    reader = reader.option("nullValue", null_tokens[0]) if null_tokens else reader
    df = reader.csv(path)
    if not null_tokens:
        return df
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`").isin(*null_tokens), None).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def csv_to_table(spark: SparkSession, path: str, store: TableStore, table: str,
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Create or replace ``table`` in ``store`` from a headed CSV file; returns the stored rows."""
    return store.replace(table, read_csv(spark, path, schema))
