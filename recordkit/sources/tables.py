"""Reading the raw input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """A table lacks required columns; ``missing`` lists them in sorted order."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__(f"missing required columns: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir`` (one ``<name>.parquet`` file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_names(names: Iterable[str], required: Iterable[str]) -> None:
    """Fail with the sorted list of required names absent from ``names`` (case-sensitive)."""
    missing = sorted(set(required) - set(names))
    if missing:
        raise MissingColumnsError(missing)


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Fail with the sorted list of required columns the frame lacks; extra columns are allowed.

    Names are matched exactly (case-sensitive), from the schema alone, so no data is read.
    """
    require_names(df.columns, required)
    return df
