"""CSV files delivered whole: a table with one file per row, its text in the column ``content``."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from recordkit.sources.store import TableStore
from recordkit.sources.tables import MissingColumnsError

_RECORDS_AT_ONCE = 20_000
# A carriage return that ends no line is data; the parser sees this noncharacter in its place.
_LONE_RETURN, _STAND_IN = re.compile("\r(?!\n)"), "\ufdd0"


def _records(content: str | None) -> Iterator[list[str]]:
    """The non-empty records of one file, header included."""
    csv.field_size_limit(sys.maxsize)
    text = _LONE_RETURN.sub(_STAND_IN, (content or "").removeprefix("\ufeff"))
    for record in csv.reader(io.StringIO(text, newline="\n")):
        if record:
            yield [field.replace(_STAND_IN, "\r") for field in record]


def _header(records: Iterator[list[str]]) -> list[str]:
    return [name.strip().lower().replace(" ", "_") for name in next(records, [])]


def read_csv_files(files: DataFrame, required: Sequence[str]) -> DataFrame:
    """The records of all files, by the header of each file.

    Headers are trimmed, lower-cased and spelled with '_' for spaces; column order is free and columns
    that are not ``required`` are dropped. If any file lacks a required column the call fails with the
    names missing, before any record is read. Returns the other columns of ``files``, ``record_number``
    (from 1, after the header), the required columns as text as written (empty fields null) and
    ``rejected``: the fields of a record that has more or fewer than its header, null for a good one.
    """
    others = [f for f in files.schema.fields if f.name != "content"]

    def absent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = {name for content in batch["content"] for name in set(required) - set(_header(_records(content)))}
            yield pd.DataFrame({"name": sorted(names)}, dtype=object)

    missing = sorted(row.name for row in files.select("content").mapInPandas(absent, "name string").distinct().collect())
    if missing:
        raise MissingColumnsError(missing)

    columns = [*[f.name for f in others], "record_number", *required, "rejected"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for *own, content in batch.itertuples(index=False, name=None):
                records = _records(content)
                header = _header(records)
                places = [header.index(name) for name in required]
                rows = []
                for number, record in enumerate(records, 1):
                    good = len(record) == len(header)
                    fields = [record[i] or None for i in places] if good else [None] * len(places)
                    rows.append((*own, number, *fields, None if good else record))
                    if len(rows) == _RECORDS_AT_ONCE:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["record_number long"]
    schema = ", ".join([*types, *[f"`{name}` string" for name in required], "rejected array<string>"])
    return files.select(*[f.name for f in others], "content").mapInPandas(parse, schema)


def store_csv_files(store: TableStore, table: str, files: DataFrame, required: Sequence[str],
                    finish: Callable[[DataFrame], DataFrame] = lambda records: records) -> DataFrame:
    """Create or replace ``table`` from the good records of all files, passed through ``finish``.

    The files are parsed once into ``<table>_parsed``; records with a wrong number of fields go to
    ``<table>_quarantine`` with their fields as they are. Returns the stored table.
    """
    parsed = store.replace(f"{table}_parsed", read_csv_files(files, required))
    store.replace(f"{table}_quarantine", parsed.where("rejected is not null").drop(*required))
    return store.replace(table, finish(parsed.where("rejected is null").drop("rejected")))
