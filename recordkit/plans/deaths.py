"""Jobs over the causes-of-death records (``death_causes``).

``clean_store`` trims every text field, normalizes ``sex``, numbers rows densely in source order and
stores the result; the record jobs (query, lookup, exports) work on that stored table, so ids stay
the same across them and across reruns.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordkit.functions import INTEGER_LITERAL, PLAIN_DECIMAL, UNSIGNED_DIGITS, lenient_number, normalize_sex, strip_ws
from recordkit.operators.aggregate import top_per_group
from recordkit.operators.clean import normalize_category, ordinal_row_id, trim_strings
from recordkit.operators.profile import infer_text_types
from recordkit.operators.query import filter_equal_text, lookup_by_id, paginate, with_positions
from recordkit.operators.sketch import approx_quantiles
from recordkit.plans import _sql
from recordkit.sources import (
    TableStore,
    csv_record,
    read_csv,
    read_csv_export,
    read_jsonl_export,
    read_table,
    shared_work_dir,
    store_csv_files,
    write_csv,
    write_jsonl,
)

TABLE = "death_causes"
STORED = "death_records"
COLUMNS = [
    "area_code",
    "year",
    "leading_cause",
    "sex",
    "race_ethnicity",
    "deaths",
    "death_rate",
    "age_adjusted_death_rate",
]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def clean_records(raw: DataFrame) -> DataFrame:
    """Dense source-order ``id``, every text column trimmed, ``sex`` normalized."""
    numbered = ordinal_row_id(raw, "id")
    return normalize_category(trim_strings(numbered), "sex")


def clean_store(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                store: TableStore | None = None) -> DataFrame:
    """Clean the raw records and store them as the ``death_records`` table; returns the stored rows.

    Rows are written in id order within each file, so Parquet row-group statistics let id lookups
    skip most of the table.
    """
    store = store or TableStore(spark, work_dir or shared_work_dir(spark, "deaths"))
    cleaned = clean_records(_raw(spark, data_dir))
    return store.replace(STORED, cleaned.sortWithinPartitions("id"))


def clean_store_csv(spark: SparkSession, path: str, work_dir: str | None = None,
                    store: TableStore | None = None) -> DataFrame:
    """Like :func:`clean_store`, from the headed CSV export the records are published as.

    Headers such as ``Leading Cause`` become ``leading_cause``; ``Year`` is read as a number and
    every other column as text ('NA' becomes null). Ids follow the files' line order.
    """
    raw = read_csv(spark, path, infer=False)
    names = [c.replace("\ufeff", "").strip().lower().replace(" ", "_") for c in raw.columns]
    text = raw.toDF(*names).select(
        *[(F.col(c).cast("long") if c == "year" else F.col(c).cast("string")).alias(c) for c in names]
    )
    store = store or TableStore(spark, work_dir or shared_work_dir(spark, "deaths"))
    cleaned = normalize_category(trim_strings(ordinal_row_id(text, "id")), "sex")
    return store.replace(STORED, cleaned.sortWithinPartitions("id"))


def ingest_files(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the records of all delivered CSV files cleaned and numbered by file, then place in the file.

    Fields lose outer white space; empty ones and 'NA' are null. ``year`` becomes an integer, all other
    columns stay text with their zeros.
    """

    def cleaned(records: DataFrame) -> DataFrame:
        text = {c: strip_ws(F.col(c)) for c in COLUMNS}
        text = {c: F.when(~t.isin("", "NA"), t) for c, t in text.items()}
        text["year"] = lenient_number(text["year"], INTEGER_LITERAL, "long")
        numbered = with_positions(records.withColumns(text), ["file_id", "record_number"], "id")
        return normalize_category(numbered, "sex").select(*COLUMNS, "id")

    files = read_table(spark, data_dir, "death_cause_files").select("file_id", "content")
    store = TableStore(spark, work_dir or shared_work_dir(spark, "deaths"))
    return store_csv_files(store, STORED, files, COLUMNS, cleaned)


def _stored(spark: SparkSession, data_dir: str, work_dir: str | None) -> tuple[DataFrame, str]:
    """The table that an earlier job stored in ``work_dir``, as it is; built first where there is none."""
    root = work_dir or shared_work_dir(spark, "deaths")
    store = TableStore(spark, root)
    return store.read(STORED) if store.exists(STORED) else clean_store(spark, data_dir, store=store), root


def render_page(page: DataFrame, fmt: str | None, path: str) -> str:
    """Serialize a page: 'csv' (any case) as headed CSV, anything else as JSON lines with nulls kept."""
    if (fmt or "json").lower() == "csv":
        return write_csv(page, path)
    return write_jsonl(page, path)


def query_records(spark: SparkSession, data_dir: str, filters: Mapping[str, object] | None = None,
                  limit: object = 5, offset: object = 0, fmt: str = "json",
                  work_dir: str | None = None) -> DataFrame:
    """One page of cleaned records matching exact text filters, in id order, with page positions.

    Defaults are the listing's example request: sex 'Female', year '2021', limit 5, offset 0, JSON.
    Filters are typed equalities pushed to the scan; the page is a top-k on ``id``. The page is also
    written in the requested format next to the stored table.
    """
    filters = {"sex": "Female", "year": "2021"} if filters is None else filters
    table, root = _stored(spark, data_dir, work_dir)
    page = paginate(filter_equal_text(table, filters), [F.col("id")], offset, limit)
    page = page.select("id", "position", *[c for c in table.columns if c != "id"])
    kind = "csv" if (fmt or "").lower() == "csv" else "json"
    # A bounded page is one file; without a limit the files are written in parallel.
    render_page(page if limit is None else page.coalesce(1), kind, f"{root}/page-{uuid.uuid4().hex[:12]}-{kind}")
    return page


def query_records_csv(spark: SparkSession, data_dir: str, filters: Mapping[str, object] | None = None,
                      work_dir: str | None = None) -> DataFrame:
    """All cleaned records matching the filters (by default sex 'Female') as the lines of one CSV page.

    Position 0 is the header; records follow in id order. The page is also written as text files, which
    make the whole page when read in the order of their names.
    """
    table, root = _stored(spark, data_dir, work_dir)
    names = [*COLUMNS, "id"]
    page = paginate(filter_equal_text(table, {"sex": "Female"} if filters is None else filters), [F.col("id")])
    records = page.select(F.col("position") + 1, "id", csv_record(*[F.col(c) for c in names]))
    header = spark.range(1).select(F.col("id").alias("position"), F.lit(None).cast("long").alias("id"), F.lit(",".join(names)).alias("csv_record"))
    lines = header.union(records)
    lines.orderBy("position").select("csv_record").write.text(f"{root}/page-{uuid.uuid4().hex[:12]}-csv")
    return lines


def page_after(table: DataFrame, filters: Mapping[str, object], after_id: int | None, limit: int) -> DataFrame:
    """The next ``limit`` records with an id above ``after_id`` (null: from the start) that match the filters.

    However far on the page is, the scan skips the files and row groups below the cursor, and each task
    keeps ``limit`` rows.
    """
    rows = filter_equal_text(table, filters)
    return paginate(rows if after_id is None else rows.where(F.col("id") > after_id), [F.col("id")], 0, limit)


def all_pages(spark: SparkSession, data_dir: str, filters: Mapping[str, object] | None = None, limit: int = 5,
              work_dir: str | None = None) -> DataFrame:
    """Every page of the filtered listing (by default sex 'Female') with the cursor that asks for it.

    ``after_id`` is the last id of the page before, null on page 0. All pages are cut in one pass over the
    stored table; :func:`page_after` serves a single one.
    """
    table, _ = _stored(spark, data_dir, work_dir)
    ranked = with_positions(filter_equal_text(table, {"sex": "Female"} if filters is None else filters), ["id"], "rank")
    paged = ranked.withColumns({"page": F.floor(F.col("rank") / limit), "position": F.col("rank") % limit})
    cursors = paged.where(F.col("position") == limit - 1).select((F.col("page") + 1).alias("page"), F.col("id").alias("after_id"))
    return paged.join(cursors, "page", "left").select("page", "after_id", "position", "id", *COLUMNS)


def record_by_id(spark: SparkSession, data_dir: str, record_id: int = 100, work_dir: str | None = None) -> DataFrame:
    """The cleaned record with the given id as a one-row table (empty when absent)."""
    table, _ = _stored(spark, data_dir, work_dir)
    return lookup_by_id(table, record_id).select("id", *[c for c in table.columns if c != "id"])


def export_csv(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write all cleaned records as headed CSV (no index column) and read them back as text."""
    table, root = _stored(spark, data_dir, work_dir)
    path = write_csv(table, f"{root}/export-csv")
    return read_csv_export(spark, path, table.columns)


def export_jsonl(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write all cleaned records as gzipped JSON lines (null members kept); return each record's id and line."""
    table, root = _stored(spark, data_dir, work_dir)
    path = write_jsonl(table, f"{root}/export-jsonl", "gzip")
    lines = read_jsonl_export(spark, path)
    return lines.select(F.get_json_object("value", "$.id").cast("long").alias("id"), F.col("value").alias("json"))


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a headed text read with inference would give each raw column, with present counts."""
    return infer_text_types(_raw(spark, data_dir))


def _deaths_count() -> F.Column:
    return lenient_number(F.col("deaths"), UNSIGNED_DIGITS, "long")


def top_causes_per_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per year, the ``k`` causes with the most deaths (ties by cause), after trimming the cause."""
    df = _raw(spark, data_dir).select("year", strip_ws(F.col("leading_cause")).alias("leading_cause"),
                                       _deaths_count().alias("d"))
    df = df.where(F.col("year").isNotNull() & F.col("leading_cause").isNotNull() & (F.col("leading_cause") != ""))
    totals = df.groupBy("year", "leading_cause").agg(F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("total_deaths"))
    ranked = top_per_group(totals, ["year"], [F.col("total_deaths").desc(), F.col("leading_cause").asc()], k)
    return ranked.select("year", "rank", "leading_cause", "total_deaths")


def totals_by_year_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, summed deaths and rows with a missing death count per year and normalized sex."""
    d = _deaths_count()
    return (
        _raw(spark, data_dir)
        .groupBy("year", normalize_sex(F.col("sex")).alias("sex"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(d), F.lit(0)).cast("long").alias("total_deaths"),
            F.count_if(d.isNull()).alias("missing_deaths"),
        )
    )


def rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trimmed cause: count of plain-decimal death rates and approximate median and 90th percentile."""
    df = _raw(spark, data_dir).select(
        strip_ws(F.col("leading_cause")).alias("leading_cause"),
        lenient_number(F.col("death_rate"), PLAIN_DECIMAL).alias("rate"),
    ).where(F.col("leading_cause").isNotNull() & (F.col("leading_cause") != ""))
    return approx_quantiles(df, ["leading_cause"], "rate", {"p50": 0.5, "p90": 0.9})


# Reference SQL (DuckDB) over a view named death_causes.
_DEATHS = _sql.lenient_double("deaths", r"^\d+$")
_CAUSE = _sql.stripped("leading_cause")

TOP_CAUSES_PER_YEAR_SQL = f"""
WITH t AS (
  SELECT year, {_CAUSE} AS leading_cause, COALESCE(SUM({_DEATHS}), 0)::BIGINT AS total_deaths
  FROM death_causes WHERE year IS NOT NULL AND COALESCE({_CAUSE}, '') <> ''
  GROUP BY 1, 2)
SELECT year, CAST(ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_deaths DESC, leading_cause) AS INTEGER) AS rank,
  leading_cause, total_deaths
FROM t QUALIFY rank <= 3"""

TOTALS_BY_YEAR_SEX_SQL = f"""
SELECT year, {_sql.normalized_sex('sex')} AS sex, COUNT(*) AS row_count,
  COALESCE(SUM({_DEATHS}), 0)::BIGINT AS total_deaths, COUNT(*) FILTER (WHERE {_DEATHS} IS NULL) AS missing_deaths
FROM death_causes GROUP BY 1, 2"""
