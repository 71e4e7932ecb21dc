"""Jobs over the complaint export (``complaint_records``).

The raw export is text except ``extracted_at``. Cleaning coerces year, month and precinct to
DOUBLE and the create date to a timestamp; every grouped job below uses the same coercion.
Grouped counts are partial-then-final aggregates; distinct counts are planned as a dedupe on
(group, id) followed by a count, so the dominant precinct never sits whole on one task.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordkit.functions import SCIENTIFIC_NUMBER, lenient_number, lenient_timestamp, strip_ws
from recordkit.operators.aggregate import count_copies, counts_with_distinct, ranked_counts
from recordkit.operators.clean import COMPLAINT_REQUIRED, clean_complaints
from recordkit.operators.model import majority_label_model
from recordkit.operators.profile import distinct_surplus, min_max, missing_share, profile_columns, profile_shape
from recordkit.operators.quality import run_checks
from recordkit.operators.query import top_rows
from recordkit.operators.sketch import KLL_SIZE, approx_distinct, distribution_gap, heavy_hitters, id_sketches, sketch_overlap
from recordkit.plans import _sql
from recordkit.sources import (
    TableStore,
    read_csv_files,
    read_jsonl_export,
    read_table,
    require_columns,
    shared_work_dir,
    store_csv_files,
    write_jsonl,
)

TABLE = "complaint_records"
LAW_CATEGORIES = ("FELONY", "MISDEMEANOR", "VIOLATION")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def _year() -> F.Column:
    return lenient_number(F.col("complaint_year_number"), SCIENTIFIC_NUMBER)


def _store(spark: SparkSession, work_dir: str | None) -> TableStore:
    return TableStore(spark, work_dir or shared_work_dir(spark, "complaints"))


def ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Check the required columns, then create or replace the stored ``complaints`` table.

    The column check reads only the schema, so a bad export fails before anything is written.
    Extra columns are kept; rows are stored unchanged, repeats included.
    """
    raw = require_columns(_raw(spark, data_dir), COMPLAINT_REQUIRED)
    return _store(spark, work_dir).replace("complaints", raw)


def ingest_files(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the records of all published complaint CSV files, whatever their headers' spelling and order."""
    files = read_table(spark, data_dir, "complaint_files").select("file_id", "content")
    return store_csv_files(_store(spark, work_dir), "complaints", files, COMPLAINT_REQUIRED)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint row with typed year, month, precinct and create date; bad values become null."""
    return clean_complaints(_raw(spark, data_dir))


def check_listing_args(year: object, limit: object) -> tuple[int | None, int]:
    if year is not None:
        if isinstance(year, bool) or not isinstance(year, (int, str)) or not str(year).strip().lstrip("+-").isdigit():
            raise ValueError(f"year must be an integer, got {year!r}")
        year = int(year)
    if isinstance(limit, bool) or not isinstance(limit, (int, str)) or not str(limit).strip().lstrip("+-").isdigit():
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if int(limit) < 0:
        raise ValueError("limit must not be negative")
    return year, int(limit)


def listing(spark: SparkSession, data_dir: str, year: object = 2022, county: str | None = "ASHFORD",
            limit: object = 100) -> DataFrame:
    """Up to ``limit`` raw rows for an optional year and exact county, in a fixed order, with position.

    Order: extracted_at, full_complaint_id, offense_description, pd_code_description, ascending with
    nulls last. The county filter is pushed to the Parquet scan; the cut is a top-k.
    """
    y, n = check_listing_args(year, limit)
    df = _raw(spark, data_dir)
    if county is not None:
        df = df.where(F.col("county") == F.lit(county))
    if y is not None:
        df = df.where(_year() == F.lit(float(y)))
    order = [F.col(c).asc_nulls_last() for c in
             ("extracted_at", "full_complaint_id", "offense_description", "pd_code_description")]
    return top_rows(df, order, n)


def summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a complaint id per coerced year; the null-year group is kept and sorts last."""
    df = _raw(spark, data_dir).select(_year().alias("complaint_year"), "full_complaint_id")
    return (
        df.groupBy("complaint_year")
        .agg(F.count("full_complaint_id").alias("complaint_count"))
        .orderBy(F.col("complaint_year").asc_nulls_last())
    )


def year_counts_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint ids per cleaned year; rows whose year is missing are dropped."""
    df = clean_complaints(_raw(spark, data_dir)).where(F.col("complaint_year_number").isNotNull())
    return (
        df.groupBy(F.col("complaint_year_number").alias("complaint_year"))
        .agg(F.count("full_complaint_id").alias("id_count"))
        .orderBy("complaint_year")
    )


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, range and reconciliation checks on the cleaned table, one aggregate pass."""
    df = clean_complaints(_raw(spark, data_dir))
    return run_checks(
        df,
        required_columns=["bias_motive_description", "complaint_year_number"],
        timestamp_columns=["record_create_date"],
        ranges={"month_in_range": ("month_number", 1, 12), "year_in_range": ("complaint_year_number", 2000, 2100)},
        reconcile=("summary_reconciles", ["complaint_year_number", "full_complaint_id"]),
        check_names={
            "bias_motive_description": "has_bias_motive_column",
            "complaint_year_number": "has_year_column",
            "record_create_date": "create_date_is_timestamp",
        },
    )


def profile_shape_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts before ('raw') and after ('clean') cleaning."""
    raw = _raw(spark, data_dir)
    return profile_shape(raw, "raw").unionByName(profile_shape(clean_complaints(raw), "clean"))


def profile_columns_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and non-null count of every column, raw and cleaned."""
    raw = _raw(spark, data_dir)
    return profile_columns(raw, "raw").unionByName(profile_columns(clean_complaints(raw), "clean"))


def missing_share_raw(spark: SparkSession, data_dir: str, top: int = 25) -> DataFrame:
    """Percent of nulls per raw column, highest first, top 25."""
    return missing_share(_raw(spark, data_dir), top)


def min_max_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range of the cleaned month and year columns, skipping missing values."""
    return min_max(clean_complaints(_raw(spark, data_dir)), ["month_number", "complaint_year_number"])


def arrest_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rows with an arrest id (non-blank) and their share per coerced year."""
    has_arrest = strip_ws(F.col("arrest_id")) != ""
    return (
        _raw(spark, data_dir)
        .groupBy(_year().alias("complaint_year"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.coalesce(has_arrest, F.lit(False))).alias("arrest_rows"))
        .withColumn("arrest_share", F.col("arrest_rows") / F.col("row_count"))
    )


def precinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct complaint ids per coerced precinct (one precinct dominates the table)."""
    df = _raw(spark, data_dir).select(
        lenient_number(F.col("complaint_precinct_code"), SCIENTIFIC_NUMBER).alias("precinct"), "full_complaint_id"
    )
    return counts_with_distinct(df, ["precinct"], "full_complaint_id")


def invalid_reasons(df: DataFrame) -> F.Column:
    """Sorted reasons a raw complaint row is invalid (empty when valid), from its cleaned values."""
    y, m = F.col("_c_year"), F.col("_c_month")
    checks = [
        ("bad_create_date", F.col("_c_created").isNull()),
        ("bad_month", m.isNull() | ~m.between(1, 12)),
        ("bad_precinct", F.col("_c_precinct").isNull()),
        ("bad_year", y.isNull() | ~y.between(2000, 2100)),
        ("missing_id", F.coalesce(strip_ws(F.col("full_complaint_id")), F.lit("")) == ""),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def quarantine_invalid(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Store valid rows cleaned in ``complaints_clean`` and invalid rows with reasons in
    ``complaints_quarantine``; return the quarantine table.

    Every row is coerced and judged once, in one projection. The judged rows are persisted for the
    two writes that follow: the persisted rows are a barrier the optimizer cannot see through, so
    neither write re-parses a row (a filter on the reasons would otherwise re-evaluate the
    coercions inside the filter), and a lost executor's share is recomputed from the scan. Both
    outputs are filters of the same judged rows, so valid plus invalid equals the input.
    """
    raw = _raw(spark, data_dir)
    cols = raw.columns
    coerced = {
        "complaint_year_number": _year(),
        "month_number": lenient_number(F.col("month_number"), SCIENTIFIC_NUMBER),
        "complaint_precinct_code": lenient_number(F.col("complaint_precinct_code"), SCIENTIFIC_NUMBER),
        "record_create_date": lenient_timestamp(F.col("record_create_date")),
    }
    short = {"complaint_year_number": "_c_year", "month_number": "_c_month",
             "complaint_precinct_code": "_c_precinct", "record_create_date": "_c_created"}
    tagged = raw.select(*cols, *[expr.alias(short[c]) for c, expr in coerced.items()])
    judged = tagged.withColumn("reasons", invalid_reasons(tagged)).persist(StorageLevel.MEMORY_AND_DISK)
    store = store or _store(spark, work_dir)
    try:
        valid = judged.where(F.size("reasons") == 0).select(
            *[F.col(short[c]).alias(c) if c in short else F.col(c) for c in cols]
        )
        store.replace("complaints_clean", valid)
        return store.replace("complaints_quarantine", judged.where(F.size("reasons") > 0).select(*cols, "reasons"))
    finally:
        judged.unpersist()


def approx_top_pd_codes(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Detailed offense descriptions making up at least 1 percent of the non-null rows, with counts."""
    return heavy_hitters(_raw(spark, data_dir), "pd_code_description", support)


def law_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the law category from (offense, detailed offense) and predict it for every pair present."""
    raw = _raw(spark, data_dir).select("offense_description", "pd_code_description", "law_code_category_description")
    model = majority_label_model(
        raw,
        ["offense_description", "pd_code_description"],
        "law_code_category_description",
        LAW_CATEGORIES,
        backoff=[["pd_code_description"], ["offense_description"]],
    )
    return model.withColumnRenamed("predicted", "predicted_category")


def top_offense_categories(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The 15 most frequent offense categories as stored, nulls excluded, ranked."""
    return ranked_counts(_raw(spark, data_dir), "offense_category", k)


def id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null complaint ids, rows and surplus rows."""
    return distinct_surplus(_raw(spark, data_dir), "full_complaint_id")


def export_jsonl(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write the cleaned table as gzipped JSON lines (null members kept) and read it back typed."""
    cleaned = clean_complaints(_raw(spark, data_dir))
    path = write_jsonl(cleaned, f"{work_dir or shared_work_dir(spark, 'complaints-export')}/jsonl", "gzip")
    return read_jsonl_export(spark, path, cleaned.schema)


def dedupe_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (null equals null) with its number of copies."""
    return count_copies(_raw(spark, data_dir))


def distinct_ids_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact distinct complaint ids per coerced year (null year its own group)."""
    df = _raw(spark, data_dir).select(_year().alias("complaint_year"), "full_complaint_id")
    return counts_with_distinct(df, ["complaint_year"], "full_complaint_id")


def approx_distinct_ids_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and a HyperLogLog estimate of distinct complaint ids per coerced year."""
    return (
        _raw(spark, data_dir)
        .groupBy(_year().alias("complaint_year"))
        .agg(F.count(F.lit(1)).alias("row_count"), approx_distinct("full_complaint_id").alias("approx_distinct_ids"))
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and complaint ids per coerced (year, month), nulls and out-of-range months included."""
    month = lenient_number(F.col("month_number"), SCIENTIFIC_NUMBER)
    return (
        _raw(spark, data_dir)
        .groupBy(_year().alias("complaint_year"), month.alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("full_complaint_id").alias("complaint_count"))
    )


def counts_by_county_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct complaint ids per normalized county (trimmed, upper case) and coerced year."""
    df = _raw(spark, data_dir).select(
        F.upper(strip_ws(F.col("county"))).alias("county"), _year().alias("complaint_year"), "full_complaint_id"
    )
    return counts_with_distinct(df, ["county", "complaint_year"], "full_complaint_id")


def bias_motive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and complaint-id rows per bias motive (as stored) and coerced year."""
    return (
        _raw(spark, data_dir)
        .groupBy("bias_motive_description", _year().alias("complaint_year"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count("full_complaint_id").alias("complaint_count"))
    )


def late_rows_by_year(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """How late complaint rows land, per coerced year.

    For each year group (null year included): row_count; undated_rows, rows whose create date does
    not parse; late_rows, rows extracted more than ``late_after_days`` days after their create
    date; max_lag_days, the largest whole-day gap between create date and extraction. Feeds the
    choice of a streaming watermark: rows later than the watermark would be dropped by a windowed
    count, which is why the streaming yearly counts keep no watermark.
    """
    created = lenient_timestamp(F.col("record_create_date"))
    lag = F.datediff(F.to_date("extracted_at"), F.to_date(created))
    return (
        _raw(spark, data_dir)
        .groupBy(_year().alias("complaint_year"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(created.isNull()).alias("undated_rows"),
            F.count_if(lag > late_after_days).alias("late_rows"),
            F.max(lag).cast("long").alias("max_lag_days"),
        )
    )



def delivery_overlap(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Estimated complaint ids per year in the export, in the published files, in both, and only in the files.

    Each delivery is summarized once, as one sketch per year in a table of its own; later runs on the same
    tables compare the summaries and read no rows.
    """
    store = _store(spark, work_dir)
    files = lambda: read_csv_files(read_table(spark, data_dir, "complaint_files").select("file_id", "content"), COMPLAINT_REQUIRED).where("rejected is null")
    found = []
    for name, rows in (("complaint_ids_of_export", lambda: _raw(spark, data_dir)), ("complaint_ids_of_files", files)):
        if not store.exists(name):
            store.replace(name, id_sketches(rows().withColumn("complaint_year", _year()), "complaint_year", "full_complaint_id"))
        found.append(store.read(name))
    return sketch_overlap(*found, "complaint_year").select(
        "complaint_year", F.col("old_ids").alias("export_ids"), F.col("new_ids").alias("file_ids"), "shared_ids", F.col("added_ids").alias("new_ids")
    )


def delivery_drift(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """How far year, precinct and reporting lag of each month's rows have shifted from the delivery before.

    ``gap`` is the largest difference between the two distributions: 0 for equal ones, 1 where they do not
    overlap, null where there is nothing to compare. Every month is kept as one sketch per measure; a later
    run on the same tables reads only the rows from the latest month on.
    """
    store, name = _store(spark, work_dir), "complaint_value_sketches"
    rows, kept = _raw(spark, data_dir), None
    if store.exists(name):
        latest = store.read(name).agg(F.max("delivery_month")).first()[0]
        kept = store.read(name).where(F.col("delivery_month") < F.lit(latest))
        rows = rows.where(F.col("extracted_at") >= F.lit(latest).cast("timestamp_ntz"))
    clean_rows = clean_complaints(rows)
    measures = {
        "complaint_year_number": F.col("complaint_year_number"), "complaint_precinct_code": F.col("complaint_precinct_code"),
        "lag_days": F.datediff("extracted_at", "record_create_date").cast("double"),
    }
    values = clean_rows.select(
        F.trunc("extracted_at", "month").alias("delivery_month"),
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("one"),
    ).select("delivery_month", "one.*")
    sketches = values.groupBy("delivery_month", "measure").agg(
        F.count("value").alias("value_count"), F.kll_sketch_agg_double("value", KLL_SIZE).alias("spread")
    )
    stored = store.replace(name, sketches if kept is None else kept.union(sketches))
    # One row per month and measure.
    before = Window.partitionBy("measure").orderBy("delivery_month")
    pairs = stored.withColumns({"_spread": F.lag("spread").over(before), "_count": F.lag("value_count").over(before)})
    gap = F.when((F.col("value_count") > 0) & (F.col("_count") > 0), distribution_gap("spread", "_spread"))
    return pairs.select("delivery_month", "measure", "value_count", gap.alias("gap"))

# Reference SQL (DuckDB) for the jobs above, over a view named complaint_records.
_YEAR = _sql.lenient_double("complaint_year_number")
_MONTH = _sql.lenient_double("month_number")
_PRECINCT = _sql.lenient_double("complaint_precinct_code")
_CREATED = _sql.lenient_timestamp("record_create_date")

CLEAN_SQL = f"""
SELECT full_complaint_id, {_YEAR} AS complaint_year_number, {_MONTH} AS month_number,
  {_CREATED} AS record_create_date, {_PRECINCT} AS complaint_precinct_code, patrol_borough_name, county,
  law_code_category_description, offense_description, pd_code_description, bias_motive_description,
  offense_category, arrest_date, arrest_id, extracted_at
FROM complaint_records"""

SUMMARY_BY_YEAR_SQL = f"""
SELECT {_YEAR} AS complaint_year, COUNT(full_complaint_id) AS complaint_count
FROM complaint_records GROUP BY 1 ORDER BY 1 NULLS LAST"""

YEAR_COUNTS_CLEAN_SQL = f"""
SELECT {_YEAR} AS complaint_year, COUNT(full_complaint_id) AS id_count
FROM complaint_records WHERE {_YEAR} IS NOT NULL GROUP BY 1"""

LISTING_SQL = f"""
SELECT (ROW_NUMBER() OVER (ORDER BY extracted_at NULLS LAST, full_complaint_id NULLS LAST,
    offense_description NULLS LAST, pd_code_description NULLS LAST) - 1)::BIGINT AS position, *
FROM complaint_records WHERE county = 'ASHFORD' AND {_YEAR} = 2022
ORDER BY position LIMIT 100"""

MIN_MAX_SQL = f"""
SELECT 'month_number' AS column_name, MIN({_MONTH}) AS min_value, MAX({_MONTH}) AS max_value FROM complaint_records
UNION ALL
SELECT 'complaint_year_number', MIN({_YEAR}), MAX({_YEAR}) FROM complaint_records"""

ARREST_SHARE_BY_YEAR_SQL = f"""
SELECT {_YEAR} AS complaint_year, COUNT(*) AS row_count,
  COUNT(*) FILTER (WHERE {_sql.stripped('arrest_id')} <> '') AS arrest_rows,
  (COUNT(*) FILTER (WHERE {_sql.stripped('arrest_id')} <> ''))::DOUBLE / COUNT(*) AS arrest_share
FROM complaint_records GROUP BY 1"""

PRECINCT_COUNTS_SQL = f"""
SELECT {_PRECINCT} AS precinct, COUNT(*) AS row_count, COUNT(DISTINCT full_complaint_id) AS distinct_ids
FROM complaint_records GROUP BY 1"""

TOP_OFFENSE_CATEGORIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, offense_category) AS INTEGER) AS rank,
  offense_category, COUNT(*) AS row_count
FROM complaint_records WHERE offense_category IS NOT NULL GROUP BY offense_category
QUALIFY rank <= 15"""

ID_DUPLICATES_SQL = """
SELECT COUNT(DISTINCT full_complaint_id) AS distinct_ids, COUNT(*) AS row_count,
  COUNT(*) - COUNT(DISTINCT full_complaint_id) AS surplus
FROM complaint_records"""

DEDUPE_EXACT_SQL = """
SELECT *, COUNT(*) AS copies FROM complaint_records GROUP BY ALL"""

DISTINCT_IDS_BY_YEAR_SQL = f"""
SELECT {_YEAR} AS complaint_year, COUNT(*) AS row_count, COUNT(DISTINCT full_complaint_id) AS distinct_ids
FROM complaint_records GROUP BY 1"""

MONTHLY_COUNTS_SQL = f"""
SELECT {_YEAR} AS complaint_year, {_MONTH} AS month, COUNT(*) AS row_count,
  COUNT(full_complaint_id) AS complaint_count
FROM complaint_records GROUP BY 1, 2"""

COUNTS_BY_COUNTY_YEAR_SQL = f"""
SELECT upper({_sql.stripped('county')}) AS county, {_YEAR} AS complaint_year, COUNT(*) AS row_count,
  COUNT(DISTINCT full_complaint_id) AS distinct_ids
FROM complaint_records GROUP BY 1, 2"""

BIAS_MOTIVE_BY_YEAR_SQL = f"""
SELECT bias_motive_description, {_YEAR} AS complaint_year, COUNT(*) AS row_count,
  COUNT(full_complaint_id) AS complaint_count
FROM complaint_records GROUP BY 1, 2"""

PROFILE_SHAPE_SQL = """
SELECT 'raw' AS stage, COUNT(*) AS row_count, 15 AS column_count FROM complaint_records
UNION ALL SELECT 'clean', COUNT(*), 15 FROM complaint_records"""

QUALITY_CHECKS_SQL = f"""
WITH c AS ({CLEAN_SQL}),
agg AS (
  SELECT COUNT(*) AS n,
    COUNT(*) FILTER (WHERE month_number IS NOT NULL AND NOT month_number BETWEEN 1 AND 12) AS bad_month,
    COUNT(*) FILTER (WHERE complaint_year_number IS NOT NULL
                     AND NOT complaint_year_number BETWEEN 2000 AND 2100) AS bad_year,
    COUNT(*) FILTER (WHERE complaint_year_number IS NULL OR full_complaint_id IS NULL) AS unreconciled
  FROM c)
SELECT check_name, violations::BIGINT AS violations, violations = 0 AS passed FROM (
  SELECT 'has_rows' AS check_name, CASE WHEN n = 0 THEN 1 ELSE 0 END AS violations FROM agg
  UNION ALL SELECT 'has_bias_motive_column', 0
  UNION ALL SELECT 'has_year_column', 0
  UNION ALL SELECT 'create_date_is_timestamp', 0
  UNION ALL SELECT 'month_in_range', bad_month FROM agg
  UNION ALL SELECT 'year_in_range', bad_year FROM agg
  UNION ALL SELECT 'summary_reconciles', unreconciled FROM agg)"""

QUARANTINE_INVALID_SQL = f"""
WITH t AS (
  SELECT r.*, {_YEAR} AS y, {_MONTH} AS m, {_PRECINCT} AS p, {_CREATED} AS d FROM complaint_records r)
SELECT * EXCLUDE (y, m, p, d) FROM (
  SELECT t.*, list_filter([
      CASE WHEN d IS NULL THEN 'bad_create_date' END,
      CASE WHEN m IS NULL OR NOT m BETWEEN 1 AND 12 THEN 'bad_month' END,
      CASE WHEN p IS NULL THEN 'bad_precinct' END,
      CASE WHEN y IS NULL OR NOT y BETWEEN 2000 AND 2100 THEN 'bad_year' END,
      CASE WHEN coalesce({_sql.stripped('full_complaint_id')}, '') = '' THEN 'missing_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM t)
WHERE len(reasons) > 0"""

DISTINCT_ROWS_SQL = """
SELECT DISTINCT * FROM complaint_records"""

LATE_ROWS_BY_YEAR_SQL = f"""
SELECT {_YEAR} AS complaint_year, COUNT(*) AS row_count, COUNT(*) FILTER (WHERE {_CREATED} IS NULL) AS undated_rows,
  COUNT(*) FILTER (WHERE date_diff('day', CAST({_CREATED} AS DATE), CAST(extracted_at AS DATE)) > 30) AS late_rows,
  MAX(date_diff('day', CAST({_CREATED} AS DATE), CAST(extracted_at AS DATE)))::BIGINT AS max_lag_days
FROM complaint_records GROUP BY 1"""
