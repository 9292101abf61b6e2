"""Reports over a CSV of measures by period (``employment_measures``: every cell text).

A measure reads as a number through ``as_number``: surrounding white space is ignored,
signs and exponents parse, NaN and Inf/Infinity are special values, and anything else
(``n/a``, ``..``, ``1,234``) is skipped rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream import workspace
from tallystream.functions.numbers import as_number, trimmed
from tallystream.operators.aggregates import sum_by
from tallystream.operators.columns import lowercase_columns
from tallystream.operators.ranking import sort_by
from tallystream.sql import run_sql
from tallystream.tables import EMPLOYMENT_MEASURES, read_table

PERIOD_PATTERN = r"^[0-9]{4}\.(0[1-9]|1[0-2])$"

# Rows and non-NULL measures per period, grouped and ordered by position.
PERIOD_ROW_COUNTS_SQL = "SELECT period, count(*) AS row_count, count(data_value) AS value_count FROM {measures} GROUP BY 1 ORDER BY 1"


def measures(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, EMPLOYMENT_MEASURES)


def lowercase_measure_columns(spark: SparkSession, warehouse: str) -> DataFrame:
    """The measures table with every column name lower-cased."""
    return lowercase_columns(measures(spark, warehouse))


def lenient_numeric_cast(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each row's raw measure next to its value as a double (NULL when not a number)."""
    m = lowercase_columns(measures(spark, warehouse))
    return m.select("series_reference", "period", "data_value", as_number("data_value").alias("number"))


def period_sum(spark: SparkSession, warehouse: str) -> DataFrame:
    """Total measure per (period, measure name), skipping cells that are not numbers."""
    m = lowercase_columns(measures(spark, warehouse))
    return sum_by(m, ["period", "series_title_1"], "data_value")


def order_by_period(spark: SparkSession, warehouse: str) -> DataFrame:
    """All rows sorted by period as text, NULL first; the other columns split a period with very many rows."""
    m = lowercase_columns(measures(spark, warehouse)).select("series_reference", "period", "data_value")
    return sort_by(m, ["period", "series_reference", "data_value"])


def _series_cells(spark: SparkSession, warehouse: str, **labels: str) -> DataFrame:
    """Cells with a series, a valid period and a finite value: series, ``labels``, period, value, revised.

    ``labels`` maps names to further columns. A period that lost its trailing zero (``2021.1``) is October.
    """
    m, period = lowercase_columns(measures(spark, warehouse)), trimmed("period")
    rows = m.select(
        trimmed("series_reference").alias("series"),
        *[F.col(c).alias(name) for name, c in labels.items()],
        F.when(period.rlike(r"^[0-9]{4}\.1$"), F.concat(period, F.lit("0"))).otherwise(period).alias("period"),
        as_number("data_value").alias("value"),
        (F.col("status") == "R").alias("revised"),
    )
    return rows.where(F.col("series").isNotNull() & F.col("period").rlike(PERIOD_PATTERN) & ~F.isnan("value") & (F.abs("value") < float("inf")))


def _figure():
    """The greatest revised value, or the greatest value when none is revised."""
    return F.coalesce(F.max(F.when(F.col("revised"), F.col("value"))), F.max("value"))


def measures_plausibility_check(spark: SparkSession, warehouse: str, reach: int = 3, tolerance: float = 0.5) -> DataFrame:
    """Every series' figures beside what their neighbours suggest, with the improbable ones marked.

    A figure is expected to be the median of the ``reach`` figures before and after it in its series,
    and is suspect when it is off by more than ``tolerance`` times that. A single wrong
    figure moves its neighbours' medians little, so they are not blamed for it.
    """
    figures = _series_cells(spark, warehouse).groupBy("series", "period").agg(_figure().alias("value"))
    series = Window.partitionBy("series").orderBy("period")
    near = F.array_sort(F.concat(*(F.collect_list("value").over(series.rowsBetween(a, b)) for a, b in ((-reach, -1), (1, reach)))))
    n = F.size("near")
    low, high = (F.get("near", F.floor(i / 2).cast("int")) for i in (n - 1, n))
    middle = F.when(n > 0, low / 2 + high / 2)
    judged = figures.withColumn("near", near).withColumn("expected", middle)
    off = F.abs(F.col("value") - F.col("expected")) > tolerance * F.abs("expected")
    return judged.select(F.col("series").alias("series_reference"), "period", "value", "expected", F.coalesce(off, F.lit(False)).alias("suspect"))


def employment_growth_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Total of each industry's measures per period beside the total of the same series a year earlier.

    A series' figure for a period is its greatest revised value, or its greatest value when none is
    revised. Only series with a figure in both years count, so the ratio compares like with like.
    """
    titles = {"measure": "series_title_1", "industry": "series_title_2", "adjustment": "series_title_3", "units": "units", "magnitude": "magnitude"}
    labels = list(titles)
    figures = _series_cells(spark, warehouse, **titles).groupBy("series", *labels, "period").agg(_figure().alias("figure"))
    figures = figures.withColumns({"year": F.substring("period", 1, 4).cast("int"), "month": F.substring("period", 6, 2)})
    by_month = Window.partitionBy("series", *labels, "month").orderBy("year")
    pairs = figures.withColumns({"previous": F.lag("figure").over(by_month), "previous_year": F.lag("year").over(by_month)})
    totals = pairs.where("previous_year = year - 1").groupBy(*labels, "period").agg(
        F.count("*").alias("series"), F.sum("figure").alias("total"), F.sum("previous").alias("previous_total")
    )
    return totals.withColumn("ratio", F.when(F.col("previous_total") != 0, F.col("total") / F.col("previous_total")))


def temp_view_sql(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows and non-NULL measures per period, computed with SQL text over a named view."""
    return run_sql(spark, PERIOD_ROW_COUNTS_SQL, measures=lowercase_columns(measures(spark, warehouse)))


def period_value_stats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per period: rows, missing, unparsable and parsed cells, least and greatest value (NaN excluded)."""
    m = lowercase_columns(measures(spark, warehouse)).select("period", "data_value", as_number("data_value").alias("x"))
    real = F.when(~F.isnan("x"), F.col("x"))
    return m.groupBy("period").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("data_value").isNull()).alias("missing"),
        F.count_if(F.col("data_value").isNotNull() & F.col("x").isNull()).alias("unparsable"),
        F.count("x").alias("parsed"),
        F.min(real).alias("min_value"),
        F.max(real).alias("max_value"),
    )


def unparsable_value_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every distinct measure text that is not a number, with occurrences and series."""
    m = lowercase_columns(measures(spark, warehouse))
    bad = m.where(F.col("data_value").isNotNull() & as_number("data_value").isNull())
    return bad.groupBy("data_value").agg(F.count("*").alias("occurrences"), F.count_distinct("series_reference").alias("series"))


def measures_duplicate_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """(series, period) pairs occurring more than once: copies, distinct rows and values, revision flag.

    Exact repeats are folded first (one row per distinct row with its multiplicity), so the
    second aggregate needs no distinct-count expansion of the whole table.
    """
    m = lowercase_columns(measures(spark, warehouse))
    distinct_rows = m.groupBy(*m.columns).count()
    agg = distinct_rows.groupBy("series_reference", "period").agg(
        F.sum("count").cast("long").alias("copies"),
        F.count("*").alias("distinct_rows"),
        F.count_distinct("data_value").alias("distinct_values"),
        F.bool_or(F.coalesce(F.col("status") == "R", F.lit(False))).alias("has_revision"),
    )
    return agg.where(F.col("copies") > 1)


def series_period_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per series, the periods missing between its first and last period, given its cadence.

    Series and periods are trimmed; rows whose period is not ``YYYY.MM`` are left out. A
    series whose months are all 03, 06, 09 or 12 is quarterly (cadence 3), otherwise monthly
    (cadence 1). ``expected`` counts the periods from first to last at that cadence,
    ``present`` the distinct periods seen, ``missing`` the difference. One hash aggregate per
    series, combined map-side.
    """
    m = lowercase_columns(measures(spark, warehouse))
    period = trimmed("period")
    rows = m.where(period.rlike(PERIOD_PATTERN)).select(
        trimmed("series_reference").alias("series_reference"),
        (F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1).alias("month_index"),
        F.substring(period, 6, 2).cast("int").alias("month"),
    )
    agg = rows.groupBy("series_reference").agg(
        F.min("month_index").alias("lo"),
        F.max("month_index").alias("hi"),
        F.count_distinct("month_index").alias("present"),
        F.bool_and(F.col("month") % 3 == 0).alias("quarterly"),
    )
    cadence = F.when(F.col("quarterly"), F.lit(3)).otherwise(F.lit(1))

    def label(ix):
        return F.format_string("%04d.%02d", F.floor(ix / 12).cast("int"), (ix % 12 + 1).cast("int"))

    expected = (F.floor((F.col("hi") - F.col("lo")) / cadence) + 1).cast("long")
    return agg.select(
        "series_reference",
        cadence.alias("cadence_months"),
        label(F.col("lo")).alias("first_period"),
        label(F.col("hi")).alias("last_period"),
        expected.alias("expected"),
        F.col("present").cast("long").alias("present"),
        (expected - F.col("present")).alias("missing"),
    )


def typed_measures(df: DataFrame) -> DataFrame:
    """Measures with trimmed keys, year and month, parsed value and a quarantine reason.

    The trimmed period, the parsed value and the reason are computed once per row in a first
    projection; the output columns only reference them.
    """
    m = lowercase_columns(df)
    parsed = m.select(
        trimmed("series_reference").alias("series_reference"),
        trimmed("period").alias("period"),
        "data_value",
        "status",
        as_number("data_value").alias("x"),
    )
    p, x = F.col("period"), F.col("x")
    checked = parsed.withColumn(
        "reason",
        F.when(p.isNull() | ~p.rlike(PERIOD_PATTERN), "bad_period").when(
            F.col("data_value").isNotNull() & (x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), "bad_value"
        ),
    )
    good = F.col("reason").isNull()
    return checked.select(
        "series_reference",
        "period",
        F.when(good, F.substring(p, 1, 4).cast("int")).alias("year"),
        F.when(good, F.substring(p, 6, 2).cast("int")).alias("month"),
        F.when(good, x).alias("value"),
        "status",
        "reason",
    )


def load_typed_measures(df: DataFrame, out: str) -> None:
    """Write good rows to ``out/quarantined=false`` partitioned by year, bad ones to ``out/quarantined=true``."""
    typed = typed_measures(df).withColumn("quarantined", F.col("reason").isNotNull())
    typed.write.partitionBy("quarantined", "year").parquet(out)


def measures_typed_load(spark: SparkSession, warehouse: str, out: str | None = None) -> DataFrame:
    """Load the measures into a typed table by year with a quarantine, and return every row."""
    out = out or workspace.new_folder(spark, "typed-measures")
    load_typed_measures(measures(spark, warehouse), out)
    back = spark.read.parquet(out)
    return back.select(
        "series_reference", "period", F.col("year").cast("int").alias("year"), "month", "value", "status", "reason"
    )


# ---------------------------------------------------------------- DuckDB statements of the same results


def _duck_number(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"OR regexp_full_match(lower({t}), '([+-]?(inf|infinity)|nan)') THEN TRY_CAST({t} AS DOUBLE) END"
    )


_NUMBER = _duck_number("Data_value")
_LOWER_COLUMNS = (
    "Series_reference AS series_reference, Period AS period, Data_value AS data_value, Suppressed AS suppressed, "
    "STATUS AS status, UNITS AS units, Magnitude AS magnitude, Subject AS subject, Category AS category, "
    "Series_title_1 AS series_title_1, Series_title_2 AS series_title_2, Series_title_3 AS series_title_3, "
    "Series_title_4 AS series_title_4"
)

LOWERCASE_COLUMNS_SQL = f"SELECT {_LOWER_COLUMNS} FROM employment_measures"

MEASURE_AS_NUMBER_SQL = f"SELECT Series_reference AS series_reference, Period AS period, Data_value AS data_value, {_NUMBER} AS number FROM employment_measures"

TOTAL_PER_PERIOD_AND_MEASURE_SQL = f"SELECT Period AS period, Series_title_1 AS series_title_1, sum({_NUMBER}) AS total FROM employment_measures GROUP BY 1, 2"

ROWS_SORTED_BY_PERIOD_SQL = "SELECT Series_reference AS series_reference, Period AS period, Data_value AS data_value FROM employment_measures ORDER BY Period NULLS FIRST"

ROW_COUNTS_PER_PERIOD_SQL = "SELECT Period AS period, count(*) AS row_count, count(Data_value) AS value_count FROM employment_measures GROUP BY 1 ORDER BY 1 NULLS FIRST"

TOTAL_PER_PERIOD_SORTED_SQL = f"SELECT Period AS period, sum({_NUMBER}) AS total FROM employment_measures GROUP BY 1 ORDER BY 1 NULLS FIRST"

VALUE_STATS_PER_PERIOD_SQL = f"""
WITH m AS (SELECT Period AS period, Data_value AS v, {_NUMBER} AS x FROM employment_measures)
SELECT period, count(*) AS rows, count(*) FILTER (WHERE v IS NULL) AS missing,
       count(*) FILTER (WHERE v IS NOT NULL AND x IS NULL) AS unparsable, count(x) AS parsed,
       min(CASE WHEN NOT isnan(x) THEN x END) AS min_value, max(CASE WHEN NOT isnan(x) THEN x END) AS max_value
FROM m GROUP BY 1
"""

UNPARSABLE_MEASURE_TEXTS_SQL = f"""
SELECT Data_value AS data_value, count(*) AS occurrences, count(DISTINCT Series_reference) AS series
FROM employment_measures WHERE Data_value IS NOT NULL AND ({_NUMBER}) IS NULL GROUP BY 1
"""

REPEATED_SERIES_PERIODS_SQL = """
SELECT Series_reference AS series_reference, Period AS period, count(*) AS copies,
       count(DISTINCT (Series_reference, Period, Data_value, Suppressed, STATUS, UNITS, Magnitude, Subject, Category,
                       Series_title_1, Series_title_2, Series_title_3, Series_title_4)) AS distinct_rows,
       count(DISTINCT Data_value) AS distinct_values, coalesce(bool_or(STATUS = 'R'), false) AS has_revision
FROM employment_measures GROUP BY 1, 2 HAVING count(*) > 1
"""

SERIES_PERIOD_GAPS_SQL = """
WITH r AS (
  SELECT regexp_replace(Series_reference, '^\\s+|\\s+$', '', 'g') AS series_reference,
         regexp_replace(Period, '^\\s+|\\s+$', '', 'g') AS p
  FROM employment_measures
), v AS (
  SELECT series_reference, CAST(substr(p, 1, 4) AS INTEGER) * 12 + CAST(substr(p, 6, 2) AS INTEGER) - 1 AS ix,
         CAST(substr(p, 6, 2) AS INTEGER) AS month
  FROM r WHERE regexp_full_match(p, '[0-9]{4}\\.(0[1-9]|1[0-2])')
), a AS (
  SELECT series_reference, min(ix) AS lo, max(ix) AS hi, count(DISTINCT ix) AS present,
         CASE WHEN bool_and(month % 3 = 0) THEN 3 ELSE 1 END AS cadence
  FROM v GROUP BY series_reference
)
SELECT series_reference, cadence AS cadence_months,
       printf('%04d.%02d', lo // 12, lo % 12 + 1) AS first_period, printf('%04d.%02d', hi // 12, hi % 12 + 1) AS last_period,
       CAST((hi - lo) // cadence + 1 AS BIGINT) AS expected, present, CAST((hi - lo) // cadence + 1 AS BIGINT) - present AS missing
FROM a
"""

_TRIM_PERIOD = "regexp_replace(Period, '^\\s+|\\s+$', '', 'g')"
TYPED_MEASURES_SQL = f"""
WITH t AS (
  SELECT regexp_replace(Series_reference, '^\\s+|\\s+$', '', 'g') AS series_reference, {_TRIM_PERIOD} AS period,
         Data_value AS v, STATUS AS status, {_NUMBER} AS x
  FROM employment_measures
), r AS (
  SELECT *, CASE WHEN period IS NULL OR NOT regexp_full_match(period, '[0-9]{{4}}\\.(0[1-9]|1[0-2])') THEN 'bad_period'
                 WHEN v IS NOT NULL AND (x IS NULL OR isnan(x) OR isinf(x)) THEN 'bad_value' END AS reason
  FROM t
)
SELECT series_reference, period,
       CASE WHEN reason IS NULL THEN CAST(substr(period, 1, 4) AS INTEGER) END AS year,
       CASE WHEN reason IS NULL THEN CAST(substr(period, 6, 2) AS INTEGER) END AS month,
       CASE WHEN reason IS NULL THEN x END AS value, status, reason
FROM r
"""

GROWTH_PER_INDUSTRY_SQL = f"""
WITH cells AS (
  SELECT trim(Series_reference) AS series, Series_title_1 AS measure, Series_title_2 AS industry, Series_title_3 AS adjustment,
         UNITS AS units, Magnitude AS magnitude, STATUS AS status, regexp_replace(trim(Period), '^([0-9]{{4}}\\.1)$', '\\10') AS period, {_NUMBER} AS value
  FROM employment_measures
), figures AS (
  SELECT series, measure, industry, adjustment, units, magnitude, period, coalesce(max(value) FILTER (status = 'R'), max(value)) AS figure
  FROM cells WHERE series IS NOT NULL AND regexp_full_match(period, '[0-9]{{4}}\\.(0[1-9]|1[0-2])') AND isfinite(value)
  GROUP BY ALL
)
SELECT a.measure, a.industry, a.adjustment, a.units, a.magnitude, a.period, count(*) AS series, sum(a.figure) AS total,
       sum(b.figure) AS previous_total, CASE WHEN sum(b.figure) <> 0 THEN sum(a.figure) / sum(b.figure) END AS ratio
FROM figures a JOIN figures b ON a.series = b.series AND a.measure IS NOT DISTINCT FROM b.measure AND a.industry IS NOT DISTINCT FROM b.industry
  AND a.adjustment IS NOT DISTINCT FROM b.adjustment AND a.units IS NOT DISTINCT FROM b.units AND a.magnitude IS NOT DISTINCT FROM b.magnitude
  AND right(a.period, 2) = right(b.period, 2) AND left(a.period, 4)::INT = left(b.period, 4)::INT + 1
GROUP BY ALL
"""

IMPROBABLE_FIGURES_SQL = f"""
WITH cells AS (
  SELECT trim(Series_reference) AS series, regexp_replace(trim(Period), '^([0-9]{{4}}\\.1)$', '\\10') AS period, STATUS AS status, {_NUMBER} AS value
  FROM employment_measures
), figures AS (
  SELECT series, period, coalesce(max(value) FILTER (status = 'R'), max(value)) AS value
  FROM cells WHERE series IS NOT NULL AND regexp_full_match(period, '[0-9]{{4}}\\.(0[1-9]|1[0-2])') AND isfinite(value) GROUP BY ALL
), placed AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY period) AS n FROM figures),
judged AS (
  SELECT a.series, a.period, a.value, median(b.value) AS expected
  FROM placed a LEFT JOIN placed b ON a.series = b.series AND a.n <> b.n AND abs(a.n - b.n) <= 3 GROUP BY ALL
)
SELECT series AS series_reference, period, value, expected, coalesce(abs(value - expected) > abs(expected) / 2, false) AS suspect FROM judged
"""
