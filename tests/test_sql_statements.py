"""Each job with a DuckDB statement of its result returns exactly those rows, on clean and odd data."""

import pytest
from tallystream.plans import measures_reports as mr
from tests.compare import assert_same_rows


def test_order_by_period_is_sorted(spark, odd):
    df = mr.order_by_period(spark, odd)
    assert_same_rows(df, odd, mr.ROWS_SORTED_BY_PERIOD_SQL)
    periods = [r["period"] for r in df.collect()]
    nulls = sum(p is None for p in periods)
    assert all(p is None for p in periods[:nulls])
    rest = [p.encode() for p in periods[nulls:]]
    assert rest == sorted(rest)


def _measures(spark, folder, cells):
    rows = [(series, period, value, status, "measure", "industry", None, "Number", "0") for series, period, value, status in cells]
    names = "Series_reference Period Data_value STATUS Series_title_1 Series_title_2 Series_title_3 UNITS Magnitude"
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names.split())).write.parquet(f"{folder}/employment_measures.parquet")


def test_known_growth_and_improbable_figures(spark, tmp_path):
    # Made-up cells: a revision, a repeat, a slipped digit, a lost trailing zero, and cells that don't count.
    cells = [("A", f"2020.{m:02d}", str(100 + m), "F") for m in range(1, 10)] + [("A", "2020.1", "1100", "F"), ("A", "2020.11", "111", "F")]
    cells += [("A", "2021.01", "999", "F"), (" A ", "2021.01", "202", "R"), ("A", "2021.01", "202", "R"), ("B", "2021.01", "5", "F"), ("A", "2021.13", "1", "F"), ("A", "2021.02", "n/a", "F")]
    _measures(spark, tmp_path, cells)
    (growth,) = mr.employment_growth_report(spark, str(tmp_path)).collect()
    assert (growth["period"], growth["series"], growth["total"], growth["previous_total"], growth["ratio"]) == ("2021.01", 1, 202.0, 101.0, 2.0)
    judged = {(r["series_reference"], r["period"]): (r["value"], r["expected"], r["suspect"]) for r in mr.measures_plausibility_check(spark, str(tmp_path)).collect()}
    assert len(judged) == 13
    assert judged["A", "2020.10"] == (1100, 109, True) and judged["A", "2020.09"] == (109, 109.5, False)
    assert judged["B", "2021.01"] == (5, None, False) and judged["A", "2020.01"] == (101, 103, False)
