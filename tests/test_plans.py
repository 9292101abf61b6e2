"""Physical plans: no Python evaluation on hot paths, pruned scans, partial aggregation, top-k."""

from tallystream.plans import changelog_reports as cl
from tallystream.plans import measures_reports as mr
from tallystream.plans import person_reports as pr
from tallystream.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_stay_in_the_jvm(spark, sf0001):
    p = plan(pr.running_count_by_key(spark, sf0001))
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("HashAggregate") >= 2


def test_top_k_is_not_a_full_sort(spark, sf0001):
    for df in (cl.changelog_top_k(spark, sf0001), pr.limit_rows(spark, sf0001)):
        assert "TakeOrderedAndProject" in plan(df)


def test_report_scan_prunes_columns(spark, sf0001):
    p = plan(mr.period_sum(spark, sf0001))
    assert "ReadSchema: struct<Period:string,Data_value:string,Series_title_1:string>" in p


def test_normalisation_runs_python_after_the_first_aggregate(spark, sf0001):
    p = plan(pr.name_count_normalized(spark, sf0001))
    assert "ArrowEvalPython" in p
    before_python = p.split("ArrowEvalPython")[1]
    assert "HashAggregate" in before_python


def test_blocked_scans_use_hash_aggregates_only(spark, sf0001):
    for df in (pr.late_message_report(spark, sf0001), cl.changelog_counter_resets(spark, sf0001)):
        p = plan(df)
        assert "SortAggregate" not in p
        assert "REPARTITION_BY_COL" in p


def test_send_counting_never_shuffles_payloads(spark, sf0001):
    df = pr.deduplicated_name_count(spark, sf0001)
    executed = df._jdf.queryExecution().executedPlan()
    exchanges = [line for line in executed.toString().splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("value#" not in line for line in exchanges)


def test_top_names_rank_within_buckets(spark, sf0001):
    p = plan(pr.first_name_top3_per_partition(spark, sf0001))
    assert "_top_bucket" in p


def test_name_counts_read_only_the_payload_column(spark, sf0001):
    assert "ReadSchema: struct<value:binary>" in plan(pr.running_count_by_key(spark, sf0001))


def test_archive_merge_prunes_dates(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F

    archive = str(tmp_path / "archive")
    m = pr.messages(spark, sf0001)
    pr.archive_messages(spark, m, archive)
    dates = m.where(F.col("timestamp") < F.lit("2026-05-03").cast("timestamp")).select(pr.utc_date().alias("event_date")).distinct()
    q = spark.read.parquet(archive).select("event_date", "partition", "offset").join(dates, "event_date", "left_semi")
    q.collect()
    assert "dynamicpruning" in q._jdf.queryExecution().executedPlan().toString().lower()
