"""Physical-plan properties the jobs rely on at scale."""

import re

from roadflow.plans import frames, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_filters_reach_the_scan_and_prune_columns(spark, sf001):
    plan = plan_of(reports.period_summary(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2025-03-26T00:00)" in plan
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas == ["struct<timestamp:timestamp_ntz,total:int>"]


def test_registry_join_is_broadcast(spark, sf001):
    plan = plan_of(reports.camera_enrich(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ordered_scan_shuffles_the_log_once(spark, sf001):
    plan = plan_of(reports.counter_deltas(spark, sf001))
    wide = [line for line in plan.splitlines() if "Exchange hashpartitioning(camera_id" in line and "_blk" in line]
    assert len(wide) == 2
    assert all("car" not in s for s in re.findall(r"ReadSchema: (struct<[^>]*>)", plan))


def test_run_detection_needs_no_dedupe_shuffle(spark, sf001):
    plan = plan_of(reports.session_segments(spark, sf001))
    shuffles = re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)[^\n]*", plan)
    assert len(shuffles) <= 5


def test_run_detection_sorts_rows_only_to_order_them(spark, sf001):
    plan = plan_of(reports.session_segments(spark, sf001))
    assert "SortAggregate" not in plan  # each would hold its task's rows once more


def test_frame_scan_is_one_pass(spark, sf001):
    plan = plan_of(frames.frame_rate(spark, sf001))
    assert plan.count("FileScan") == 2


def test_lake_period_reads_prune_date_partitions(spark, sf001, scratch):
    from roadflow.operators import reports as ops
    from roadflow.sources import lake
    from roadflow.sources.tables import read_table

    logs = read_table(spark, sf001, "traffic_logs")
    path = lake.archive_logs(logs, scratch)
    day = lake.read_logs_between(spark, path, "2025-03-26 00:00:00", "2025-03-27 00:00:00")
    plan = plan_of(ops.period_summary(day))
    assert re.search(r"PartitionFilters: \[[^\]]*date", plan)
    direct = ops.period_summary(logs.filter("timestamp >= '2025-03-26' AND timestamp < '2025-03-27'")).collect()
    assert ops.period_summary(day).collect() == direct
