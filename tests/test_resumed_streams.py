"""Streams that are run, get new files and are run again with the same folder."""

import pytest
from pyspark.sql import functions as F

from roadflow.plans import streams
from roadflow.sources.events import decode_messages
from roadflow.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def halves(spark, odd):
    """Messages that were at most five hours late, in the order of their arrival, and log rows."""
    messages = read_table(spark, odd, "traffic_events")
    prompt = decode_messages(messages).where("bad or kafka_ts - timestamp < interval 5 hours").select(*messages.columns)
    arrivals = sorted(r.kafka_ts for r in prompt.select("kafka_ts").collect())
    middle = F.lit(arrivals[len(arrivals) // 2])
    logs = read_table(spark, odd, "traffic_logs")
    return {"traffic_events": [prompt.where(F.col("kafka_ts") <= middle), prompt.where(F.col("kafka_ts") > middle)], "traffic_logs": [logs.where("car > 3"), logs.where("car is null or car <= 3")]}


@pytest.mark.parametrize("job", ["stream_counts", "stream_density", "stream_aggregates", "stream_dedupe", "event_publish", "stream_hourly_trend", "stream_period_summary"])
def test_nothing_is_repeated_or_lost(spark, odd, scratch, halves, job):
    table = "traffic_events" if job.startswith("stream_") and job not in ("stream_hourly_trend", "stream_period_summary") else "traffic_logs"
    read_table(spark, odd, "cameras").write.parquet(f"{scratch}/cameras.parquet")
    run = getattr(streams, job)
    for half in halves[table]:
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/{table}.parquet")
        found = rows(run(spark, scratch, out_dir=f"{scratch}/out"))
    assert found == rows(run(spark, scratch)) and found
    assert found == rows(run(spark, scratch, out_dir=f"{scratch}/out"))  # without new files
