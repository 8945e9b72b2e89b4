"""Congestion notices that follow late rows, whatever order the files come in."""

import datetime as dt
import random

import pytest

from roadflow.plans.expected import expected_sql
from roadflow.plans.streams import congestion_notices
from roadflow.schemas import TRAFFIC_LOGS
from roadflow.sources.tables import read_table
from tests.compare import diff, duck

DAY = dt.datetime(2025, 3, 8)


def log(minute: float, cars: int, camera: str = "cam"):
    return None, DAY + dt.timedelta(minutes=minute), camera, cars, None, None, None, 0, 0, 1.0


# Made-up files: a spell starts, a second one follows, a late row joins them, another breaks
# them up again, and one moves the end.
FILES = [
    [log(0, 40), log(5, 50), log(15, 35), log(20, 60), log(0, 10, "calm")],
    [log(10, 31)],
    [log(11, 1), log(1440 * 3, 99)],
    [log(21, 0), log(21, 1), log(12, 80)],
    [log(-5, 30), log(2, 30), log(0, 90, "calm")],
]


def spells(found):
    """Start and end in minutes of the day, and the peak."""
    own = found.where("camera_id = 'cam'").collect()
    return sorted((*((t - DAY).total_seconds() // 60 for t in (r.spell_start, r.spell_end)), r.peak_density) for r in own)


def add_file(spark, folder, rows):
    spark.createDataFrame(rows, TRAFFIC_LOGS).coalesce(1).write.mode("append").parquet(f"{folder}/traffic_logs.parquet")


def test_spells_merge_shrink_and_end(spark, odd, scratch):
    read_table(spark, odd, "cameras").write.parquet(f"{scratch}/cameras.parquet")
    seen = []
    for rows in FILES:
        add_file(spark, scratch, rows)
        seen.append(spells(congestion_notices(spark, scratch, f"{scratch}/out")))
    far = (4320, 4325, 99.0)
    assert seen == [
        [(0, 10, 50.0), (15, 25, 60.0)],
        [(0, 25, 60.0)],
        [(0, 10, 50.0), (15, 25, 60.0), far],
        [(0, 20, 50.0), far],
        [(-5, 20, 50.0), far],
    ]
    published = spark.read.json(f"{scratch}/out/topics/topic=traffic-alerts").where("key = 'cam'")
    assert published.where("batch = 1").count() == 2  # the joined spell, and the end of the second
    assert published.where("value like '%\"withdrawn\":true%'").count() >= 2


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_files_gives_the_same_notices(spark, odd, scratch, seed):
    logs = read_table(spark, odd, "traffic_logs").repartition(6, "id", "timestamp")
    parts = [logs.where(f"pmod(hash(id, timestamp), 6) = {i}") for i in range(6)]
    random.Random(seed).shuffle(parts)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/traffic_logs.parquet")
    read_table(spark, odd, "cameras").write.parquet(f"{scratch}/cameras.parquet")
    found = congestion_notices(spark, scratch, f"{scratch}/out", max_files=2)
    assert diff(found, duck(odd), expected_sql("congestion_notices")) == []
