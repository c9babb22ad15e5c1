"""Filters of keys: what passes, and what they cost to build."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tessera.llm.keys import KeyFilter


def test_a_filter_misses_no_key_and_takes_few_jobs_however_many_partitions_there_are(spark):
    keys = spark.range(20000).select(F.xxhash64("id").alias("key"))
    many = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in many}
    try:
        for name, value in many.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("filter of keys", "")
        found = KeyFilter(keys)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("filter of keys")
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    held, others = (np.array([row[0] for row in spark.range(a, a + 20000).select(F.xxhash64("id")).collect()], np.int64).view(np.uint64) for a in (0, 20000))
    assert found.passes(held).all() and found.passes(others).mean() < 0.1
    assert 0 < len(jobs) < 30
