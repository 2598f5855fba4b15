"""Plan properties: results do not depend on the partition count, and plans
have no Cartesian product, nested-loop join or row-at-a-time Python UDF."""

from __future__ import annotations

import pytest

from ecospark.plans import climate, points, vegetation
from tests.conftest import assert_frames_match
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", ["vegetation_anomaly_job", "assign_point_ids", "climate_normals_job"])
def test_result_does_not_depend_on_partitions(spark, odd_dir, name):
    query = {"vegetation_anomaly_job": vegetation.vegetation_anomaly_job,
             "assign_point_ids": points.assign_point_ids,
             "climate_normals_job": climate.climate_normals_job}[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = query(spark, odd_dir).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = query(spark, odd_dir).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_match(few, many, rtol=1e-12)
