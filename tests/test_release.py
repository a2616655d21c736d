"""A load replaces production only if it keeps every measured pair of algorithm and machine."""

from __future__ import annotations

import pytest

from benchmart.plans.release import release_facts
from benchmart.plans.store import Warehouse

FACT = "sk_benchmark long, sk_algorithm int, sk_hardware int"


@pytest.mark.parametrize("new, released, lost", [
    ([(1, 1, 2), (2, 2, 1)], True, []),  # the same machine under its other key
    ([(1, 1, 1)], False, [("B", "P", None, 2)]),
    ([], False, [("A", "P", None, 1), ("B", "P", None, 2)])])
def test_release(spark, tmp_path, new, released, lost):
    algorithms = spark.createDataFrame([(1, "A"), (2, " B")], "sk_algorithm int, algorithm_name string")
    machines = spark.createDataFrame([(1, "P", None), (2, "P ", None)], "sk_hardware int, provider string, cpu_model string")
    production = Warehouse(spark, str(tmp_path))
    old = [(7, 1, 1), (8, 2, 1), (9, 2, 2), (10, 5, 1)]  # the last one's algorithm has no dimension row
    production.write("fact_benchmark", spark.createDataFrame(old, FACT))
    assert release_facts(production, spark.createDataFrame(new, FACT), algorithms, machines) is released
    assert sorted(tuple(r) for r in production.read("fact_benchmark").collect()) == (new if released else old)
    assert sorted(tuple(r) for r in production.read("lost_pairs").collect()) == lost
