"""Plan checks: batch jobs stay in the JVM and never pair rows without a key."""

import inspect

import pytest

from tests.conftest import scale_dir
from timeledger.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
BATCH_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "stream_timers"
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plan_shape(spark, name):
    df = getattr(jobs, name)(spark, scale_dir("0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in PAIRING_NODES), plan
