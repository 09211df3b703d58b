"""Tests for cluster conditions: task retries and executors without this package installed."""

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from tillhouse.operators import clipping, components
from tillhouse.operators.ranking import with_unique_id


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it yields all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_ids_are_unique_and_stable_after_retries(spark):
    df = with_unique_id(fail_first_attempt(spark.range(50)), ["id"], "number")
    assigned_ids = dict(df.collect())
    assert len(set(assigned_ids.values())) == 50
    assert dict(df.repartition(7).collect()) == assigned_ids


def test_python_tasks_unpickle_without_package_installed():
    pickled_tasks = cloudpickle.dumps(
        [clipping._make_clipping_task(3.0), components._make_local_components_task(10)]
    )
    script = "import pickle, sys; sys.modules['tillhouse'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_tasks, check=True, timeout=120
    )
