"""Capture the file scans of a Spark session from its execution plans."""

import re
from contextlib import contextmanager

_MAX_METADATA_LENGTH_SETTING = "spark.sql.maxMetadataStringLength"


@contextmanager
def file_scans(spark):
    """Yield a list that is filled on exit with the location of each Parquet scan in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    locations = []
    previous_id = get_last_execution_id()
    original_max_length = spark.conf.get(_MAX_METADATA_LENGTH_SETTING)
    spark.conf.set(_MAX_METADATA_LENGTH_SETTING, "5000")
    try:
        yield locations
    finally:
        spark.conf.set(_MAX_METADATA_LENGTH_SETTING, original_max_length)
    for execution_id in range(previous_id + 1, get_last_execution_id() + 1):
        nodes = status_store.planGraph(execution_id).allNodes()
        for node in map(nodes.apply, range(nodes.size())):
            if node.name().startswith("Scan parquet"):
                locations.append(re.search(r"Location: .*?\[(.*?)\]", node.desc())[1])
