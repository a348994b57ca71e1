"""Objects that every worker needs."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with its class, which workers need not have installed."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def shared(box: Broadcast) -> Any:
    return cloudpickle.loads(box.value)
