"""Broadcast this package's objects to executors that do not have it installed."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class CachedBroadcast[Value]:
    """A broadcast value of bounded size, deserialized once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, value: Value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Call this only after all results that depend on it are materialized."""
        self._broadcast.destroy()
