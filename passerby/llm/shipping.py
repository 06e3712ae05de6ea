"""Broadcast instances of this package's classes to executors."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

from passerby.llm.workers import release_memory

T = TypeVar("T")


class CachedBroadcast(Generic[T]):
    """A broadcast value deserialized once per Python worker and reused across tasks, along with its cached state.

    Unlike a plain broadcast, it also serializes the value's class, so executors do not need this package installed.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._parcel = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        payload = self._parcel.value
        if "unpacked" not in payload:
            payload["unpacked"] = cloudpickle.loads(payload["packed"])
            del payload["packed"]
            # The worker has just dropped the previous job's objects, so their memory can be released.
            release_memory()
        return payload["unpacked"]
