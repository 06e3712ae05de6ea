"""Limit the memory usage of Python workers, which allocate outside the executor heap."""

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    The executor and the worker each hold two copies of a batch. The setting is not restored, because Spark reads
    it only at execution time.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS from within a task. Arrow and NumPy cannot reuse each other's freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
