"""Helpers for running Python code on executors with bounded memory."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from arpent import errors
from arpent.llm.columns import TEXT

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])
cloudpickle.register_pickle_by_value(errors)

# Bytes of text that a task processes at once. Intermediate arrays take up to 40 times as much memory.
SLICE_BYTES = 2 * 1024 * 1024
# Bytes of text per Arrow batch sent to a task. The JVM and the Python worker each hold one batch off-heap.
BATCH_BYTES = 8 * 1024 * 1024
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# The sanitized `text` column passed to tasks: never null, with invalid UTF-8 bytes replaced by U+FFFD.
VALID_TEXT = f"make_valid_utf8({TEXT})"


class _PickleByValue:
    """A wrapper that serializes a value together with its class definition, and unpickles as that value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model so that each Python worker loads it once. The caller must bound its size."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES` unless already configured. This doesn't affect results."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about `limit` bytes (for strings) or elements (for lists), without splitting any value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def call_and_release_memory(func: Callable, *args: object):
    """Call a function, then release the memory of its intermediate arrays to the OS.

    The allocators would otherwise retain it, leaving less for later stages because Spark reuses Python workers.
    """
    result = func(*args)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    return result


def map_slices(
    func: Callable[[pa.Array], pa.Array | list],
    return_type_ddl: str,
    input_col: Column | None = None,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to slices of `input_col` (default: `text`) in an Arrow UDF. It must return one result per value."""
    limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in (
                call_and_release_memory(func, batch_slice)
                for batch_slice in iter_slices(batch, limit)
            ):
                yield (
                    pa.array(result, arrow_type)
                    if isinstance(result, list)
                    else result.cast(arrow_type)
                )

    # The UDF is marked nondeterministic only to stop the optimiser from re-evaluating it for a downstream filter.
    return arrow_udf(apply, result_type).asNondeterministic()(
        expr(VALID_TEXT) if input_col is None else input_col
    )
