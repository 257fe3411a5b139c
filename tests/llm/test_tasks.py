import pyarrow as pa
import pytest

from arpent.llm import tasks

TEXT_BYTES = 100_000


@pytest.fixture
def untuned(spark):
    spark.conf.unset(tasks.BATCH_BYTES_CONF_KEY)
    yield spark
    spark.conf.unset(tasks.BATCH_BYTES_CONF_KEY)


def max_batch_bytes(spark) -> int:
    """Return the size in bytes of the largest text buffer a worker receives from a multi-batch partition."""
    docs = spark.range(3 * tasks.BATCH_BYTES // TEXT_BYTES, numPartitions=1)
    docs = docs.selectExpr(f"rpad(string(id), {TEXT_BYTES}, 'x') AS text")
    buffer_size_col = tasks.map_slices(
        lambda texts: [texts.buffers()[-1].size] * len(texts), "bigint"
    )
    return max(size for (size,) in docs.select(buffer_size_col).collect())


def test_workers_receive_texts_in_bounded_batches(untuned):
    assert max_batch_bytes(untuned) <= tasks.BATCH_BYTES + TEXT_BYTES


def test_respects_batch_size_from_session_config(untuned):
    untuned.conf.set(tasks.BATCH_BYTES_CONF_KEY, 2 * tasks.BATCH_BYTES)
    assert max_batch_bytes(untuned) == pytest.approx(
        2 * tasks.BATCH_BYTES, abs=TEXT_BYTES
    )


def test_iter_slices_preserves_values_and_order():
    texts = ["ab", None, "", "c" * 25, "de", "fghi", "jklmn"]
    slices = [array.to_pylist() for array in tasks.iter_slices(pa.array(texts), 10)]
    assert len(slices) > 1 and sum(slices, []) == texts
    assert list(tasks.iter_slices(pa.array([], pa.string()))) == []
