"""Arrow batch utilities for Spark tasks: size-limited slicing, list flattening and word hashing."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

# Process text in slices of about this size so memory use is independent of Spark's batch size.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20
_LONG_WORD_BYTES = 40


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, since a worker holds several copies of a batch."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(_BATCH_BYTES_CONFIG_KEY)) > _MAX_BATCH_BYTES:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def text_udf(return_type: str | DataType) -> Callable:
    """Cap the Arrow batch size and return an ``arrow_udf`` decorator for whole-text functions."""
    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(return_type)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(model)))


class _Pickled:
    def __init__(self, content: bytes):
        self.content = content

    def __reduce__(self):
        return pickle.loads, (self.content,)


def iter_slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of up to ``max_bytes``. A text over the limit gets its own slice.

    When exhausted, release unused memory that Arrow would retain for the worker's lifetime.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    for texts in batches:
        for bounds in iter_slice_bounds(texts, max_bytes):
            yield texts[bounds].fill_null("")


def concat_utf8(texts: pa.Array, gap: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``gap``, and return the UTF-8 bytes and text offsets."""
    encoded = texts.cast(pa.binary()).to_pylist()
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + len(gap))
    return np.frombuffer(gap.join([*encoded, b""]), np.uint8), offsets


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and row offsets, treating null lists as empty."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def nested(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys in sorted, parallel arrays."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_run_start)


def pack_sorted_shards(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns into one row of lists per shard to cut shuffle cost. ``shards`` must be sorted."""
    starts = find_run_starts(shards)
    offsets = np.append(starts, len(shards))
    list_columns = {name: nested(values, offsets) for name, values in columns.items()}
    return pa.record_batch({"shard": shards[starts].astype(np.int64), **list_columns})


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return splitmix64(first * np.uint64(0x9E3779B97F4A7C15) + second)


def hash_bytes(items: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, items), np.uint64, len(items))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and each text's offset into it.

    Words are split on ASCII whitespace, and only A-Z are lower-cased. Hashing is vectorised across
    words, eight bytes at a time; the few very long words are hashed individually.
    """
    buffer, offsets = concat_utf8(pc.ascii_lower(texts), gap=b" " * 8)
    in_word = (buffer != 32) & (buffer - np.uint8(9) > 4)
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def read_chunks(indices: slice | np.ndarray, byte_offset: int) -> np.ndarray:
        excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[indices], 0).view(
            np.uint64
        )
        return uint64_view[starts[indices] + byte_offset] << excess_bits

    hashes = combine_hashes(lengths.view(np.uint64), read_chunks(slice(None), 0))
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = combine_hashes(
            hashes[pending], read_chunks(pending, byte_offset)
        )
        pending = pending[lengths[pending] > byte_offset + 8]
    hashes[pending] = hash_bytes(
        [buffer[bounds[2 * i] : bounds[2 * i + 1]] for i in pending]
    )
    return hashes, np.searchsorted(starts, offsets)
