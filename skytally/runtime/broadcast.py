"""Size-checked broadcast join hints. All broadcast hints go through this module."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skytally.runtime import files

# Maximum in-memory size of a broadcast DataFrame.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

_BYTES_PER_ROW = 48
_BYTES_PER_VALUE = 16
_MAX_CACHED_SIZES = 1000

_size_cache: dict[tuple, int] = {}


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise return it unchanged.

    The optimizer's estimate ignores compression and ``explode``, so it is only used to rule out
    large inputs. All other inputs are measured. Without the hint, the join is shuffled and adaptive
    query execution (AQE) handles skewed keys.
    """
    plan_size_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    can_broadcast = (
        plan_size_bytes <= BROADCAST_LIMIT_BYTES
        and _estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES
    )
    return broadcast(df) if can_broadcast else df


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size, caching it for plans over unchanged files, such as lookups."""
    file_versions = tuple(
        files.get_file_version(df.sparkSession, uri) for uri in sorted(df.inputFiles())
    )
    if not file_versions:
        return _bytes_in_memory(df)
    cache_key = (
        df.semanticHash(),
        tuple(dtype for _, dtype in df.dtypes),
        file_versions,
    )
    size = _size_cache.get(cache_key)
    if size is None:
        if len(_size_cache) >= _MAX_CACHED_SIZES:
            _size_cache.clear()
        size = _size_cache[cache_key] = _bytes_in_memory(df)
    return size


def _bytes_in_memory(df: DataFrame) -> int:
    data_bytes_sql = " + ".join(
        f"nvl(octet_length(string(`{name}`)), 0)" for name in df.columns
    )
    row_overhead = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(df.columns)
    return df.selectExpr(f"nvl(sum({row_overhead}L + {data_bytes_sql}), 0)").first()[0]
