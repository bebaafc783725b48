"""An LRU cache for element-wise functions over Arrow arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Together, these limits keep a token ID cache to about 15 MB (60 MB in the worst case).
_MOST_ENTRIES = 350_000
_MAX_KEY_LENGTH = 32


class ArrowCache:
    """Cache that stores keys and results in Arrow to avoid creating a Python object per hit."""

    def __init__(self):
        self._entries: pa.RecordBatch | None = None

    def apply(
        self, function: Callable[[pa.Array], pa.Array], keys: pa.Array
    ) -> pa.Array:
        """Return the result for each key, calling ``function`` only on distinct uncached keys."""
        encoded_keys = keys.dictionary_encode()
        distinct_keys = encoded_keys.dictionary
        cached = self._entries or _entries(distinct_keys[:0], function)
        key_indices = pc.index_in(cached["key"], distinct_keys)
        hit_indices = key_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_keys)), hit_indices)

        hits = cached.filter(key_indices.is_valid())
        misses = _entries(distinct_keys.take(miss_indices), function)
        batch_entries = pa.concat_batches([hits, misses])
        cacheable = batch_entries.filter(
            pc.less_equal(pc.binary_length(batch_entries["key"]), _MAX_KEY_LENGTH)
        )
        self._entries = pa.concat_batches(
            [cacheable, cached.filter(key_indices.is_null())]
        )[:_MOST_ENTRIES]
        entry_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return batch_entries["result"].take(
            entry_indices[encoded_keys.indices.to_numpy()]
        )


def _entries(
    keys: pa.Array, function: Callable[[pa.Array], pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch({"key": keys, "result": function(keys)})
