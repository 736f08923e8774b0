"""A single-hash Bloom filter for pre-filtering a large table before a selective join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, project, quoted

BITS_PER_KEY = 32
MAX_BITS = 2**27


def might_contain(keys: DataFrame, column: str) -> Column:
    """Build a predicate on ``column`` that matches every value of that column in ``keys``, with few false positives.

    Hashes are looked up in a broadcast bitmap capped at ``MAX_BITS``. Too many keys for that size raise the false
    positive rate, leaving more rows for the join to process. ``keys`` is scanned twice.
    """
    n_words = min(keys.count() * BITS_PER_KEY, MAX_BITS) // 64 + 1
    bit_index = f"pmod(xxhash64({quoted(column)}), {64 * n_words})"
    positions = project(keys, word=f"{bit_index} DIV 64", bit=f"int({bit_index} % 64)")
    nonzero_words = aggregate(
        positions, ["word"], bits="bit_or(shiftleft(1L, bit))"
    ).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bitmap = keys.sparkSession.sparkContext.broadcast(words)

    def is_set(bit_indices: pa.Array) -> pa.Array:
        indices = bit_indices.to_numpy()
        return pa.array(bitmap.value[indices >> 6] >> (indices & 63) & 1 == 1)

    # Mark the UDF nondeterministic so the optimizer does not propagate the predicate to the other side of the join.
    return F.arrow_udf(is_set, "boolean").asNondeterministic()(F.expr(bit_index))
