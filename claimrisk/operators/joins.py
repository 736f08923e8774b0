"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.functions.sql import aggregate, quoted
from claimrisk.sources.workspace import stage

KEY_HASH = "_key_hash"
ROWS_PER_SALT_BUCKET = 256
_TRACKED_KEYS = 4096
_MAX_BROADCAST_ROWS = 250_000


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``KEY_HASH``, for use as the leading key of a sort-based join or aggregation.

    Spark's sort is fast only when the eight-byte key prefix distinguishes rows, and ids tend to share a prefix.
    """
    return df.selectExpr("*", f"xxhash64({', '.join(map(quoted, keys))}) AS {KEY_HASH}")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key's ``left`` rows across tasks.

    AQE can only do so if each side has its own shuffle before the join, which a side that was just grouped by the join
    keys does not. Adding the key hash to the join keys forces that shuffle.
    """
    return (
        with_key_hash(left, keys)
        .join(with_key_hash(right, keys), [KEY_HASH, *keys], how)
        .drop(KEY_HASH)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a computed, possibly small ``lookup`` table using ``skew_join``.

    Staging the lookup first gives Spark its actual size. If that is under the broadcast threshold, ``df`` is not
    shuffled. Ids compress so well that a small file may hold too many rows to broadcast, so the row count is checked too.
    """
    staged = stage(lookup)
    return skew_join(
        df,
        staged.hint("merge") if staged.count() > _MAX_BROADCAST_ROWS else staged,
        keys,
        how,
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the values of ``key`` that need skew handling in a join, using a fixed-size sketch.

    The result includes every value whose row count exceeds 0.1% of the rows by ``ROWS_PER_SALT_BUCKET``, and no value
    with fewer than ``ROWS_PER_SALT_BUCKET`` rows.
    """
    top_keys = aggregate(
        df.dropna(subset=key),
        top=f"approx_top_k({quoted(key)}, {_TRACKED_KEYS}, {_TRACKED_KEYS})",
    )
    return sorted(
        top_keys.selectExpr(
            f"filter(top, entry -> entry.count > {ROWS_PER_SALT_BUCKET}).item"
        ).first()[0]
    )


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, treating nulls as equal, plus rare false positives from hash collisions.

    Only hashes are counted, which avoids grouping wide rows when most keys are unique. Reads ``df`` twice.
    """
    hashed = with_key_hash(df, keys)
    duplicate_hashes = (
        aggregate(hashed, [KEY_HASH], copies="count(*)")
        .filter("copies > 1")
        .drop("copies")
    )
    return hashed.join(stage(duplicate_hashes), KEY_HASH, "left_semi").drop(KEY_HASH)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    busy: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys so that no single task produces all matches of one.

    AQE detects skew from the size of a join's input, so it misses keys with a small input but a large output.
    Here each hot key's left rows are distributed across salt buckets, and its right rows are replicated to every
    bucket. All other keys join unsalted, and the result equals that of a plain join.

    ``busy`` is the subset of ``left`` to scan for hot keys. If it is omitted, ``left`` is read twice.
    """
    key_counts = (
        with_key_hash(left if busy is None else busy, keys).groupBy(KEY_HASH).count()
    )
    bucket_counts = key_counts.selectExpr(
        KEY_HASH, f"int(ceil(count / {ROWS_PER_SALT_BUCKET})) AS _slices"
    )
    # Staging gives Spark the actual size of this table, so it is broadcast only if it is small.
    hot_key_buckets = stage(bucket_counts.filter("_slices > 1"))
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [KEY_HASH, *keys, "_slice"]

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        with_bucket_counts = (
            with_key_hash(df, keys)
            .join(hot_key_buckets, KEY_HASH, "left")
            .fillna(1, ["_slices"])
        )
        return (
            with_bucket_counts.withColumn("_slice", F.expr(salt_expr))
            .drop("_slices")
            .repartition(num_partitions, *salted_keys)
        )

    salted_left = salt_and_repartition(
        left, f"pmod(hash({', '.join(map(quoted, left.columns))}), _slices)"
    )
    replicated_right = salt_and_repartition(right, "explode(sequence(0, _slices - 1))")
    return salted_left.join(replicated_right, salted_keys).drop(KEY_HASH, "_slice")
