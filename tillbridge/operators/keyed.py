"""Key-based deduplication, pruning and skew-resistant joins."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from tillbridge.sources.workspace import materialize

# Keys with more than this share of the rows are salted across tasks. At most 1 / HOT_KEY_SHARE keys can be hot.
HOT_KEY_SHARE = 0.001

# Salt buckets are hash-partitioned. Using many per partition evens out the effect of hash collisions.
_SLICES_PER_PARTITION = 128

# Maximum Bloom filter size for sparse joins, in 64-bit words. The filter is effective up to about ten keys per word.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_CAPACITY = 10 * _BLOOM_FILTER_WORDS

# Pushdown limits: the number of ranges used to cover a key set of any size, and the size of an additional IN list.
_MAX_PUSHDOWN_RANGES = 64
_MAX_PUSHDOWN_KEYS = 5000

# Excluding a gap smaller than this share of the covered span saves less than the per-row check costs.
_MIN_GAP_SHARE = 0.001

# Computing ranges takes several passes over the keys, so the table must exceed their source size by this factor.
_RANGE_PUSHDOWN_FACTOR = 4

# Spark's default size estimate for a source without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def _deduplicate_by_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    value_aggs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    if len(keys) == 1:
        return df.groupBy(*keys).agg(*value_aggs, *extra_aggs)
    # String values force a sort-based aggregation, which is only fast if the first grouping column is selective.
    return (
        df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)
        .agg(*value_aggs, *extra_aggs)
        .drop("key_hash")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any ``extra_aggs``. Null is treated as a regular key.

    Partial aggregation reduces the rows in each task before the shuffle, so hot keys do not cause
    skew.
    """
    return _deduplicate_by_key(F.max_by, df, keys, order_by, extra_aggs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``. See ``last_per_key`` for details."""
    return _deduplicate_by_key(F.min_by, df, keys, order_by, extra_aggs)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the sources in the DataFrame's logical plan."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )


def broadcast_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's combined sources fit within the broadcast threshold.

    Source size is an upper bound if the DataFrame has no more rows than its sources. Unknown sizes count as large.
    """
    return estimate_source_bytes(df) <= broadcast_bytes(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame unless its sources are small enough to rescan."""
    return df if is_broadcastable(df) else materialize(df)


def _estimate_hot_key_shares(df: DataFrame, key: str) -> dict[int, float]:
    """Map each hot key's hash to its share of the rows, using a single-pass frequent-items sketch."""
    sketch = f"approx_top_k(xxhash64({key}), {math.ceil(1 / HOT_KEY_SHARE)})"
    total, top_keys = df.selectExpr("count(*)", sketch).first()
    return {
        key_hash: count / total
        for key_hash, count in top_keys
        if count > HOT_KEY_SHARE * total
    }


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str], how: str
) -> DataFrame:
    total_salts = _SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key_hash: math.ceil(share * total_salts)
        for key_hash, share in _estimate_hot_key_shares(df, key).items()
    }
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in salt_counts.items()
    )
    num_salts = F.expr(
        f"coalesce(try_element_at(CAST(map({map_entries}) AS MAP<BIGINT, INT>), xxhash64({key})), 1)"
    )
    salted_df = df.withColumn("salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with unique keys to a DataFrame that may be skewed on any join key, including null.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its share of the rows, and
    only the lookup rows for hot keys are replicated. The salt is a hash of the ``spread_by`` columns, which should
    identify a row, so partitioning stays deterministic across task retries.
    """
    lookup_df = materialize_if_large(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return _salted_join(df, lookup_df, key, spread_by, how)


def _bloom_filter_slot(key: str) -> tuple[Column, Column]:
    """Return the key's Bloom filter word index and the mask of its three bits in that word."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
        for shift in (32, 40, 48)
    )
    return F.expr(f"pmod(xxhash64({key}), {_BLOOM_FILTER_WORDS})"), F.expr(bitmask)


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches using a broadcast Bloom filter of the lookup keys."""
    word_index, bitmask = _bloom_filter_slot(key)
    bloom_df = lookup_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    probed_df = df.join(
        F.broadcast(bloom_df), word_index == F.col("filter_word"), "left"
    )
    might_match = F.col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop(*bloom_df.columns), probed_df.filter(
        ~might_match
    ).drop(*bloom_df.columns)


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Run an inner ``lookup_join`` where only some keys match, dropping most unmatched rows before the shuffle."""
    lookup_df = materialize_if_large(lookup_df)
    return lookup_join(
        (
            df
            if is_broadcastable(lookup_df)
            else _split_by_bloom_filter(df, lookup_df, key)[0]
        ),
        lookup_df,
        key,
        spread_by,
        "inner",
    )


def bloom_filter_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows, which are cheap to scan but expensive to shuffle, to a table with only some of their keys.

    A bounded-size Bloom filter of the lookup keys is broadcast, and only the rows that pass it are
    shuffled. ``how`` is ``inner``, ``left_semi``, ``left`` or ``left_anti``; the last two scan ``df`` twice.
    """
    lookup_df = materialize_if_large(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    if lookup_df.count() > _BLOOM_FILTER_CAPACITY:
        return df.join(lookup_df, key, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_df, key)
    joined_df = candidates_df.join(lookup_df, key, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _to_sql_literal(value: int | str | datetime) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"TIMESTAMP_NTZ '{value}'" if isinstance(value, datetime) else f"{value:d}L"


def build_in_predicate(key: str, values: Iterable[int | str | datetime]) -> str:
    """Build a SQL ``IN`` predicate. ``values`` must not be empty."""
    return f"{key} IN ({', '.join(map(_to_sql_literal, values))})"


def _build_gap_exclusion_predicate(key: str, starts: list, ends: list) -> str:
    """Build a predicate excluding the gaps between sorted ranges, nested as a binary search to limit comparisons."""
    if len(starts) == 1:
        return "true"
    mid = len(starts) // 2
    lower = f"{key} <= {_to_sql_literal(ends[mid - 1])} AND {_build_gap_exclusion_predicate(key, starts[:mid], ends[:mid])}"
    upper = f"{key} >= {_to_sql_literal(starts[mid])} AND {_build_gap_exclusion_predicate(key, starts[mid:], ends[mid:])}"
    return f"({lower} OR {upper})"


def _build_range_predicate(key: str, starts: list, ends: list) -> str:
    """Build a predicate on sorted ranges for Parquet page skipping, which uses only the min and max of an IN list."""
    return f"{key} >= {_to_sql_literal(starts[0])} AND {key} <= {_to_sql_literal(ends[-1])} AND {_build_gap_exclusion_predicate(key, starts, ends)}"


def _key_to_number(keys_df: DataFrame) -> Column:
    """Convert the key to a numeric position for comparing gap widths. Strings use their leading bytes."""
    (key_field,) = keys_df.schema
    if isinstance(key_field.dataType, StringType):
        return F.expr(f"double(conv(hex(rpad(binary({key_field.name}), 7)), 16, 10))")
    if isinstance(key_field.dataType, TimestampNTZType):
        return F.expr(f"double(timestamp({key_field.name}))")
    return F.col(key_field.name).cast("double")


def _merge_ranges(starts: list[tuple], ends: list[tuple]) -> tuple[list, list]:
    """Merge sorted ranges, preserving only the widest gaps. Input bounds are ``(key, position)`` pairs."""
    gaps = {
        index: starts[index][1] - ends[index - 1][1] for index in range(1, len(starts))
    }
    widest_gaps = sorted(gaps, key=gaps.get, reverse=True)[: _MAX_PUSHDOWN_RANGES - 1]
    covered_span = ends[-1][1] - starts[0][1] - sum(map(gaps.get, widest_gaps))
    split_points = sorted(
        index for index in widest_gaps if gaps[index] >= _MIN_GAP_SHARE * covered_span
    )
    return [starts[index][0] for index in (0, *split_points)], [
        ends[index - 1][0] for index in (*split_points, len(ends))
    ]


def _compute_key_ranges(keys_df: DataFrame) -> tuple[list[tuple], list[tuple]]:
    """Return range starts and ends covering a large key set, collecting only partition bounds and the widest gaps."""
    (key,) = keys_df.columns
    num_partitions = int(keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("slice").orderBy("here")
    neighbours_df = (
        keys_df.repartitionByRange(num_partitions, key)
        .select(
            F.struct(key, _key_to_number(keys_df).alias("position")).alias("here"),
            F.spark_partition_id().alias("slice"),
        )
        .select(
            "here",
            F.lag("here").over(window).alias("before"),
            F.lead("here").over(window).alias("after"),
        )
    )
    sort_order = F.expr("before IS NULL OR after IS NULL").desc(), F.expr(
        "before.position - here.position"
    )
    boundaries = (
        neighbours_df.orderBy(*sort_order)
        .limit(2 * num_partitions + _MAX_PUSHDOWN_RANGES)
        .collect()
    )
    ends = [row.before for row in boundaries if row.before] + [
        row.here for row in boundaries if not row.after
    ]
    return sorted(row.here for row in boundaries), sorted(ends)


def prune_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the keys in single-column ``keys_df``, unless it is broadcastable or no larger than ``keys_df``.

    Covering ranges are pushed down for any number of keys, so a key-sorted table or a database reads only nearby
    rows. ``df`` is never shuffled for a small key set, nor for a large one if it is bucketed.
    """
    table_bytes = estimate_source_bytes(df)
    keys_bytes = estimate_source_bytes(keys_df)
    if (
        table_bytes <= broadcast_bytes(df.sparkSession)
        or table_bytes <= keys_bytes < _UNKNOWN_BYTES
    ):
        return df
    (key,), keys_df = keys_df.columns, materialize_if_large(keys_df.dropna().distinct())
    key_rows = sorted(
        keys_df.select(key, _key_to_number(keys_df))
        .limit(_MAX_PUSHDOWN_KEYS + 1)
        .collect()
    )
    if not key_rows:
        return df.limit(0)
    if len(key_rows) <= _MAX_PUSHDOWN_KEYS:
        return df.filter(
            build_in_predicate(key, (value for value, _ in key_rows))
        ).filter(_build_range_predicate(key, *_merge_ranges(key_rows, key_rows)))
    is_cheap_to_scan = (
        table_bytes // _RANGE_PUSHDOWN_FACTOR <= keys_bytes < _UNKNOWN_BYTES
    )
    candidates_df = (
        df
        if is_cheap_to_scan
        else df.filter(
            _build_range_predicate(key, *_merge_ranges(*_compute_key_ranges(keys_df)))
        )
    )
    return candidates_df.join(
        F.broadcast(keys_df) if is_broadcastable(keys_df) else keys_df, key, "left_semi"
    ).select(df.columns)


def split_into_buckets(df: DataFrame, key: str, num_buckets: int) -> list[DataFrame]:
    """Split rows into buckets by key hash, materialized so that each bucket scans only its own partition.

    Each bucket is subdivided so that the whole cluster can write and process it in parallel.
    """
    if num_buckets <= 1:
        return [df] * num_buckets
    bucketed_df = df.withColumn("portion", F.pmod(F.xxhash64(key), num_buckets))
    sub_bucket = F.pmod(F.hash(key), df.sparkSession.sparkContext.defaultParallelism)
    materialized_df = materialize(
        bucketed_df.repartition("portion", sub_bucket), partition_by="portion"
    )
    return [
        materialized_df.filter(F.col("portion") == bucket).drop("portion")
        for bucket in range(num_buckets)
    ]


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``exclude_df``, which may contain duplicate keys."""
    return df.join(exclude_df.select(key).distinct(), key, "left_anti")


def anti_join_where(
    df: DataFrame, condition: str, exclude_df: DataFrame, key: str
) -> DataFrame:
    """Apply ``anti_join`` to the rows matching ``condition``. All other rows pass through without a shuffle."""
    return df.filter(f"NOT ({condition}) <=> true").unionByName(
        anti_join(df.filter(condition), exclude_df, key)
    )
