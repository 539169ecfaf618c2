"""Persistent price and stock history (SCD Type 2). Load the log before the sync deletes the changes it has processed.

Closed periods, which no newer change can affect, are appended once. Each series also keeps a tail of at most two
changes as state for the next incremental load. A load therefore reads no closed periods and writes only the series
that have changed.

A late-arriving change (one loaded after a change with a higher id) can affect any period of its series. All loaded
changes are therefore retained so that the series can be rebuilt from them. The rebuilt periods supersede the earlier
ones, and ``rebuilt_series`` records which change triggered the rebuild.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.operators.history import get_effective_changes, get_value_changes
from tillbridge.operators.keyed import (
    last_per_key,
    lookup_join,
    prune_by_keys,
    anti_join,
)
from tillbridge.schemas import MONEY, QUANTITY
from tillbridge.settings import require
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.workspace import observe_counts, materialize, scratch_space

_SERIES_KEY = ("sku", "kind", "store")
_SERIES_SCHEMA = "sku STRING, kind INT, store STRING"
_VALUE_SCHEMA = f"price {MONEY}, stock {QUANTITY}"
_PERIOD_SCHEMA = f"{_VALUE_SCHEMA}, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"

LOADED_CHANGES = Table(
    "loaded_changes",
    f"change_id BIGINT, {_SERIES_SCHEMA}, changed_at TIMESTAMP_NTZ, {_VALUE_SCHEMA}",
    key="change_id",
)

# ``load_no`` increases with each load.
CLOSED_PERIODS = Table(
    "closed_periods",
    f"change_id BIGINT, {_SERIES_SCHEMA}, {_PERIOD_SCHEMA}, load_no BIGINT",
    key="sku",
)
SERIES_TAILS = Table(
    "series_tails",
    f"{_SERIES_SCHEMA}, last_id BIGINT, load_no BIGINT, changes ARRAY<STRUCT<change_id BIGINT, {_PERIOD_SCHEMA}, starts BOOLEAN>>",
    key="sku",
)

# One row per rebuild: change ``first_id`` arrived after the series had been loaded up to ``last_id``.
REBUILT_SERIES = Table(
    "rebuilt_series",
    f"{_SERIES_SCHEMA}, first_id BIGINT, last_id BIGINT, load_no BIGINT",
    key="sku",
)


def _get_latest_tails(tails: DataFrame) -> DataFrame:
    return last_per_key(tails, _SERIES_KEY, ["last_id", "load_no"])


def _nest_series_key(df: DataFrame) -> DataFrame:
    return df.withColumn("series", F.struct(*_SERIES_KEY)).drop(*_SERIES_KEY)


def _flatten_series_key(df: DataFrame) -> DataFrame:
    return df.select("series.*", "*").drop("series")


def _filter_unloaded_changes(changes: DataFrame, out: OutputFolder) -> DataFrame:
    if not out.has(LOADED_CHANGES):
        return changes
    changes = materialize(changes)
    return anti_join(
        changes,
        prune_by_keys(out.read(LOADED_CHANGES), changes.select("change_id")),
        "change_id",
    )


def _get_affected_tails(new_changes: DataFrame, out: OutputFolder) -> DataFrame:
    """Return the tails of series with new changes, with the lowest new id as ``first_id`` and an ``is_late`` flag."""
    first_ids = new_changes.groupBy("series").agg(F.min("change_id").alias("first_id"))
    tails = _nest_series_key(
        _get_latest_tails(
            prune_by_keys(out.read(SERIES_TAILS), new_changes.select("series.sku"))
        )
    )
    return tails.join(first_ids, "series").selectExpr(
        "*", "first_id < last_id AS is_late"
    )


def _read_series_changes(series: DataFrame, out: OutputFolder) -> DataFrame:
    loaded_changes = _nest_series_key(
        prune_by_keys(out.read(LOADED_CHANGES), series.select("series.sku"))
    )
    return lookup_join(
        loaded_changes,
        series.select("series"),
        "series",
        spread_by=["change_id"],
        how="inner",
    )


def extend_history(sync_log: DataFrame, out: OutputFolder) -> int:
    """Incrementally load price and stock changes into the history, with the same result as a single full load.

    The log may or may not still contain previously loaded rows, and ids may arrive in any order across loads.
    Returns the number of series rebuilt because of late-arriving changes. Rebuilding scans the loaded changes once.
    """
    require(
        out.has(LOADED_CHANGES) or not out.has(SERIES_TAILS),
        f"the history cannot be extended without its table {LOADED_CHANGES.name}",
    )
    for table in (LOADED_CHANGES, CLOSED_PERIODS, REBUILT_SERIES):
        out.consolidate(table)
    out.consolidate(SERIES_TAILS, _get_latest_tails)
    load_no = F.lit(out.version(SERIES_TAILS))
    rebuilt_count = 0
    writes = {}
    with scratch_space(out.spark), out.commit() as commit:
        changes = _nest_series_key(
            commit.write(
                LOADED_CHANGES,
                _flatten_series_key(
                    _filter_unloaded_changes(get_value_changes(sync_log), out)
                ),
            )
        )
        if out.has(SERIES_TAILS):
            affected_tails, observation = observe_counts(
                _get_affected_tails(changes, out), late="is_late"
            )
            affected_tails = materialize(affected_tails)
            tail_changes = affected_tails.filter("NOT is_late").select(
                "series", F.inline("changes")
            )
            changes = changes.union(
                tail_changes.withColumnRenamed("valid_from", "changed_at").select(
                    changes.columns
                )
            )
            if rebuilt_count := observation.get["late"]:
                changes = changes.unionByName(
                    _read_series_changes(affected_tails.filter("is_late"), out)
                )
                writes[REBUILT_SERIES] = _flatten_series_key(
                    affected_tails.filter("is_late")
                )
        effective_changes = materialize(get_effective_changes(changes))
        change_struct = F.struct(
            "change_id", "price", "stock", "valid_from", "valid_to", "starts"
        )
        writes[CLOSED_PERIODS] = effective_changes.filter("is_final")
        writes[SERIES_TAILS] = (
            effective_changes.filter("NOT is_final")
            .groupBy(*_SERIES_KEY)
            .agg(
                F.max("change_id").alias("last_id"),
                F.sort_array(F.collect_list(change_struct)).alias("changes"),
            )
        )
        commit.write_all(
            {table: df.withColumn("load_no", load_no) for table, df in writes.items()}
        )
    return rebuilt_count


def read_history(out: OutputFolder) -> DataFrame:
    """Read all loaded validity periods. ``valid_from`` is inclusive and ``valid_to`` is exclusive."""
    closed_periods = out.read(CLOSED_PERIODS)
    columns = closed_periods.drop("load_no").columns
    if out.has(REBUILT_SERIES):
        latest_rebuilds = (
            _nest_series_key(out.read(REBUILT_SERIES))
            .groupBy("series")
            .agg(F.max("load_no").alias("rebuilt_in"))
        )
        joined = lookup_join(
            _nest_series_key(closed_periods),
            latest_rebuilds,
            "series",
            spread_by=["change_id"],
        )
        closed_periods = _flatten_series_key(
            joined.filter("rebuilt_in IS NULL OR load_no >= rebuilt_in")
        )
    tail_periods = (
        _get_latest_tails(out.read(SERIES_TAILS))
        .select(*_SERIES_KEY, F.inline("changes"))
        .filter("starts")
    )
    return closed_periods.select(columns).union(tail_periods.select(columns))
