import random
from decimal import Decimal

from tests.rows import (
    time_at,
    make_change,
    make_df,
    make_tables,
    make_stock_change,
    values,
)
from tests.sql import assert_matches_sql
from tillbridge.cli import main
from tillbridge.operators.history import (
    join_order_lines_to_history,
    build_validity_periods,
    get_value_changes,
)
from tillbridge.operators.series import slice_series
from tillbridge.plans.catalog_history import (
    CLOSED_PERIODS,
    REBUILT_SERIES,
    SERIES_TAILS,
    extend_history,
    read_history,
)
from tillbridge.queries.sync_sql import CATALOG_HISTORY
from tillbridge.sources.output import OutputFolder

ORDERS = """order_id BIGINT, created_at TIMESTAMP_NTZ,
    line_items ARRAY<STRUCT<sku STRING, quantity DECIMAL(15,4), price DECIMAL(18,6)>>"""


def test_incremental_load_reopens_period_without_original_log_rows(
    spark, tmp_path, out
):
    tables = make_tables(
        spark,
        tmp_path / "tables",
        sync_log=[make_stock_change(1, "1", 5), make_stock_change(2, "1", None)],
    )
    main(["history", "--tables", tables.folder, "--output", out.root])
    assert values(read_history(out), "change_id", "stock", "valid_to") == [
        (1, 5, time_at(2)),
        (2, 0, None),
    ]

    next_batch = make_df(
        spark,
        "sync_log",
        [
            make_stock_change(3, "1", 5, changed_at=time_at(0)),
            make_stock_change(9, "1", 5),
        ],
    )
    for _ in range(2):
        extend_history(next_batch, out)
        assert values(read_history(out), "change_id", "valid_from", "valid_to") == [
            (1, time_at(1), None)
        ]
    assert (
        out.read_last(SERIES_TAILS).isEmpty()
        and out.read_last(CLOSED_PERIODS).isEmpty()
    )

    extend_history(
        make_df(
            spark, "sync_log", [make_stock_change(10, "1", 7, changed_at=time_at(4))]
        ),
        out,
    )
    assert values(read_history(out), "change_id", "valid_from", "valid_to") == [
        (1, time_at(1), time_at(9)),
        (10, time_at(9), None),
    ]


def test_overlapping_loads_match_full_load_and_skewed_series_is_split(
    spark, tmp_path, out, as_if_large
):
    rng, log = random.Random(7), []
    for change_id in range(1, 901):
        sku = rng.choice("1111112 ")
        value = rng.choice([None, 0, 1] if change_id % 300 < 150 else [1])
        overrides = {
            "changed_at": time_at(
                700 if change_id == 450 else change_id + rng.randint(-3, 3)
            )
        }
        payload = rng.choice([{"precio": value}, {"precio": value}, '{"precio": 4'])
        stock_change = make_stock_change(
            change_id, sku, value, rng.choice(["01"] * 9 + [None]), **overrides
        )
        log.append(
            stock_change
            if change_id % 7
            else make_change(
                change_id, 9, sku, payload, store=rng.choice(["01", None]), **overrides
            )
        )
    for batch in (log[:310], log[250:600], log[600:]):
        extend_history(make_df(spark, "sync_log", batch), out)
    tables = make_tables(spark, tmp_path / "tables", sync_log=log)
    assert_matches_sql(read_history(out), tables.folder, CATALOG_HISTORY)

    slice_counts = (
        slice_series(get_value_changes(tables.read("sync_log")), "change_id")
        .groupBy("slice")
        .count()
    )
    assert max(values(slice_counts, "count")) < len(log) / 5


def test_order_lines_join_history_as_of_order_time_and_round_price_gap_once(
    spark, as_if_large
):
    log = [
        make_change(10, 9, "1", {"precio": 2}),
        make_change(20, 9, "1", {"precio": 3}),
    ]
    log += [make_stock_change(15, "1", 2), make_stock_change(16, "1", 99, store="02")]
    item = {"sku": "1", "quantity": 2, "price": 2.5}
    # This line's exact price gap is 0.0049999999, which double rounding would turn into 0.01.
    borderline_item = {"sku": "1", "quantity": "4999.9999", "price": "3.000001"}
    orders = [
        (1, time_at(9), [item]),
        (2, time_at(10), [item]),
        (3, time_at(20), [item, borderline_item, {"quantity": 1}]),
    ]
    history = build_validity_periods(get_value_changes(make_df(spark, "sync_log", log)))
    lines = join_order_lines_to_history(make_df(spark, ORDERS, orders), history, "01")
    assert values(
        lines, "order_id", "line_no", "list_price", "stock", "price_gap", "oversold"
    ) == [
        (1, 1, None, None, None, None),
        (2, 1, 2, None, 1, None),
        (3, 1, 3, 2, -1, False),
        (3, 2, 3, 2, Decimal("0.00"), True),
        (3, 3, None, None, None, None),
    ]


def test_late_change_splits_period_and_records_rebuilt_series(spark, out):
    def load_stock_changes(*changes):
        return extend_history(
            make_df(
                spark, "sync_log", [make_stock_change(*change) for change in changes]
            ),
            out,
        )

    assert (
        load_stock_changes(
            (1, "1", 5), (4, "1", 5), (6, "1", 2), (7, "1", 3), (8, "1", 4), (2, "2", 1)
        )
        == 0
    )
    assert [load_stock_changes((3, "1", 9), (5, "2", 0)) for _ in range(2)] == [1, 0]
    history = values(
        read_history(out).filter("sku = '1'"), "change_id", "stock", "valid_to"
    )
    assert history == [
        (1, 5, time_at(3)),
        (3, 9, time_at(4)),
        (4, 5, time_at(6)),
        (6, 2, time_at(7)),
        (7, 3, time_at(8)),
        (8, 4, None),
    ]
    assert values(out.read(REBUILT_SERIES), "sku", "first_id", "last_id") == [
        ("1", 3, 8)
    ]


def test_out_of_order_loads_match_full_load(spark, tmp_path, as_if_large):
    rng, batches = random.Random(11), [[], [], [], []]
    for change_id in range(1, 401):
        sku = rng.choice(["1", str(rng.randint(2, 30))])
        store = rng.choice(["01", "01", None])
        change = make_stock_change(
            change_id,
            sku,
            rng.choice([None, 1, 2]),
            store,
            changed_at=time_at(change_id + rng.randint(-9, 9)),
        )
        batches[
            rng.randrange(4) if change_id % 9 == 0 else (change_id - 1) // 100
        ].append(change)
    out = OutputFolder(spark, tmp_path / "out", max_parts=1)
    rebuilt_counts = [
        extend_history(make_df(spark, "sync_log", batch + batches[0][:20]), out)
        for batch in batches
    ]
    assert (
        all(rebuilt_counts[1:])
        and rebuilt_counts[-1] < out.read_last(SERIES_TAILS).count()
    )
    tables = make_tables(
        spark, tmp_path / "tables", sync_log=[row for batch in batches for row in batch]
    )
    assert_matches_sql(read_history(out), tables.folder, CATALOG_HISTORY)
