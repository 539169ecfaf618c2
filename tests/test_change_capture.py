import json

from tests.costs import count_shuffled_rows
from tests.rows import NOON, make_df, image, values
from tillbridge.operators import capture
from tillbridge.sources.workspace import materialize


def make_row_images(spark, entity, *writes, item="1", **columns):
    return make_df(
        spark,
        "row_images",
        [
            image(image_id, entity, item, *rows, **columns)
            for image_id, rows in enumerate(writes, 1)
        ],
    )


def test_captures_stock_changes_to_and_from_null(spark):
    in_stock = {"stock": 5}
    null_stock = {"stock": None}
    writes = [
        (in_stock, in_stock),
        (in_stock, null_stock),
        (null_stock, in_stock),
        (null_stock, null_stock),
        (None, null_stock),
        (in_stock, None),
    ]
    changes = capture.stock_changes(
        make_row_images(spark, "stock", *writes, store="02")
    )
    assert values(changes, "image_id", "op", "stock") == [
        (2, "U", None),
        (3, "U", 5),
        (5, "C", None),
    ]


def test_captures_changes_to_tracked_product_fields_only(spark):
    writes = [
        (None, {"name": "Pan  ", "unit": "UND"}),
        ({"min_stock": 11}, {"min_stock": 11, "cost": 3}),
        ({"name": "Pan", "ean": "1"}, {"name": "Sal", "ean": "2", "line_code": "L1"}),
        ({"name": "Pan"}, {"name": "Pan  ", "ean": "", "active": 0, "min_stock": -1}),
        ({"name": "Pan"}, {"name": " Pan"}),
        ({"name": "Pan"}, {"name": "Pan", "location": "A-1", "line_code": None}),
    ]
    lines = make_df(spark, "product_lines", [("L1", 4)])
    categories = make_df(spark, "categories", [(4, "Food", 1, 0)])
    changes = capture.product_changes(
        make_row_images(spark, "product", *writes), lines, categories
    )
    assert values(
        changes,
        "image_id",
        "op",
        "descripcion",
        "codean",
        "categoria",
        "remote_category_id",
    ) == [
        (1, "C", "Pan", "", None, None),
        (3, "U", "Sal", "2", 4, 0),
        (5, "U", "Pan", "", None, None),
        (6, "U", "Pan", "", None, None),
    ]


def test_price_change_prefers_top_ranked_price_over_modified_price(spark):
    products = make_df(spark, "products", [{"sku": sku, "unit": "UND"} for sku in "12"])
    prices = make_df(
        spark,
        "unit_prices",
        [("1", "UND", 1, 2), ("1", "BLS", 2, 9), ("2", "UND", 1, None)],
    )
    writes = [
        ({"price": 8}, {"price": 9}),
        ({"price": 9}, None),
        (None, {"price": 9}),
        ({"price": 9}, {"price": 9}),
    ]

    def capture_price_changes(sku):
        images = make_row_images(spark, "price", *writes, item=sku, sale_unit="BLS ")
        changes = capture.price_changes(images, products, prices)
        return values(changes, "image_id", "op", "precio", "unidad")

    assert capture_price_changes("1") == [(1, "U", 2, "UND"), (3, "I", 2, "UND")]
    assert capture_price_changes("2") == [(1, "U", 9, "BLS"), (3, "I", 9, "BLS")]
    assert capture_price_changes("unknown") == []


def test_category_changes(spark):
    food = {"name": "Food", "active": 1}
    updates = [{"active": 0}, {"name": "Food "}, {"remote_id": 0}]
    writes = [*((food, food | update) for update in updates), (None, {})]
    changes = capture.category_changes(make_row_images(spark, "category", *writes))
    assert values(changes, "image_id", "op", "descripcion", "activo") == [
        (1, "U", "Food", 0),
        (3, "U", "Food", 1),
        (4, "I", "", 0),
    ]


def make_stock_snapshots(spark, num_rows, num_changes):
    """Return before and after snapshots in different row orders, with `num_changes` stock updates and one insert."""
    before = spark.range(num_rows).selectExpr(
        "string(id) AS sku", "'01' AS store", "id % 50 AS stock"
    )
    stock_expr = f"IF(id % {num_rows // num_changes} = 0, NULL, id % 50) AS stock"
    after = (
        spark.range(num_rows + 1)
        .repartition(5)
        .selectExpr("string(id) AS sku", "'01' AS store", stock_expr)
    )
    return materialize(before), materialize(after)


def test_snapshot_diff_shuffle_scales_with_change_count_not_row_count(spark, configure):
    def measure_shuffle(num_rows, num_changes):
        snapshots = make_stock_snapshots(spark, num_rows, num_changes)
        changed_skus = []
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: changed_skus.extend(
                values(capture.diff_snapshots(*snapshots, "stock", NOON), "item")
            ),
        )
        assert sorted(map(int, changed_skus)) == list(
            range(0, num_rows + 1, num_rows // num_changes)
        )
        return shuffled_rows

    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    baseline = measure_shuffle(200_000, 20)
    with_more_rows = measure_shuffle(2_000_000, 20)
    with_more_changes = measure_shuffle(2_000_000, 2000)
    assert with_more_rows < 3 * baseline < with_more_changes < 2_000_000


def test_digests_detect_swapped_nulls_and_changed_duplicate_rows(spark):
    before = make_df(
        spark, "products", [("1", "Pan", None), *[("2", "Sal")] * 2, ("3", "Té")]
    )
    after = make_df(
        spark, "products", [("1", None, "Pan"), *[("2", "Miel")] * 2, ("3", "Té")]
    )
    assert set(
        values(capture.diff_snapshots(before, after, "product", NOON), "item")
    ) == {"1", "2"}
