"""Select one price and one unit for each SKU that is sold in multiple units.

The back office uses three different price rankings, depending on how a product is synced to the shop.
Within a tier, ties are broken by unit and then by price, with nulls last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbridge.codes import MAIN_UNIT, SECOND_UNIT

_IS_MAIN_UNIT = f"unit_type = {MAIN_UNIT}"
_IS_SECOND_UNIT = f"unit_type = {SECOND_UNIT}"
_IS_BASE_UNIT = "sale_unit = base_unit"

# Tier conditions for each ranking, in priority order. Rows that match no condition rank last.
RANKINGS = {
    "catalog": (_IS_MAIN_UNIT, _IS_BASE_UNIT),
    "capture": (
        f"{_IS_MAIN_UNIT} AND {_IS_BASE_UNIT}",
        _IS_MAIN_UNIT,
        f"{_IS_SECOND_UNIT} AND {_IS_BASE_UNIT}",
    ),
    "backfill": (f"{_IS_MAIN_UNIT} AND {_IS_BASE_UNIT}", _IS_MAIN_UNIT, _IS_BASE_UNIT),
}


def _get_lowest_offers(prices: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Return the lowest price per SKU, unit and unit type, with the product's base unit and cost.

    No ranking can select any other row, so pre-aggregating reduces even a skewed SKU to a few rows before the join.
    """
    min_prices = prices.groupBy(
        "sku", F.trim("sale_unit").alias("sale_unit"), "unit_type"
    ).agg(F.expr("min(price) AS price"), F.expr("count(*) AS price_rows"))
    return min_prices.join(
        products.selectExpr("sku", "trim(unit) AS base_unit", "cost"), "sku", how
    )


def _best_offer_agg(tiers: Sequence[str]) -> Column:
    """Build an aggregate that returns a SKU's top-ranked offer as a struct with ``tier``, ``sale_unit`` and ``price``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {tier}" for tier, condition in enumerate(tiers, 1)
    )
    tier_expr = f"CASE {when_clauses} ELSE {len(tiers) + 1} END"
    return F.expr(
        f"min(struct({tier_expr} AS tier, isnull(sale_unit), sale_unit, isnull(price), price))"
    )


def _select_best_offers(offers: DataFrame, ranking: str) -> DataFrame:
    best_offers = offers.groupBy("sku").agg(
        _best_offer_agg(RANKINGS[ranking]).alias("best"), F.expr("min(cost) AS cost")
    )
    return best_offers.select(
        "sku", "best.sale_unit", "best.tier", "best.price", "cost"
    )


def get_catalog_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the full sync price for each product with price rows, falling back to cost if the selected price is null."""
    return _select_best_offers(
        _get_lowest_offers(prices, products, "inner"), "catalog"
    ).selectExpr(
        "sku",
        "sale_unit",
        "tier",
        "coalesce(price, cost) AS price",
        "price IS NULL AS from_cost",
    )


def get_capture_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the price used by change capture for each product with price rows. The price may be null."""
    return _select_best_offers(
        _get_lowest_offers(prices, products, "inner"), "capture"
    ).drop("cost")


def get_backfill_prices(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return the nullable price used to create a SKU missing from the shop, including SKUs not in the catalog."""
    return _select_best_offers(
        _get_lowest_offers(prices, products, "left"), "backfill"
    ).drop("cost")


def find_price_conflicts(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Find products whose price differs between rankings, so that the shop price depends on which sync ran last."""
    price_aggs = [
        _best_offer_agg(tiers)["price"].alias(f"{ranking}_price")
        for ranking, tiers in RANKINGS.items()
    ]
    return (
        _get_lowest_offers(prices, products, "inner")
        .groupBy("sku")
        .agg(*price_aggs, F.expr("sum(price_rows) AS price_rows"))
        .filter(
            "NOT (catalog_price <=> capture_price AND capture_price <=> backfill_price)"
        )
    )


def get_sale_units(prices: DataFrame) -> DataFrame:
    """Return the unit used for each SKU on a quote, preferring a main unit over any other."""
    sale_unit_expr = f"min(struct(NOT unit_type <=> {MAIN_UNIT}, trim(sale_unit) AS sale_unit)).sale_unit AS sale_unit"
    return (
        prices.filter("sale_unit IS NOT NULL")
        .groupBy("sku")
        .agg(F.expr(sale_unit_expr))
    )
