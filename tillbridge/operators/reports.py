"""Top-N reports of the latest back office records. All columns are returned; callers select the ones to display."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbridge.functions.text import sku_sort_keys
from tillbridge.functions.times import utc_literal
from tillbridge.operators.numbering import top_n
from tillbridge.settings import SHOP_STORE

# Default and maximum row limits for the document and exchange rate reports.
DEFAULT_ROWS = 50
MAX_ROWS = 1000

# By default, the sales report excludes sales processed at or before this time.
SALES_CUTOFF = datetime(2023, 11, 30, 8)


def _get_recent_documents(
    trade_docs: DataFrame, doc_type: str, store: str, rows: int
) -> DataFrame:
    documents = trade_docs.filter(
        (F.col("doc_type") == doc_type) & (F.col("store") == store)
    )
    return top_n(
        documents, [F.desc("processed_at"), F.desc("doc_id")], min(rows, MAX_ROWS)
    )


def latest_products(products: DataFrame, rows: int = 250) -> DataFrame:
    """Return the latest products. SKUs are assigned in ascending order, so the highest are the most recent."""
    return top_n(products, [key.desc() for key in sku_sort_keys()], rows)


def recent_sales(
    trade_docs: DataFrame,
    store: str = SHOP_STORE,
    since: datetime = SALES_CUTOFF,
    rows: int = DEFAULT_ROWS,
) -> DataFrame:
    """Return the store's most recent sales processed after ``since``."""
    recent_docs = trade_docs.filter(F.col("processed_at") > utc_literal(since))
    return _get_recent_documents(recent_docs, "sale", store, rows).withColumnRenamed(
        "doc_id", "sale_id"
    )


def recent_quotes(
    trade_docs: DataFrame, store: str = SHOP_STORE, rows: int = DEFAULT_ROWS
) -> DataFrame:
    """Return the store's most recent quotes across all customers."""
    return _get_recent_documents(trade_docs, "quote", store, rows).withColumnRenamed(
        "doc_id", "quote_id"
    )


def get_recent_rates(rates: DataFrame, rows: int = DEFAULT_ROWS) -> DataFrame:
    """Return the most recent exchange rates. The first row is the rate that order intake stores."""
    return top_n(
        rates,
        [F.desc("rate_date"), F.desc("official"), F.desc("parallel")],
        min(rows, MAX_ROWS),
    )
