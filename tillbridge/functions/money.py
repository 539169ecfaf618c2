"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbridge.functions.text import fullmatch
from tillbridge.schemas import MONEY, TAX_RATE


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string, rounding half up to cents. Other formats ('12,50', '1e3', '18abc') yield null."""
    return F.when(fullmatch(text, r"-?[0-9]{1,15}(\.[0-9]+)?"), text.try_cast(MONEY))


def percent(rate: Decimal) -> Column:
    """Return a tax rate as a literal column."""
    return F.lit(str(rate)).cast(TAX_RATE)


def split_tax(gross: Column, rate: Column) -> tuple[Column, Column]:
    """Split a gross amount into net and tax, each independently rounded half up to cents.

    At some rates both parts can land on half a cent, in which case their sum exceeds the gross amount by one cent.
    """
    # This divisor type gives the quotient a scale of 10, enough to distinguish a rounding tie from a near tie.
    net = gross / (1 + rate / 100).cast("DECIMAL(7,4)")
    return net.cast(MONEY), (gross - net).cast(MONEY)
