"""Money arithmetic in exact decimals.

Amounts are DECIMAL throughout, so sums are exact and independent of how the
data is partitioned. Reports convert to DOUBLE only at the very end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.model import AMOUNT


def net_amount(
    quantity: str | Column = "quantity",
    unit_price: str | Column = "unit_price",
    discount: str | Column = "discount",
) -> Column:
    """quantity × unit_price × (1 − discount), exact, rounded half up to cents.

    ``round`` on a decimal rounds halves away from zero, so 1 × 10.10 at 0.150
    gives 8.59, where binary floating point would give 8.58.
    """
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount) if isinstance(discount, str) else discount
    gross = q.cast("decimal(10,0)") * p * (F.lit(Decimal(1)) - d)
    return F.round(gross, 2).cast(AMOUNT)


def as_double(total: str | Column) -> Column:
    """An exact decimal total given as a double, converted once."""
    c = F.col(total) if isinstance(total, str) else total
    return c.cast("double")


def mean_as_double(total: str | Column, count: str | Column) -> Column:
    """total / count as a double; null when the count is 0 or the total is null."""
    c = F.col(count) if isinstance(count, str) else count
    return F.try_divide(as_double(total), c.cast("double"))
