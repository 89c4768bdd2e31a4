"""Fare arithmetic and money helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fare multiplier per comfort class.  Matching is exact (case and spaces
# count); any other class text, and a null class, pays 1.0.
COMFORT_MULTIPLIERS = {"standard": 1.0, "medium": 1.5, "hight": 2.0}
DEFAULT_MULTIPLIER = 1.0

# Exact decimal type used to add up euro amounts, so totals do not depend on
# the order in which partitions are added.
MONEY_SUM_TYPE = "decimal(38,9)"


def comfort_multiplier(confort: Column,
                       tariff: dict[str, float] | None = None) -> Column:
    """Fare multiplier of a comfort class (1.0 for unknown classes and NULL)."""
    tariff = COMFORT_MULTIPLIERS if tariff is None else tariff
    lookup = F.create_map(*[x for k, v in tariff.items()
                            for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, confort),
                      F.lit(DEFAULT_MULTIPLIER))


def travel_cost(price: Column, distance_km: Column,
                multiplier: Column) -> Column:
    """Base price per km times the unrounded distance times the multiplier,
    multiplied in that order."""
    return price * distance_km * multiplier


def round_cents(x: Column) -> Column:
    """Round to 2 decimals from the exact binary value of the double, ties to
    the even cent (0.125 -> 0.12, 2.675 -> 2.67, 0.375 -> 0.38).

    Formatting with a fixed ``0.00`` pattern rounds the exact value half-even,
    which plain ``round``/``bround`` on doubles do not.  NaN and infinities
    are returned unchanged.
    """
    finite = ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite,
                  F.call_function("format_number", x, F.lit("0.00"))
                  .try_cast("double")).otherwise(x)


def money_parts(x: Column) -> tuple[Column, Column]:
    """Sum of euro amounts in two parts: amounts from a millionth to 10^20 as
    exact decimals, and all others as doubles.  Either is NULL without such
    amounts.  Parts of several groups can be added up, each by itself."""
    usual = (x == 0) | F.abs(x).between(1e-6, 1e20)
    return F.sum(F.when(usual, x).try_cast(MONEY_SUM_TYPE)), F.sum(F.when(~usual, x))


def money_total(exact: Column, others: Column) -> Column:
    """The DOUBLE that the two parts of ``money_parts`` make up."""
    exact = exact.cast("double")
    return F.when(others.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + others)


def money_sum(x: Column) -> Column:
    """Sum of euro amounts, NULL when every value is NULL."""
    return money_total(*money_parts(x))
