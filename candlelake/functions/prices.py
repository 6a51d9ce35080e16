"""Arithmetic on prices and volumes, which are stored as high-precision decimals."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, rint, when

from candlelake.schema import PRICE

UNITS_PER_PRICE = 10**PRICE.scale


def to_price_units(price: Column) -> Column:
    """Convert a price to an integer count of its smallest decimal unit, stored as a double.

    The result is exact for prices up to about 20 million, so equal ratios evaluate to the same
    double and ties between returns are preserved. For larger prices, subtract and compare as
    decimals first.
    """
    return rint(price.cast("double") * UNITS_PER_PRICE)


def violates_tick_size(price: Column, tick_size: Column) -> Column:
    """Return true if ``price`` is not an exact multiple of ``tick_size``, which must be positive.

    High-precision decimal modulo is slow, so it is used only where ``to_price_units`` is inexact.
    """
    is_exact = greatest(F.abs(price), tick_size) < 10_000_000
    remainder = to_price_units(price).try_cast("long") % to_price_units(
        tick_size
    ).try_cast("long")
    return when(is_exact, remainder != 0).otherwise(price % tick_size != 0)


def product_exceeds(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Evaluate ``a * b > c * d`` exactly, even if the products would overflow a decimal.

    All operands must be integers. ``a`` and ``c`` may have up to 26 digits; ``b`` and ``d`` must
    be positive with up to 20 digits.
    """
    split_base = 10**10
    max_decimal_type = "decimal(38,0)"

    def partial_difference(extract_digits: Callable[[Column], Column]) -> Column:
        return a.cast(max_decimal_type) * extract_digits(b) - c.cast(
            max_decimal_type
        ) * extract_digits(d)

    high_diff = partial_difference(
        lambda factor: call_function("div", factor, lit(split_base))
    )
    # Beyond this limit the high-order digits alone determine the sign, so clamping preserves it.
    clamp_limit = lit(Decimal(10**27))
    clamped_diff = least(greatest(high_diff, -clamp_limit), clamp_limit)
    return (
        clamped_diff * split_base
        + partial_difference(lambda factor: factor % split_base)
        > 0
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive.

    Dividing two high-precision decimals directly would keep only six decimal places.
    """
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
