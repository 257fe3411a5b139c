"""Ratios of prices, areas and counts, rounded once (half away from zero) to two decimal places."""

from decimal import Decimal
from fractions import Fraction


def safe_divide(numerator: str, denominator: str, precision: int = 20) -> str:
    """Divide exactly and round to decimal(precision, 2). Return null for a null operand or a zero denominator.

    Spark rounds high-precision decimal division to six places, and rounding that again can be off by a cent.
    Subtracting the remainder first makes the division exact.
    """
    scaled = f"(CAST({numerator} AS DECIMAL(38, 4)) * 1000)"
    divisor = f"CAST({denominator} AS DECIMAL(38, 4))"
    thousandths = f"({scaled} - {scaled} % {divisor}) / {divisor}"
    return f"if({divisor} <> 0, try_cast({thousandths} / 1000 AS DECIMAL({precision}, 2)), NULL)"


def percent_change(before: str, after: str, precision: int = 20) -> str:
    """Compute the percentage change from `before` to `after`."""
    return safe_divide(
        f"100 * (CAST({after} AS DECIMAL(30, 2)) - {before})", before, precision
    )


def unit_price(price: str, area: str) -> str:
    """Compute a sale's price per square metre. Return null unless the price is non-null and the area is positive.

    Dividing a price column by an area column keeps 13 decimal places, enough to avoid double-rounding errors,
    and is several times cheaper per row than `safe_divide`.
    """
    return f"if({area} > 0, CAST({price} / {area} AS DECIMAL(20, 2)), NULL)"


def exact_ratio(
    numerator: Decimal | Fraction | None, denominator: Decimal | Fraction | None
) -> Fraction | None:
    """Return the exact ratio of two collected totals, or None if either is None or the denominator is 0."""
    return (
        Fraction(numerator) / Fraction(denominator)
        if numerator is not None and denominator
        else None
    )


def to_hundredths(value: Fraction | None, precision: int = 20) -> Decimal | None:
    """Round to two decimal places like `safe_divide`. Return None if the value is None or overflows `precision`."""
    if value is None:
        return None
    hundredths = int(100 * value + Fraction(1 if value > 0 else -1, 2))
    return Decimal(f"{hundredths}e-2") if abs(hundredths) < 10**precision else None
