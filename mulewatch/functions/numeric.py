"""Safe SQL arithmetic that never raises or leaves a feature undefined."""

from __future__ import annotations

# Added to the denominator of every ratio feature.
EPSILON = 1e-6


def double(value: float | None) -> str:
    """Return an exact double literal. Spark SQL would parse a bare ``0.8`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0 of the same type."""
    return f"IF(abs({value}) < double('inf'), {value}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def smoothed_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / (denominator + EPSILON)``, or 0 if the result is undefined."""
    return safe_divide(numerator, f"{denominator} + {double(EPSILON)}")


def total(value: str, condition: str = "true") -> str:
    """Build an aggregate that sums the non-null values matching ``condition``, or returns 0 if there are none."""
    return f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)"


def sigmoid(margin: str) -> str:
    return f"1 / (1 + exp(-({margin})))"
