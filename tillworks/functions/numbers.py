"""Expressions for monetary amounts, means and percentages that are rounded exactly once."""


def to_money(amount: str) -> str:
    """Cast an amount to the decimal type that all reports use for money."""
    return f"CAST({amount} AS DECIMAL(28,2))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the unrounded quotient as a double; null on division by zero.

    Decimal division of large sums keeps only six decimal places. Monetary amounts scaled to
    integers are exact in floating point, so the division is the only source of rounding error.
    """
    return f"try_divide(double(({numerator}) * 10000BD), double({denominator}) * 10000)"


def rounded_ratio(numerator: str, denominator: str, digits: int) -> str:
    """Return the exact quotient, rounded half away from zero, as a double; null on division by zero.

    ``round(avg(x), 2)`` can be off by a cent because decimal division has already rounded once.
    Integer division instead truncates the quotient at one extra digit, which never moves it
    across a rounding boundary.
    """
    scale = 10 ** (digits + 1)
    return (
        f"(round(({numerator}) * {scale}BD DIV nullif({denominator}, 0), -1) / {scale})"
    )


def mean(value: str, digits: int) -> str:
    """Build an aggregate for the exact mean of non-null values, rounded half away from zero."""
    return rounded_ratio(f"sum({value})", f"count({value})", digits)


def percent(part: str, total: str, digits: int = 1) -> str:
    """Return ``part`` as an exact percentage of ``total``, rounded half away from zero."""
    return rounded_ratio(f"100 * ({part})", total, digits)


def bar_percent(part: str, total: str) -> str:
    """Compute an integer percentage as a browser does: floating-point division, rounded half up."""
    return f"floor(try_divide(double({part}), double({total})) * 100 + 0.5)"
