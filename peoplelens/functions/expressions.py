"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Ratios and rounded means are computed in exact integer
arithmetic: a report's ``12.25`` must not turn into ``12.2`` because the
double nearest to it lies just below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_leaver(col: ColumnOrName = "Attrition") -> Column:
    """True exactly when Attrition is 'Yes'; 'yes' and NULL are stayers."""
    return F.coalesce(_c(col) == F.lit("Yes"), F.lit(False))


def is_yes(col: ColumnOrName) -> Column:
    """True exactly when a Yes/No flag holds 'Yes' (case-sensitive)."""
    return F.coalesce(_c(col) == F.lit("Yes"), F.lit(False))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as a long (NULL counts 0)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _floordiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative longs ``a`` by positive ``b``."""
    return F.call_function("div", a, b)


def round_ratio(
    num: ColumnOrName,
    den: ColumnOrName,
    places: int,
    scale: int = 1,
    mode: str = "half_up",
) -> Column:
    """``scale * num / den`` rounded to ``places`` decimals, as a double.

    ``num`` and ``den`` are integral columns; the division is exact and the
    rounding is either half up (away from zero, as SQL ``ROUND`` on exact
    numbers does) or half to even (as Python's ``round`` does).  NULL when
    ``den`` is NULL or 0.
    """
    n = _c(num).cast("long")
    d = _c(den).cast("long")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    a = F.abs(n) * F.lit(scale * 10**places)
    b = F.abs(d)
    if mode == "half_up":
        q = _floordiv(a * 2 + b, b * 2)
    elif mode == "half_even":
        q0 = _floordiv(a, b)
        r2 = (a - q0 * b) * 2
        bump = (r2 > b) | ((r2 == b) & (q0 % 2 == 1))
        q = q0 + F.when(bump, F.lit(1)).otherwise(F.lit(0))
    else:
        raise ValueError(f"unknown rounding mode {mode!r}")
    value = (q * sign) / F.lit(10**places)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(value)


def pct(num: ColumnOrName, den: ColumnOrName, places: int) -> Column:
    """``100 * num / den`` rounded half up to ``places`` decimals."""
    return round_ratio(num, den, places, scale=100, mode="half_up")


def tenths(col: ColumnOrName) -> Column:
    """A one-decimal double as an exact count of tenths (long)."""
    return F.round(_c(col) * 10).cast("long")


TENURE_BANDS = ["0-1 years", "1-2 years", "2-5 years", "5-10 years", "10+ years"]


def tenure_band(col: ColumnOrName = "TenureYears") -> Column:
    """Tenure band: <1, <2, <5, <10 years; everything else, NULL included, is 10+."""
    t = _c(col)
    return (
        F.when(t < 1, F.lit("0-1 years"))
        .when(t < 2, F.lit("1-2 years"))
        .when(t < 5, F.lit("2-5 years"))
        .when(t < 10, F.lit("5-10 years"))
        .otherwise(F.lit("10+ years"))
    )


def ticket_band(col: ColumnOrName = "TicketCount") -> Column:
    """Case-volume band; a NULL count fails every test and lands in '8+ tickets'."""
    t = _c(col)
    return (
        F.when(t == 0, F.lit("0 tickets"))
        .when(t.between(1, 3), F.lit("1-3 tickets"))
        .when(t.between(4, 7), F.lit("4-7 tickets"))
        .otherwise(F.lit("8+ tickets"))
    )


def risk_segment(col: ColumnOrName = "AttritionRiskScore", cuts: tuple[float, float] = (0.33, 0.66)) -> Column:
    """Right-closed risk bands: Low (0, c1], Medium (c1, c2], High (c2, 1], else NULL."""
    s = _c(col)
    low, high = cuts
    return (
        F.when((s > 0) & (s <= low), F.lit("Low"))
        .when((s > low) & (s <= high), F.lit("Medium"))
        .when((s > high) & (s <= 1), F.lit("High"))
        .otherwise(F.lit(None).cast("string"))
    )


def email_key(name: ColumnOrName, domain: str = "company.com") -> Column:
    """Case-desk email key from a legal name.

    Keeps ASCII letters and spaces, lower-cases, splits on runs of spaces and
    joins the first and last tokens as ``first.last@domain``; one token gives
    ``first@domain`` and no token gives NULL.
    """
    letters = F.lower(F.regexp_replace(_c(name), r"[^A-Za-z ]", ""))
    tokens = F.split(F.trim(letters), " +")
    first = F.try_element_at(tokens, F.lit(1))
    last = F.try_element_at(tokens, F.lit(-1))
    n = F.size(tokens)
    local = F.when(first.isNull() | (first == ""), F.lit(None).cast("string")).when(
        n >= 2, F.concat(first, F.lit("."), last)
    ).otherwise(first)
    return F.when(local.isNull(), F.lit(None).cast("string")).otherwise(F.concat(local, F.lit("@" + domain)))


def money(col: ColumnOrName) -> Column:
    """A whole number of dollars as ``$72,500``."""
    return F.concat(F.lit("$"), F.format_number(_c(col).cast("long"), 0))


def percent_text(tenths_col: ColumnOrName) -> Column:
    """An integral number of tenths of a percent as ``38.1%``."""
    t = _c(tenths_col).cast("long")
    sign = F.when(t < 0, F.lit("-")).otherwise(F.lit(""))
    a = F.abs(t)
    return F.concat(sign, _floordiv(a, F.lit(10)).cast("string"), F.lit("."), (a % 10).cast("string"), F.lit("%"))


def fixed_text(col: ColumnOrName, places: int) -> Column:
    """An exactly rounded double shown with ``places`` decimals, no separators."""
    return F.format_string(f"%.{places}f", _c(col))
