"""Exact rounding written as DuckDB SQL text, for the check queries.

The check queries state each result in SQL over the raw extracts; these
helpers keep their rounding exact by staying in integers, just as
:func:`peoplelens.functions.expressions.round_ratio` does on the Spark side.
Arguments are SQL expressions of non-negative integers.
"""

from __future__ import annotations


def half_up(num: str, den: str, places: int, scale: int = 1) -> str:
    f = scale * 10**places
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE CAST((2 * {f} * ({num}) + ({den})) // (2 * ({den})) AS DOUBLE) / {10**places} END"
    )


def half_even(num: str, den: str, places: int, scale: int = 1) -> str:
    f = scale * 10**places
    a = f"({f} * ({num}))"
    q0 = f"({a} // ({den}))"
    r2 = f"(2 * ({a} % ({den})))"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL "
        f"ELSE CAST({q0} + CASE WHEN {r2} > ({den}) OR ({r2} = ({den}) AND {q0} % 2 = 1) THEN 1 ELSE 0 END AS DOUBLE)"
        f" / {10**places} END"
    )
