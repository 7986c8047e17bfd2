"""Column expressions used across the operators.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiokit.functions import presets


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def encode_sex(col: str | Column = "sex", codes: Mapping[str, int] = presets.SEX_CODES) -> Column:
    """Exact-text lookup of a sex code; any other text, or NULL, gives NULL.

    Nothing is trimmed, case-folded or normalised: only the exact keys map.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for text, code in codes.items():
        expr = (F.when(c == text, F.lit(code)) if expr is None
                else expr.when(c == text, F.lit(code)))
    return expr.cast("int")


def request_sex(col: str | Column = "sex", male: str = presets.REQUEST_MALE) -> Column:
    """Scoring requests: exactly ``male`` is 1, anything else (NULL too) is 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == male, F.lit(1)).otherwise(F.lit(0))


def literal_lookup(col: str | Column, mapping: Mapping) -> Column:
    """Map values by a literal dictionary; unmatched values give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr


def encoded_features(df_columns: Iterable[str] | None = None) -> list[Column]:
    """The 13 features and the label with sex encoded and NaN as NULL."""
    out = []
    for name in presets.CLEAN_COLUMNS:
        if name == "sex":
            out.append(encode_sex("sex").alias("sex"))
        elif name == "oldpeak":
            out.append(nan_to_null("oldpeak").alias("oldpeak"))
        else:
            out.append(F.col(name))
    return out


def all_present(names: Iterable[str]) -> Column:
    """True when every named column is non-NULL (and not NaN for doubles)."""
    cond = None
    for name in names:
        c = F.col(name).isNotNull()
        if name == "oldpeak":
            c = c & ~F.isnan(F.col(name))
        cond = c if cond is None else cond & c
    return cond


def any_missing(names: Iterable[str]) -> Column:
    """True when some named column is NULL or NaN."""
    return ~all_present(names)


def between(col: str | Column, lo, hi) -> Column:
    """Inclusive range check; NULL for a NULL value."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def clamp(col: str | Column, lo, hi) -> Column:
    """Clip to ``[lo, hi]``; NULL stays NULL and NaN becomes NULL.

    ``least(greatest(...))`` would turn NULL into ``lo`` and NaN into ``hi``,
    so the bounds are applied with an explicit ``when`` chain.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = nan_to_null(c) if isinstance(lo, float) or isinstance(hi, float) else c
    return (F.when(c.isNull(), c)
            .when(c < F.lit(lo), F.lit(lo))
            .when(c > F.lit(hi), F.lit(hi))
            .otherwise(c))


def compare(col: str | Column, op: str, bound) -> Column:
    """``col <op> bound`` for one of ``== >= > < <=``; NULL counts as false."""
    c = F.col(col) if isinstance(col, str) else col
    if op == "==":
        cond = c == F.lit(bound)
    elif op == ">=":
        cond = c >= F.lit(bound)
    elif op == ">":
        cond = c > F.lit(bound)
    elif op == "<":
        cond = c < F.lit(bound)
    elif op == "<=":
        cond = c <= F.lit(bound)
    else:
        raise ValueError(f"unknown operator {op!r}")
    return F.coalesce(cond, F.lit(False))


def named_flags(pairs: Iterable[tuple[str, Column]]) -> Column:
    """An ``ARRAY<STRING>`` of the names whose condition holds, in order."""
    items = [F.when(cond, F.lit(name)) for name, cond in pairs]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def round_half_even(col: str | Column, digits: int) -> Column:
    """Round half to even, as NumPy does (``F.round`` rounds half up)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.bround(c, digits)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
