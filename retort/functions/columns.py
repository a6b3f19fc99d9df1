"""Column-level helpers: finiteness, seeded hashing and uniform draws, linear forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL (NaN, +inf and -inf all become missing)."""
    x = col(c)
    return F.when(is_finite(x), x)


def all_finite(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def seeded_key(seed: int, id_col: str | Column) -> Column:
    """A hex md5 of 'seed:id'; ordering rows by it is a seeded shuffle that any engine can repeat."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), col(id_col).cast("string")))


def hash_bucket(key_hex: Column, hex_digits: int = 4) -> Column:
    """The leading hex digits of a seeded key as an int: monotone in the key's order."""
    return F.conv(F.substring(key_hex, 1, hex_digits), 16, 10).cast("int")


def uniform(seed: int, *parts: str | Column) -> Column:
    """A U[0, 1) draw that depends only on the seed and the given columns (xxhash64, 53 bits)."""
    h = F.xxhash64(F.lit(seed), *[col(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def linear_form(cols: Sequence[str], coefs: Sequence[float], intercept: float = 0.0) -> Column:
    """intercept + sum(coef * column) as one codegen-friendly expression."""
    expr = F.lit(float(intercept))
    for c, b in zip(cols, coefs):
        if b != 0.0:
            expr = expr + F.col(c) * F.lit(float(b))
    return expr


def features_array(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def dot(a: Column, b: Column) -> Column:
    """Dot product of two equal-length double arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based equal-width bin over [lo, hi]; the maximum falls in the last bin.

    A degenerate range lo = hi is widened to lo - 0.5 .. hi + 0.5.
    """
    lo2 = F.when(lo == hi, lo - 0.5).otherwise(lo)
    hi2 = F.when(lo == hi, hi + 0.5).otherwise(hi)
    width = (hi2 - lo2) / F.lit(float(bins))
    raw = F.floor((value - lo2) / width).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
