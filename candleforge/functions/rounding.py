"""Decimal rounding of doubles.

``round_half_even`` returns the double nearest to the decimal that the exact
binary value of ``x`` rounds to, ties going to the even digit.  It is what
Python's ``round(x, n)`` and ``format(x, ".nf")`` compute, done JVM-side:

* ``y = x * 10^n`` is rounded with ``rint`` (half-even);
* only when ``y`` is exactly halfway in floating point can the exact product
  ``x * 10^n`` lie on the other side, so the rounding error of the product is
  recovered exactly (Dekker's two-product with Veltkamp splitting) and decides.

``round_half_up`` is Spark's own ``round`` (half away from zero on the
shortest decimal form of the double).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1: splits a double into two 26-bit halves


def _split_constant(a: float) -> tuple[float, float]:
    c = _SPLITTER * a
    hi = c - (c - a)
    return hi, a - hi


def _tie_rounded(v: Column, n: int) -> Column:
    """Rounded ``v * 10^n`` when that product is exactly halfway in floating point.

    The exact product is ``y + err``; the error term (Dekker's two-product,
    Veltkamp splitting) says which way the true value lies.
    """
    p = float(10**n)
    ph, pl = _split_constant(p)
    y = v * F.lit(p)
    c = v * F.lit(_SPLITTER)
    vh = c - (c - v)
    vl = v - vh
    err = ((vh * F.lit(ph) - y) + vh * F.lit(pl) + vl * F.lit(ph)) + vl * F.lit(pl)
    fl = F.floor(y).cast("double")
    return F.when(err > 0, fl + F.lit(1.0)).when(err < 0, fl).otherwise(F.rint(y))


def round_half_even(x: Column | str, n: int) -> Column:
    """Correctly rounded half-even rounding of a double to ``n`` decimals."""
    if not 0 <= n <= 15:
        raise ValueError("n must be between 0 and 15")
    x = F.col(x) if isinstance(x, str) else x
    x = x.cast("double")
    p = float(10**n)
    y = x * F.lit(p)
    tie = (y - F.floor(y)) == F.lit(0.5)
    # The exact correction is needed only for floating-point ties, which are
    # rare; it runs on a one-element array so the expression stays small.
    exact = F.transform(F.array(x), lambda v: _tie_rounded(v, n)).getItem(0)
    r = F.when(tie, exact).otherwise(F.rint(y))
    # From 2**52 on, y is an integer already rounded half-even in binary, so
    # y / p is the answer; from 2**53 on, x itself is the nearest double.
    out = F.when(F.abs(y) >= F.lit(9007199254740992.0), x).otherwise(r / F.lit(p))
    return out + F.lit(0.0)


def round_half_up(x: Column | str, n: int) -> Column:
    """Spark's ``round``: half away from zero."""
    x = F.col(x) if isinstance(x, str) else x
    return F.round(x.cast("double"), n) + F.lit(0.0)


def fixed(x: Column, n: int) -> Column:
    """Render a double with ``n`` decimals, correctly rounded half-even."""
    return F.format_string(f"%.{n}f", round_half_even(x, n))
