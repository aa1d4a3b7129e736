"""Column expressions shared by every layer.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never enters
a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits and their nibble-wise complements; used to turn an ascending
# text order into a descending one inside a struct comparison.
_HEX_DIGITS = "0123456789ABCDEF"
_HEX_COMPLEMENT = "FEDCBA9876543210"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank(c: str | Column) -> Column:
    """Raw cells are text; a NULL cell is read as the empty string."""
    return F.coalesce(col_of(c), F.lit(""))


def is_filled(c: str | Column) -> Column:
    """True when the text is neither NULL nor ''. Never NULL."""
    return blank(c) != F.lit("")


KEY_SEPARATOR = "|"


def hash_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by '|', each NULL taken as ''."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[blank(p) for p in parts]))


def compact_key(key: str | Column) -> Column:
    """A key of ``hash_key`` as its 16 bytes, for counts that shuffle keys.

    Other text is made longer than that, so different keys always stay different.
    """
    text = col_of(key)
    return F.when(text.rlike(r"\A[0-9a-f]{32}\z"), F.unhex(text)).otherwise(
        F.encode(F.concat(F.lit("not a hash key: "), text, F.lit(".")), "UTF-8"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Parse 8-digit ``yyyyMMdd`` text; blank, short or impossible dates give NULL."""
    text = col_of(c)
    return F.when(text.rlike(r"\A[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def parse_amount(c: str | Column, scale: int = 0) -> Column:
    """Read payment text as a decimal, rounding half away from zero.

    Text that is not a number ('N/A', '') gives NULL. With the default scale
    of 0 cents round to whole units.
    """
    return col_of(c).try_cast(f"decimal(38,{scale})")


def parse_int(c: str | Column) -> Column:
    """Read a flag as an integer; anything that is not an integer gives NULL."""
    return col_of(c).try_cast("int")


def rounded_rate(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up to ``places`` decimals, as a double.

    The rounding happens on integers, ``(2*a*10^k + b) div (2*b)``, so the
    result does not depend on how an engine rounds binary fractions. Both
    arguments are non-negative counts. A zero denominator gives NULL.
    """
    a = col_of(numerator).cast("long")
    b = col_of(denominator).cast("long")
    scale = 10**places
    n = F.lit(2) * a * F.lit(scale) + b
    d = F.lit(2) * b
    # n - (n mod d) is an exact multiple of d, so the decimal division is exact.
    q = ((n - F.pmod(n, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")).cast("long")
    return F.when(b != 0, q.cast("double") / F.lit(float(scale)))


def reversed_text(c: str | Column) -> Column:
    """A text key whose ascending order is the descending order of ``c``.

    The UTF-8 bytes are written in hex with every digit complemented, then
    closed with 'G', which sorts after every hex digit, so a prefix sorts
    after its extensions. Comparing two such keys therefore gives the
    opposite of comparing the originals in code-point order.
    """
    return F.concat(F.translate(F.hex(blank(c)), _HEX_DIGITS, _HEX_COMPLEMENT), F.lit("G"))


def sorted_list(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in code-point order; an empty array gives ''."""
    return F.array_join(F.array_sort(values), sep)


def all_text(columns: Sequence[str]) -> list[Column]:
    return [blank(c).alias(c) for c in columns]
