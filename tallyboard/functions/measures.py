"""Column expressions for sale categories and board measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category that all used vehicles fold into.
USED = "USED"

# Add-on products that get their own rows and boards.
BPP = "BPP"
ZURICH = "ZURICH"
ADDON_PRODUCTS = (BPP, ZURICH)

# Label size steps: names on a board -> label font size.
SIZE_STEPS = ((50, 11), (27, 18))
DEFAULT_SIZE = 26


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_category(is_used="is_used", make="make") -> Column:
    """``USED`` for a used vehicle, otherwise its make (NULL when unknown)."""
    return F.when(_col(is_used), F.lit(USED)).otherwise(_col(make))


def units(c) -> Column:
    """A measure widened to the stored unit type."""
    return _col(c).cast("decimal(18,2)")


def remainder_clamped(total, part) -> Column:
    """Units without the product; 0 when the total is below the part, NULL stays NULL."""
    t, p = _col(total), _col(part)
    return F.when(t < p, F.lit(0).cast("decimal(18,2)")).otherwise(units(t - p))


def remainder_signed(total, part) -> Column:
    """Units without the product; may be negative."""
    return units(_col(total) - _col(part))


def size_tier(name_count) -> Column:
    n = _col(name_count)
    expr = None
    for threshold, size in SIZE_STEPS:
        expr = (F.when(n >= threshold, size) if expr is None else expr.when(n >= threshold, size))
    return expr.otherwise(DEFAULT_SIZE)
