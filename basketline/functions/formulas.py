"""Price index formulas, scaled so that 100 means no change.

With base-period price and sales (p0, q0) and current ones (p1, q1), the weighted formulas need four
sums over the matched pairs: l_num = Σp1·q0, l_den = Σp0·q0, p_num = Σp1·q1 and p_den = Σp0·q1. These
components are additive across SKUs, categories and days, unlike the final indices. Every formula
returns null when a denominator is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, sqrt, try_divide, when

from basketline.functions.columns import ColumnOrName

COMPONENTS = ("l_num", "l_den", "p_num", "p_den")
JEVONS_COMPONENTS = ("log_ratio_sum", "priced_pairs")


def laspeyres(l_num: ColumnOrName = "l_num", l_den: ColumnOrName = "l_den") -> Column:
    """Compute the Laspeyres index: the price change of the base-period basket."""
    return 100 * try_divide(l_num, l_den)


def paasche(p_num: ColumnOrName = "p_num", p_den: ColumnOrName = "p_den") -> Column:
    """Compute the Paasche index: the price change of the current-period basket."""
    return 100 * try_divide(p_num, p_den)


def fisher(
    l_num: ColumnOrName = "l_num",
    l_den: ColumnOrName = "l_den",
    p_num: ColumnOrName = "p_num",
    p_den: ColumnOrName = "p_den",
) -> Column:
    """Compute the Fisher index: the geometric mean of the Laspeyres and Paasche indices."""
    return 100 * sqrt(try_divide(l_num, l_den) * try_divide(p_num, p_den))


def pooled_fisher(condition: Column | None = None) -> Column:
    """Aggregate a group's components into a Fisher index, summing only rows that match ``condition`` if given."""
    components = [
        col(name) if condition is None else when(condition, col(name))
        for name in COMPONENTS
    ]
    return fisher(*map(F.sum, components))


def jevons(
    log_ratio_sum: ColumnOrName = "log_ratio_sum",
    pair_count: ColumnOrName = "priced_pairs",
) -> Column:
    """Compute the Jevons index, the unweighted geometric mean of p1/p0, from sum(ln(p1/p0)) and the pair count."""
    return 100 * exp(try_divide(log_ratio_sum, pair_count))


def pair_components(
    base_price: str = "p0", base_sales: str = "q0", price: str = "p1", sales: str = "q1"
) -> dict[str, Column]:
    """Return the four index components for a single matched pair."""
    p0, q0, p1, q1 = (
        col(name).cast("double") for name in (base_price, base_sales, price, sales)
    )
    return {"l_num": p1 * q0, "l_den": p0 * q0, "p_num": p1 * q1, "p_den": p0 * q1}
