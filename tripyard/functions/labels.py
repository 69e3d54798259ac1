"""Labels and defaults applied to coded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the known meter vendors, by vendor code; other codes have no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}


def vendor_label(col: Column, names: dict[int, str] | None = None) -> Column:
    """Vendor name of a vendor code; NULL for a code without a name."""
    names = VENDOR_NAMES if names is None else names
    expr = None
    for code, name in names.items():
        expr = F.when(col == code, F.lit(name)) if expr is None else expr.when(col == code, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def normalize_label(col: Column) -> Column:
    """Trimmed, lower-cased text, for comparing service labels loosely."""
    return F.lower(F.trim(col))
