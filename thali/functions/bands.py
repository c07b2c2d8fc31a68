"""Price band assignment.

Two flavours:

* :func:`legacy_price_band` reproduces the legacy price-range rules exactly,
  including their defects: the inclusive ranges leave gaps
  (199.01-199.99, 299.01-299.99), there is no 400-499 band, and everything
  that matches no rule, NULL included, falls into '500+'.
* :func:`band_case` assigns a price to a row of a contiguous band table
  (``lower_inr`` inclusive, ``upper_inr`` exclusive, NULL meaning unbounded).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legacy price-range labels and inclusive boundaries, in rule order:
# (label, lower, upper); the first rule that holds wins, '500+' takes the rest.
LEGACY_BANDS = [
    ("Under 100", None, 100),
    ("100 - 199", 100, 199),
    ("200 - 299", 200, 299),
    ("300 - 399", 300, 399),
]
LEGACY_OTHERWISE = "500+"


def legacy_price_band(price: str | Column = "price_inr") -> Column:
    """Legacy rules: '< 100', then three inclusive BETWEEN ranges, else '500+'."""
    p = F.col(price) if isinstance(price, str) else price
    label = None
    for name, lo, hi in LEGACY_BANDS:
        cond = p < F.lit(hi) if lo is None else p.between(F.lit(lo), F.lit(hi))
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(F.lit(LEGACY_OTHERWISE))


LOWEST_PRICE = Decimal("-99999999.99")


def band_case(bands: DataFrame, price: str | Column = "price_inr") -> tuple[Column, Column]:
    """(band_label, sort_order) expressions for a contiguous band table of any length.

    A price p is in a band when (lower_inr is NULL or p >= lower_inr) and
    (upper_inr is NULL or p < upper_inr). NULL prices get NULL band columns.
    The table is configuration: it is read once and becomes constant arrays in
    which the last lower bound at or below the price is looked up.
    """
    rows = bands.select("band_label", "lower_inr", "upper_inr", "sort_order").collect()
    rows.sort(key=lambda r: (r["lower_inr"] is not None, r["lower_inr"] or 0, r["upper_inr"] is None, r["upper_inr"] or 0))
    if not rows:
        return F.lit(None).cast("string"), F.lit(None).cast("int")
    p = F.col(price) if isinstance(price, str) else price
    constant = lambda values, kind: F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")
    lowers = constant([LOWEST_PRICE if r["lower_inr"] is None else r["lower_inr"] for r in rows], "decimal(10,2)")
    at = F.size(F.filter(lowers, lambda x: x <= p)) - 1
    upper = F.get(constant([r["upper_inr"] for r in rows], "decimal(10,2)"), at)
    inside = p.isNotNull() & (at >= 0) & (upper.isNull() | (p < upper))
    found = lambda column, kind: F.when(inside, F.get(constant([r[column] for r in rows], kind), at))
    return found("band_label", "string"), found("sort_order", "int")


def bands_array(bands: DataFrame, price: str | Column | None = None) -> Column:
    """Constant array of a band table's (band_label, sort_order); with ``price`` those the price is in."""
    rows = bands.select("band_label", "sort_order", "lower_inr", "upper_inr").collect()
    kind = "array<struct<band_label:string,sort_order:int,lower_inr:decimal(10,2),upper_inr:decimal(10,2)>>"
    listed = F.array(*[F.struct(*[F.lit(v) for v in r]) for r in rows]).cast(kind)
    if price is not None:
        p = F.col(price) if isinstance(price, str) else price
        within = lambda b: (b["lower_inr"].isNull() | (p >= b["lower_inr"])) & (b["upper_inr"].isNull() | (p < b["upper_inr"]))
        listed = F.filter(listed, lambda b: p.isNotNull() & within(b))
    return F.transform(listed, lambda b: F.struct(b["band_label"].alias("band_label"), b["sort_order"].alias("sort_order")))
