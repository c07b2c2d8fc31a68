"""Joins of a large side with a side of measured size.

The small side is broadcast only after its size was measured below a bound
(:data:`thali.session.BROADCAST_LIMIT_BYTES`). Beyond it, both sides are
salted: every row of the large side gets a salt derived from its own values
(deterministic, so a retried task sees the same salt) and the other side is
replicated once per salt. A key that carries a third of the large side is then
spread over ``salt_buckets`` tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.session import BROADCAST_LIMIT_BYTES, fits_broadcast

SALT_BUCKETS = 32


def sized_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    salt_buckets: int = SALT_BUCKETS,
    small_fits: bool | None = None,
) -> DataFrame:
    """``big.join(small, on, how)`` with a size-checked broadcast or a salted shuffle.

    ``how`` must keep ``big`` as the preserved side ('inner' or 'left').
    ``small_fits`` passes on a size verdict measured earlier; without it the
    small side is measured here.
    """
    if how not in ("inner", "left"):
        raise ValueError("sized_join supports 'inner' and 'left'")
    if small_fits is None:
        small_fits = fits_broadcast(small, broadcast_limit)
    if small_fits:
        return big.join(F.broadcast(small), on, how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
