"""Running balances that are capped after every movement, computed without sequential iteration.

The result is order-dependent: with a cap of 100, 90 + 50 - 30 gives 70. However, the total removed
by the cap equals the maximum amount by which the uncapped balance exceeded it. With `moved` as the
cumulative sum of the movements and `peak` as the running maximum of that sum,

    balance = moved + least(opening, cap - peak)

so only a running sum and a running maximum are needed, and both can be parallelized across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit

from tallyhouse.plans.ordering import OrderedGroups


def with_history(
    movements: OrderedGroups, is_capped: Column | None = None
) -> DataFrame:
    """Add `moved` and `peak`, computed over the preceding rows and excluding the current `delta`.

    Args:
        movements: The ordered movements of each balance. A null `delta` is ignored.
        is_capped: Whether the cap applies after a balance's first movement; it always applies after
            later ones. Defaults to true. The expression may reference `moved`.
    """
    include_in_peak = lit(True) if is_capped is None else is_capped
    return movements.with_sum_and_peak("delta", "moved", "peak", include_in_peak)


def aggregate_movements(movements: OrderedGroups) -> DataFrame:
    """Return one row per balance, with `moved` and `peak` after its last `delta`."""
    running_sums = movements.with_preceding(earlier=(F.sum, "delta")).rows()
    return running_sums.groupBy(*movements.keys).agg(
        F.sum("delta").alias("moved"),
        F.max(coalesce("earlier", lit(0)) + col("delta")).alias("peak"),
    )


def capped_balance(opening: Column | str) -> Column:
    """Compute the balance from `opening`, `moved`, `peak` and `cap`. A null `cap` means uncapped."""
    return coalesce("moved", lit(0)) + least(opening, col("cap") - col("peak"))
