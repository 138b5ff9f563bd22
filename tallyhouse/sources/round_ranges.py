"""Ledger partitioning: one Parquet partition per range of round ids.

Round ids increase across all games, so each range corresponds to a time interval. A turn needs only
a few recent rounds of each game. Joining the scan to their ranges lets dynamic partition pruning
skip all other partitions, so a game that lags far behind adds only its own ranges, not those in
between.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

RANGE_COLUMN = "round_range"
WIDTH_SETTING = "spark.tallyhouse.roundsPerRange"
DEFAULT_WIDTH = 250_000

MAX_RANGES = 16_384
"""Range numbers wrap at this value, bounding the partition count and broadcast size for any ids."""


def get_range_width(spark: SparkSession) -> int:
    """Return the number of round ids per partition for entries written by this session."""
    width = int(spark.conf.get(WIDTH_SETTING, str(DEFAULT_WIDTH)))
    if width < 1:
        raise ValueError(f"{WIDTH_SETTING} must be positive.")
    return width


def round_range(width: int) -> Column:
    """Return the partition value for `round_id`. Null round ids get their own partition."""
    return expr(f"pmod(round_id DIV {width}, {MAX_RANGES}) AS {RANGE_COLUMN}")


def read_ranges(
    spark: SparkSession,
    paths: list[str],
    schema: str,
    width: int,
    rounds: DataFrame | None,
) -> DataFrame:
    """Read entries from partitioned directories, pruned to the partitions of `rounds` if given."""
    reader = spark.read.schema(f"{schema}, {RANGE_COLUMN} bigint")
    entries = reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)
    if rounds is not None:
        # The filter drops no ranges, but dynamic partition pruning requires one on this side.
        required_ranges = (
            rounds.select(round_range(width))
            .distinct()
            .filter(col(RANGE_COLUMN) < MAX_RANGES)
        )
        entries = entries.join(broadcast(required_ranges), RANGE_COLUMN, "left_semi")
    return entries.drop(RANGE_COLUMN)
