"""Archive ledger entries that are no longer needed to close future rounds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from tallyhouse.operators.economy import calendar
from tallyhouse.operators.economy.ledger import AMOUNT_COLUMNS
from tallyhouse.plans.scratch import as_table
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.history import read_round_entries
from tallyhouse.sources.schemas import ARCHIVE_TABLE, GAME_KEY, ROUND_KEY, State
from tallyhouse.sources.snapshots import Changes


def find_archivable_rounds(rounds: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return the numbered rounds that are no longer needed to close or open a round.

    Each game retains its last `period` round numbers for quotas, its last `strikes` checkpoints
    for debts, and the round with the highest id for suspensions.
    """
    latest = rounds.groupBy(*GAME_KEY).agg(
        F.max("round_no").alias("last_no"), F.max("round_id").alias("last_id")
    )
    # Retain at least two checkpoints: settlement reads the previous one regardless of `strikes`.
    recency = row_number().over(Window.partitionBy(*GAME_KEY).orderBy(desc("round_no")))
    checkpoints = calendar.checkpoints(rounds, rules).withColumn("recency", recency)
    return (
        skew_safe_join(rounds, latest, GAME_KEY, "inner")
        .filter(col("round_no") <= col("last_no") - rules.period)
        .filter("round_id != last_id")
        .join(
            checkpoints.filter(col("recency") <= max(rules.strikes, 2)),
            ROUND_KEY,
            "left_anti",
        )
        .select(*ROUND_KEY)
    )


def archive_ledger_history(state: State, rules: Rules = STANDARD) -> Changes:
    """Move ledger entries for the rounds from `find_archivable_rounds` to the archive, unchanged.

    Entries whose round is unknown or unnumbered stay in the ledger. Entries already in the archive
    are not appended again. Later round closes must use the same `rules`, because they read only
    the live ledger.
    """
    ledger = state["ledger"]
    archivable_rounds = as_table(find_archivable_rounds(state["rounds"], rules))
    to_archive = read_round_entries(state, archivable_rounds)
    if ARCHIVE_TABLE in state:
        archived = read_round_entries(
            state, as_table(to_archive.select(*ROUND_KEY).distinct()), ARCHIVE_TABLE
        )
        to_archive = to_archive.join(archived, "entry_id", "left_anti")
    return Changes(
        replace={
            "ledger": ledger.join(archivable_rounds, ROUND_KEY, "left_anti").select(
                ledger.columns
            )
        },
        append={ARCHIVE_TABLE: to_archive},
    )


def aggregate_by_round(state: State) -> DataFrame:
    """Count ledger entries and sum their amounts, grouped by round and `archived` flag."""
    live_entries = state["ledger"].withColumn("archived", lit(False))
    return (
        live_entries.unionByName(state[ARCHIVE_TABLE].withColumn("archived", lit(True)))
        .groupBy(*ROUND_KEY, "archived")
        .agg(
            count("*").alias("entry_count"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS)
        )
    )
