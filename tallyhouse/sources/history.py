"""Read a state's historical data, scanning only what a job needs."""

from functools import reduce

from pyspark.sql import DataFrame

from tallyhouse.plans.ordering import get_max_id
from tallyhouse.plans.skew import prefilter_by_keys
from tallyhouse.sources.schemas import ARCHIVE_TABLE, ID_COLUMNS, ROUND_KEY, State
from tallyhouse.sources.snapshots import Snapshot


def read_round_entries(
    state: State, rounds: DataFrame, table: str = "ledger"
) -> DataFrame:
    """Read the live entries for `rounds`, which is evaluated several times and should be cheap.

    For a published ledger, the scan is pruned to the partitions of those rounds. Entries from other
    rounds in the same files are filtered out before the shuffle.
    """
    entries_df = (
        state.read(table, rounds) if isinstance(state, Snapshot) else state[table]
    )
    prefiltered_df = prefilter_by_keys(entries_df, rounds, ROUND_KEY)
    return prefiltered_df.join(
        rounds.select(*ROUND_KEY), ROUND_KEY, "left_semi"
    ).select(entries_df.columns)


def get_physical_tables(state: State, table: str) -> list[str]:
    """Return the physical tables backing `table`: itself and, for the ledger, any archive."""
    return (
        [table, ARCHIVE_TABLE]
        if table == "ledger" and ARCHIVE_TABLE in state
        else [table]
    )


def read_full_ledger(state: State) -> DataFrame:
    """Read all ledger entries, both live and archived."""
    return reduce(
        DataFrame.unionByName,
        (state[name] for name in get_physical_tables(state, "ledger")),
    )


def highest_id(state: State, table: str) -> int:
    """Return the highest ID assigned in a table, or 0. A published state needs no table scan."""
    physical_tables = get_physical_tables(state, table)
    if isinstance(state, Snapshot):
        return max(map(state.highest_id, physical_tables))
    return max(get_max_id(state[name], ID_COLUMNS[name]) for name in physical_tables)
