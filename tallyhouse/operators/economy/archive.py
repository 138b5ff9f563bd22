"""Move games into and out of the live tables: flat exports, restores and purges."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import first_matching_code, size_or_zero
from tallyhouse.operators.economy import calendar
from tallyhouse.operators.economy.barter import leg_position
from tallyhouse.plans.scratch import as_table
from tallyhouse.sources.history import read_full_ledger
from tallyhouse.sources.schemas import (
    ARCHIVE_TABLE,
    BALANCE_KEY,
    CHAT_SCHEMA,
    COUNTRY_KEY,
    GAME_KEY,
    TABLE_KEYS,
    State,
    conform_to_schema,
)
from tallyhouse.sources.snapshots import Changes

# Per table: the parent columns copied to each flattened row, and the array columns to explode.
_ARRAY_COLUMNS = {
    "countries": (COUNTRY_KEY, ["members", "achievements"]),
    "buildings": (
        ["building_id", "game_id"],
        ["initial_costs", "upkeep_costs", "outputs"],
    ),
    "trades": (["trade_id", "game_id"], ["legs"]),
}

_CLUSTERING_COLUMNS = [
    "game_id",
    "chat_id",
    "round_id",
    "country_id",
    "resource_no",
    "ts",
]

# Maps each child table to the parents whose deletes cascade to it. Parents must be listed first.
_CASCADE_PARENTS = {
    "countries": ["games"],
    "game_resources": ["games"],
    "rounds": ["games"],
    "stock": ["countries", "game_resources"],
    "buildings": ["countries"],
    "ledger": ["stock", "rounds"],
}


def flatten_tables(state: State) -> dict[str, DataFrame]:
    """Flatten the economy state into 14 tables. Array elements are numbered by `line_no`."""
    flat_tables = {
        name: state[name] for name in ("game_resources", "stock", "rounds", "ledger")
    }
    flat_tables["games"] = state["games"].drop("chat")
    for name, (parent_cols, array_cols) in _ARRAY_COLUMNS.items():
        flat_tables[name] = state[name].drop(*array_cols)
        for column in array_cols:
            exploded = state[name].select(*parent_cols, posexplode(column))
            flat_tables[column] = exploded.select(
                *parent_cols, (col("pos") + 1).alias("line_no"), "col.*"
            )
    return flat_tables


def build_nested_tables(dump: State, chats: DataFrame) -> Changes:
    """Rebuild the live tables from the 19 tables of a loaded dump and its chat documents.

    Building cost and output lines are summed by resource and attributed to the building's owner,
    regardless of the country they reference. Trade legs are sorted in barter posting order.
    Transport ids are offset past the building type ids because both share one table. The
    `quarantine` report contains the legs whose amount overflows the live table's decimal type.
    """

    def nest_children(
        parent: DataFrame, key: list[str], **children: tuple
    ) -> DataFrame:
        """Collect each child, given as (DataFrame, fields), into an array column on `parent`."""
        for name, (child, fields) in children.items():
            sort_cols = ["place"] if "place" in child.columns else []
            element = struct(*sort_cols, struct(*fields).alias("value"))
            elements = sort_array(collect_list(element))["value"].alias(name)
            parent = parent.join(child.groupBy(*key).agg(elements), key, "left")
            parent = parent.withColumn(name, coalesce(name, array()))
        return parent

    def sum_building_lines(table: str) -> tuple[DataFrame, list[str]]:
        summed = (
            dump[table]
            .groupBy("building_id", "resource_no")
            .agg(F.sum("qty").alias("qty"))
        )
        return summed, ["resource_no", "qty"]

    side_sql = """CASE country_id WHEN origin_id THEN 'origin' WHEN destination_id THEN 'destination'
        ELSE 'other' END AS side"""
    is_qty_in_range = col("qty").try_cast("decimal(18,2)").isNotNull()
    legs = (
        dump["trade_legs"]
        .filter(is_qty_in_range)
        .join(dump["trades"], "trade_id")
        .selectExpr("*", side_sql)
    )
    legs = legs.withColumn("place", leg_position())
    achievement_fields = [
        "achievement_no",
        "name",
        "description",
        "reward",
        "completed_at",
    ]
    chat = struct(*StructType.fromDDL(CHAT_SCHEMA).names).alias("chat")
    building_types = dump["building_types"].selectExpr(
        "*", "'building' AS family", "0 AS capacity"
    )
    max_type_id = building_types.agg(coalesce(F.max("type_id"), lit(0))).scalar()
    min_transport_id = dump["transports"].agg(F.min("transport_id")).scalar()
    transport_id = col("transport_id") - min_transport_id + max_type_id + 1
    transports = dump["transports"].withColumns(
        {"type_id": transport_id, "family": lit("transport"), "category": col("kind")}
    )
    nested_tables = {
        "games": dump["games"].join(
            chats.select(col("chat_id").alias("game_id"), chat), GAME_KEY, "left"
        ),
        "countries": nest_children(
            dump["countries"],
            COUNTRY_KEY,
            members=(dump["memberships"], ["alias", "turn_order", "joined_at"]),
            achievements=(dump["achievements"], achievement_fields),
        ),
        "buildings": nest_children(
            dump["buildings"],
            ["building_id"],
            initial_costs=sum_building_lines("initial_costs"),
            upkeep_costs=sum_building_lines("upkeep_costs"),
            outputs=sum_building_lines("building_outputs"),
        ),
        "trades": nest_children(
            dump["trades"].withColumn("transport_id", transport_id),
            ["trade_id"],
            legs=(legs, ["side", "resource_no", "qty", "direction"]),
        ),
        "asset_types": building_types.unionByName(transports, allowMissingColumns=True),
        "game_resources": dump["catalog"],
        **{name: dump[name] for name in ("stock", "rounds", "ledger")},
    }
    return Changes(
        replace={
            name: conform_to_schema(df, name) for name, df in nested_tables.items()
        },
        reports={"quarantine": dump["trade_legs"].filter(~is_qty_in_range)},
    )


def cluster_table(table: DataFrame) -> DataFrame:
    """Sort the table for reads by game or chat. Secondary sort keys let a large game span files."""
    sort_cols = [name for name in _CLUSTERING_COLUMNS if name in table.columns]
    return table.orderBy(*dict.fromkeys([*sort_cols, table.columns[0]]))


def compute_control_totals(flat_tables: State) -> DataFrame:
    """Compute the row count and, where applicable, the total quantity per flat table and game."""

    def select_amounts(name: str, table: DataFrame) -> DataFrame:
        if name == "ledger":
            amount_sql = "produced - consumed"
        else:
            amount_sql = "qty" if "qty" in table.columns else "NULL"
        return table.selectExpr(
            f"'{name}' AS table_name",
            "game_id",
            f"CAST({amount_sql} AS decimal(28,2)) AS qty",
        )

    amounts = reduce(
        DataFrame.union,
        (select_amounts(name, table) for name, table in flat_tables.items()),
    )
    return amounts.groupBy("table_name", "game_id").agg(
        count("*").alias("row_count"),
        F.sum("qty").cast("decimal(28,2)").alias("total_qty"),
    )


class CascadeDelete:
    """A delete that cascades to all dependent rows.

    The delete does not cascade through a foreign key that contains a null or whose parent row
    never existed.

    Args:
        state: The current tables.
        table: The table to delete from.
        keys: The distinct keys of the existing rows to delete from `table`.
    """

    def __init__(self, state: State, table: str, keys: DataFrame):
        self._state, self._keys = state, keys
        # Per affected table, the deleted parent keys its rows may reference, other than `keys`.
        self._parents: dict[str, list[DataFrame]] = {table: []}

        # Storing the keys as tables gives Spark their size, so it can broadcast small ones.
        @cache
        def get_deleted_keys(parent: str) -> DataFrame:
            return as_table(
                self.deleted(parent, state[parent]).select(TABLE_KEYS[parent])
            )

        for child, parents in _CASCADE_PARENTS.items():
            if table in parents:
                self._parents[child] = []
            elif affected := [parent for parent in parents if parent in self._parents]:
                self._parents[child] = list(map(get_deleted_keys, affected))

    def deleted(self, table: str, df: DataFrame) -> DataFrame:
        """Return the rows of `df` to delete. `df` holds table rows or aggregates by foreign key."""
        return self._under_keys(table, df).filter("_deleted").select(df.columns)

    def survivors(self) -> dict[str, DataFrame]:
        """Return the remaining rows of every affected table."""

        def get_remaining_rows(table: str, df: DataFrame) -> DataFrame:
            unmatched = df.join(self._keys, self._keys.columns, "left_anti")
            retained = (
                self._under_keys(table, df).filter("NOT _deleted").drop("_deleted")
            )
            return unmatched.unionByName(retained).select(df.columns)

        remaining = {
            table: get_remaining_rows(table, self._state[table])
            for table in self._parents
        }
        if "ledger" in remaining and ARCHIVE_TABLE in self._state:
            remaining[ARCHIVE_TABLE] = get_remaining_rows(
                "ledger", self._state[ARCHIVE_TABLE]
            )
        return remaining

    def _under_keys(self, table: str, df: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, with a `_deleted` flag.

        Each key includes its ancestors' key columns, so no other rows need to be checked.
        """
        parents = self._parents[table]
        flagged = df.join(self._keys, self._keys.columns, "left_semi")
        flagged = flagged.withColumn("_deleted", lit(not parents))
        for parent_keys in parents:
            joined = flagged.join(
                parent_keys.withColumn("_hit", lit(True)), parent_keys.columns, "left"
            )
            flagged = joined.withColumn(
                "_deleted", expr("_deleted OR _hit IS TRUE")
            ).drop("_hit")
        return flagged


def get_finished_games(state: State) -> DataFrame:
    """Return the `game_id` of each game whose latest round has ended."""
    ended_rounds = calendar.get_latest_rounds(state["rounds"]).filter(
        isnotnull("ended_at")
    )
    return state["games"].join(ended_rounds, GAME_KEY, "left_semi").select(*GAME_KEY)


def purge_finished_games(state: State) -> Changes:
    """Delete games whose latest round has ended, unless trades or building lines reference them.

    The `purged` report lists each finished game with its blocking reason or deleted row counts.
    """
    candidates = _add_blocked_by(
        get_finished_games(state), GAME_KEY, state["trades"], state["buildings"]
    )
    count_aggs = {
        "countries": {
            "country_count": count("*"),
            "member_count": F.sum(size_or_zero("members")),
            "achievement_count": F.sum(size_or_zero("achievements")),
        },
        "game_resources": {"resource_count": count("*")},
        "rounds": {"round_count": count("*")},
        "stock": {"stock_count": count("*")},
        "buildings": {"building_count": count("*")},
        "ledger": {"ledger_count": F.sum("count")},
    }
    return _purge(state, "games", GAME_KEY, candidates, count_aggs)


def purge_eliminated_countries(state: State) -> Changes:
    """Delete eliminated countries, unless players, trades or building lines reference them.

    The `purged` report lists each such country with its blocking reason or deleted row counts.
    """
    eliminated = (
        state["countries"]
        .filter("status = 'ELIMINADO'")
        .select(*COUNTRY_KEY, "members")
    )
    party_id = explode(array("origin_id", "destination_id", "carrier_id"))
    trade_parties = state["trades"].select(*GAME_KEY, party_id.alias("country_id"))
    blocked_by = coalesce(
        first_matching_code(MEMBERS=size_or_zero("members") > 0), "blocked_by"
    )
    candidates = _add_blocked_by(
        eliminated, COUNTRY_KEY, trade_parties, state["buildings"]
    )
    candidates = candidates.select(*COUNTRY_KEY, blocked_by.alias("blocked_by"))
    count_aggs = {
        "countries": {"achievement_count": F.sum(size_or_zero("achievements"))},
        "buildings": {"building_count": count("*")},
        "stock": {"stock_count": count("*")},
        "ledger": {"ledger_count": F.sum("count")},
    }
    return _purge(state, "countries", COUNTRY_KEY, candidates, count_aggs)


def _add_blocked_by(
    candidates: DataFrame, key: Sequence[str], trades: DataFrame, buildings: DataFrame
) -> DataFrame:
    """Add `blocked_by`: the first type of non-cascading reference to each candidate, if any."""
    has_lines = size_or_zero(concat("initial_costs", "upkeep_costs", "outputs")) > 0
    references = trades.selectExpr(*key, "true AS in_trade").union(
        buildings.filter(has_lines).selectExpr(*key, "false")
    )
    referenced_keys = references.groupBy(*key).agg(
        bool_or("in_trade").alias("in_trade")
    )
    blocked_by = first_matching_code(
        TRADES=col("in_trade"), BUILDING_LINES=~col("in_trade")
    )
    return (
        candidates.join(referenced_keys, key, "left")
        .withColumn("blocked_by", blocked_by)
        .drop("in_trade")
    )


def _purge(
    state: State,
    table: str,
    key: Sequence[str],
    candidates: DataFrame,
    count_aggs: dict[str, dict[str, Column]],
) -> Changes:
    report = candidates = as_table(candidates)
    cascade = CascadeDelete(
        state, table, candidates.filter(isnull("blocked_by")).select(*key)
    )
    # Pre-aggregate the ledger so that balances with many entries do not skew the join.
    entry_counts = read_full_ledger(state).groupBy(*BALANCE_KEY, "round_id").count()
    for name, aggs in count_aggs.items():
        deleted_by_key = cascade.deleted(
            name, entry_counts if name == "ledger" else state[name]
        ).groupBy(*key)
        report = report.join(
            deleted_by_key.agg(*(v.alias(k) for k, v in aggs.items())), key, "left"
        )
    return Changes(replace=cascade.survivors(), reports={"purged": report.fillna(0)})
