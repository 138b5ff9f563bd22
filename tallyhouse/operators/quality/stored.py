"""Referential integrity checks for the live tables, which are copied at different times and may disagree."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, count, explode

from tallyhouse.sources.schemas import TABLE_KEYS, State

_GAME_FKS = {"game_id": "games"}
_COUNTRY_FKS = _GAME_FKS | {"country_id": "countries"}
_BALANCE_FKS = _COUNTRY_FKS | {"resource_no": "game_resources"}
_SHIPMENT_FKS = {"destination_id": "countries", "carrier_id": "countries"}


def _resource_fks(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "game_resources")


# Maps each table to {foreign key column: parent table}. Keys are scoped to the row's game. A dotted
# name refers to a field in an array of structs.
_FOREIGN_KEYS = {
    "countries": _GAME_FKS,
    "game_resources": _GAME_FKS,
    "rounds": _GAME_FKS,
    "stock": _BALANCE_FKS,
    "ledger": _BALANCE_FKS
    | {"round_id": "rounds"}
    | _resource_fks("quota_resource_no"),
    "buildings": _COUNTRY_FKS
    | _resource_fks(
        "initial_costs.resource_no", "upkeep_costs.resource_no", "outputs.resource_no"
    ),
    "trades": _GAME_FKS
    | {"origin_id": "countries"}
    | _SHIPMENT_FKS
    | _resource_fks("legs.resource_no"),
    "requests": _COUNTRY_FKS
    | _SHIPMENT_FKS
    | _resource_fks("give_resource_no", "take_resource_no"),
    "messages": {"chat_id": "games"}
    | _resource_fks(
        "content.proposal.offered.resource_no", "content.proposal.requested.resource_no"
    ),
}
_PARENT_JOIN_KEY = ["parent_table", "game_id", "value"]


def check_stored_keys(state: State) -> DataFrame:
    """Report each foreign key value with no matching parent row, and the number of rows containing it.

    A row is counted once even if the value is repeated within one of its arrays.
    """

    def explode_foreign_keys(table: str) -> DataFrame:
        fk_exprs = [
            f"'{name}', '{parent}', {_string_array_sql(name)}"
            for name, parent in _FOREIGN_KEYS[table].items()
        ]
        game_column = "chat_id" if table == "messages" else "game_id"
        stack_expr = f"stack({len(fk_exprs)}, {', '.join(fk_exprs)}) AS (column_name, parent_table, held)"
        unpivoted_df = state[table].selectExpr(
            f"'{table}' AS table_name", f"{game_column} AS game_id", stack_expr
        )
        return unpivoted_df.withColumn("value", explode(array_distinct("held"))).drop(
            "held"
        )

    def select_parent_keys(parent: str) -> DataFrame:
        return state[parent].selectExpr(
            f"'{parent}'", "game_id", f"string({TABLE_KEYS[parent][-1]})"
        )

    parent_tables = sorted(
        {parent for fks in _FOREIGN_KEYS.values() for parent in fks.values()}
    )
    parent_keys = reduce(DataFrame.union, map(select_parent_keys, parent_tables)).toDF(
        *_PARENT_JOIN_KEY
    )
    return (
        reduce(
            DataFrame.union,
            (explode_foreign_keys(table) for table in _FOREIGN_KEYS if table in state),
        )
        .dropna()
        .groupBy("table_name", "column_name", *_PARENT_JOIN_KEY)
        .agg(count("*").alias("row_count"))
        .join(parent_keys, _PARENT_JOIN_KEY, "left_anti")
        .select("table_name", "column_name", *_PARENT_JOIN_KEY, "row_count")
    )


def _string_array_sql(column: str) -> str:
    array_sql = column if "." in column else f"array({column})"
    return f"CAST({array_sql} AS array<string>)"
