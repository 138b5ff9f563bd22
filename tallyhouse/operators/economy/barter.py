"""Barter trades between countries and transport capacity checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    coalesce,
    col,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.columns import first_matching_code
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.economy.intake import deduplicate_requests
from tallyhouse.plans.posting import step
from tallyhouse.sources.schemas import BALANCE_KEY, State

# The four legs of a barter, as (party, good, direction).
_LEGS = [
    ("origin", "give", "ENVIO"),
    ("destination", "give", "RECEPCION"),
    ("destination", "take", "ENVIO"),
    ("origin", "take", "RECEPCION"),
]
_COUNTRY_COLUMN_BY_PARTY = {"origin": "country_id", "destination": "destination_id"}
_SHORTAGE_CODE_BY_PARTY = {"origin": "ORIGIN_SHORT", "destination": "DESTINATION_SHORT"}


def _get_transport_capacities(asset_types: DataFrame) -> DataFrame:
    transports = asset_types.filter("family = 'transport'")
    return transports.select(col("type_id").alias("transport_id"), "capacity")


def _prevalidate_barters(requests: DataFrame, state: State) -> DataFrame:
    """Run the barter checks that do not depend on stock balances.

    `early_fault` takes precedence over shortage errors, and `late_fault` ranks below them.
    A transport must fit both goods and also all four legs, so only half its capacity is usable.
    """
    carriers = state["countries"].selectExpr(
        "game_id", "country_id AS carrier_id", "true AS known"
    )
    give_qty = col("give_qty")
    take_qty = col("take_qty")
    capacity = col("capacity")
    peak_load = greatest(
        give_qty, 2 * give_qty, 2 * give_qty + take_qty, 2 * (give_qty + take_qty)
    )
    early_fault = first_matching_code(
        MISSING_FIELD=give_qty.isNull() | take_qty.isNull(),
        UNKNOWN_TRANSPORT=capacity.isNull(),
        LOAD_OVER_CAPACITY=give_qty + take_qty > capacity,
    )
    late_fault = first_matching_code(
        SAME_COUNTRY=col("country_id") == col("destination_id"),
        UNKNOWN_CARRIER=isnotnull("carrier_id") & isnull("known"),
        CARGO_OVER_CAPACITY=peak_load > capacity,
        SAME_RESOURCE=col("give_resource_no") == col("take_resource_no"),
    )
    return (
        deduplicate_requests(requests, "barter")
        .join(_get_transport_capacities(state["asset_types"]), "transport_id", "left")
        .join(carriers, ["game_id", "carrier_id"], "left")
        .select(
            *requests.columns,
            early_fault.alias("early_fault"),
            late_fault.alias("late_fault"),
        )
    )


def validate_barters(requests: DataFrame, state: State) -> DataFrame:
    """Return each barter's first validation error against current stock, without applying it."""
    barters = _prevalidate_barters(requests, state)
    shortage_checks = {}
    for party, good in (("origin", "give"), ("destination", "take")):
        join_key = ["game_id", _COUNTRY_COLUMN_BY_PARTY[party], f"{good}_resource_no"]
        held_col = f"{good}_held"
        barters = barters.join(
            state["stock"].select(*BALANCE_KEY, "qty").toDF(*join_key, held_col),
            join_key,
            "left",
        )
        shortage_checks[_SHORTAGE_CODE_BY_PARTY[party]] = isnull(held_col) | (
            col(held_col) < col(f"{good}_qty")
        )
    reject_code = coalesce(
        "early_fault", first_matching_code(**shortage_checks), "late_fault"
    )
    return barters.select("seq", reject_code.alias("reject_code"))


def plan_barters(requests: DataFrame, state: State) -> DataFrame:
    """Return each barter with its posting `steps`, one per leg, and any prevalidation `fault`."""

    def build_leg_step_sql(party: str, good: str, direction: str) -> str:
        resource_col = f"{good}_resource_no"
        qty_col = f"{good}_qty"
        country_col = _COUNTRY_COLUMN_BY_PARTY[party]
        if direction == "RECEPCION":
            return step(resource_col, qty_col, "'open'", country=country_col)
        shortage_code = _SHORTAGE_CODE_BY_PARTY[party]
        return step(
            resource_col,
            f"-{qty_col}",
            "'refuse'",
            country=country_col,
            minimum=qty_col,
            code=shortage_code,
        )

    steps = array(*(expr(build_leg_step_sql(*leg)) for leg in _LEGS))
    return _prevalidate_barters(requests, state).select(
        *requests.columns,
        coalesce("early_fault", "late_fault").alias("fault"),
        when(isnull("early_fault"), steps).alias("steps"),
    )


def balances_by_party(balances: Column) -> list[Column]:
    """Split a barter's four resulting balances, an array in step order, into named columns."""
    leg_index = {(party, good): i for i, (party, good, _) in enumerate(_LEGS)}
    return [
        get(balances, leg_index[party, good]).alias(f"{party}_{good}_balance")
        for party in _COUNTRY_COLUMN_BY_PARTY
        for good in ("give", "take")
    ]


def leg_position() -> Column:
    """Return a leg's index in a barter from its `side` and `direction`. Other legs sort last."""
    position = lit(len(_LEGS))
    for index, (party, _, direction) in enumerate(_LEGS):
        is_match = (col("side") == party) & (col("direction") == direction)
        position = when(is_match, index).otherwise(position)
    return position


def _leg_fields(good: str, direction: str) -> list[Column]:
    return [
        col(f"{good}_resource_no").alias("resource_no"),
        col(f"{good}_qty").alias("qty"),
        lit(direction).alias("direction"),
    ]


def barter_legs(requests: DataFrame) -> DataFrame:
    """Explode each complete barter with distinct countries and resources into its four legs."""
    legs = [
        struct(
            lit(leg_no).cast("bigint").alias("leg_no"),
            "game_id",
            col(_COUNTRY_COLUMN_BY_PARTY[party]).alias("country_id"),
            *_leg_fields(good, direction),
        )
        for leg_no, (party, good, direction) in enumerate(_LEGS, 1)
    ]
    valid_requests = requests.dropna(subset=["game_id", "give_qty", "take_qty"]).filter(
        "country_id != destination_id AND give_resource_no != take_resource_no"
    )
    return deduplicate_requests(valid_requests, "barter").select(
        "seq", inline(array(*legs))
    )


def barters_to_trades(barters: DataFrame, as_of: datetime) -> DataFrame:
    """Convert accepted barters, which must have a `trade_id`, to rows of the trades table."""
    legs = [
        struct(lit(party).alias("side"), *_leg_fields(good, direction))
        for party, good, direction in _LEGS
    ]
    return barters.select(
        "trade_id",
        "game_id",
        col("country_id").alias("origin_id"),
        "destination_id",
        "transport_id",
        "carrier_id",
        timestamp_literal(as_of).alias("traded_at"),
        lit("TRUEQUE").alias("kind"),
        array(*legs).alias("legs"),
    )


def admit_cargo(trades: DataFrame, asset_types: DataFrame) -> DataFrame:
    """Load each trade's legs in order, rejecting those that exceed the remaining capacity.

    Outbound and inbound legs both use transport capacity; rejected legs use none. A trade's legs
    are stored in one array column, so they can be folded without a shuffle.
    """

    def load_leg(acc: Column, leg: Column) -> Column:
        current_load = coalesce(try_element_at(acc, lit(-1))["loaded"], lit(0))
        reject_code = first_matching_code(
            UNKNOWN_TRANSPORT=isnull("capacity"),
            CARGO_OVER_CAPACITY=current_load + leg["qty"] > col("capacity"),
        )
        new_load = when(reject_code.isNull(), current_load + leg["qty"]).otherwise(
            current_load
        )
        leg_result = struct(
            array_size(acc) + 1, leg["qty"], reject_code, new_load
        ).cast(result_type)
        return array_append(acc, leg_result)

    result_type = """struct<
        leg_no bigint, qty decimal(18,2), reject_code string, loaded decimal(18,2)>"""
    leg_results = aggregate("legs", array().cast(f"array<{result_type}>"), load_leg)
    with_capacity = trades.join(
        _get_transport_capacities(asset_types), "transport_id", "left"
    )
    return with_capacity.select("trade_id", inline(leg_results))
