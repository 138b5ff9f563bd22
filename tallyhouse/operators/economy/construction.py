"""Building costs, build request validation, upkeep and output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.columns import first_matching_code
from tallyhouse.operators.economy.intake import deduplicate_requests
from tallyhouse.operators.economy.stock import (
    apply_building_lines,
    build_claim_step_sql,
    post_requests,
    with_resource_terms,
)
from tallyhouse.plans.posting import step
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.schemas import BALANCE_KEY, COUNTRY_KEY, RESOURCE_KEY, State

_TYPE_KEY = ["game_id", "type_id"]
_COUNTRY_TYPE_KEY = ["game_id", "country_id", "type_id"]


def explode_building_lines(buildings: DataFrame, lines_col: str) -> DataFrame:
    """Explode the array `lines_col` into one row per line, with its balance key and `amount`."""
    exploded = buildings.select("building_id", *COUNTRY_KEY, inline(lines_col))
    return exploded.withColumnRenamed("qty", "amount")


def building_cost_template(buildings: DataFrame, resources: DataFrame) -> DataFrame:
    """Return the cost lines of each building type in each game.

    Costs come from the game's first building of that type (`template_id`), restricted to the
    resources listed in `resources`. If that building has no costs, the type has no rows.
    """
    templates = (
        buildings.dropna(subset=_TYPE_KEY)
        .groupBy(*_TYPE_KEY)
        .agg(
            F.min("building_id").alias("template_id"),
            min_by("initial_costs", "building_id").alias("costs"),
        )
    )
    return (
        templates.select(*_TYPE_KEY, "template_id", inline("costs"))
        .join(resources, RESOURCE_KEY, "left_semi")
        .select(*_TYPE_KEY, "template_id", "resource_no", col("qty").alias("required"))
    )


def build_affordability(requests: DataFrame, state: State) -> DataFrame:
    """Return held and missing quantities per cost line, checking each request independently."""
    prices = building_cost_template(state["buildings"], state["game_resources"])
    held_qty = coalesce("qty", lit(0))
    missing_qty = greatest(col("required") - held_qty, lit(0))
    return (
        deduplicate_requests(requests, "build")
        .join(prices, _TYPE_KEY)
        .join(state["stock"], BALANCE_KEY, "left")
        .select(
            "seq",
            "resource_no",
            "template_id",
            "required",
            held_qty.alias("held"),
            missing_qty.alias("missing"),
            bool_and(missing_qty == 0)
            .over(Window.partitionBy("seq"))
            .alias("affordable"),
        )
    )


def _get_owned_types(buildings: DataFrame) -> DataFrame:
    return buildings.groupBy(*_COUNTRY_TYPE_KEY).agg(
        F.min("building_id").alias("existing_building_id")
    )


def admit_unique_buildings(requests: DataFrame, buildings: DataFrame) -> DataFrame:
    """Allow one building per country and type, regardless of funds. The earliest request wins."""
    build_requests = deduplicate_requests(requests, "build")
    first_requests = (
        requests.filter("kind = 'build'")
        .groupBy(*_COUNTRY_TYPE_KEY)
        .agg(F.min("seq").alias("first_seq"))
    )
    is_duplicate = isnotnull("existing_building_id") | (col("first_seq") < col("seq"))
    return skew_safe_join(
        build_requests,
        first_requests.join(_get_owned_types(buildings), _COUNTRY_TYPE_KEY, "left"),
        _COUNTRY_TYPE_KEY,
    ).select(
        "seq",
        first_matching_code(DUPLICATE_BUILDING=is_duplicate).alias("reject_code"),
        "existing_building_id",
    )


def plan_builds(requests: DataFrame, state: State) -> DataFrame:
    """Return each build request with its posting `steps` and any prevalidation `fault`.

    The steps debit the cost, then claim the building type for the country.
    """
    prices = (
        building_cost_template(state["buildings"], state["game_resources"])
        .groupBy(*_TYPE_KEY)
        .agg(sort_array(collect_list(struct("resource_no", "required"))).alias("price"))
    )
    known_countries = state["countries"].select(*COUNTRY_KEY, lit(True).alias("known"))
    build_requests = skew_safe_join(
        deduplicate_requests(requests, "build"), prices, _TYPE_KEY
    )
    build_requests = skew_safe_join(
        build_requests, _get_owned_types(state["buildings"]), _COUNTRY_TYPE_KEY
    ).join(known_countries, COUNTRY_KEY, "left")

    cost_sql = "line.required"
    debit_step = step(
        "line.resource_no",
        f"-{cost_sql}",
        "'skip'",
        minimum=cost_sql,
        code="CANNOT_AFFORD",
    )
    claim_step = build_claim_step_sql(
        "building", "type_id", "existing_building_id IS NOT NULL", "DUPLICATE_BUILDING"
    )
    steps = expr(f"array_append(transform(price, line -> {debit_step}), {claim_step})")
    fault = first_matching_code(
        NO_COSTS=isnull("price"), UNKNOWN_COUNTRY=isnull("known")
    )
    return build_requests.select(
        *requests.columns, fault.alias("fault"), steps.alias("steps")
    )


def charge_initial_costs(state: State, rules: Rules = STANDARD) -> DataFrame:
    """Debit each initial cost line separately, in ascending order of building id.

    Rejected lines debit nothing: from 100, costs of 60, 60 and 30 give accept, reject, accept.
    """
    debit_step = step(
        "resource_no",
        "-amount",
        "'refuse'",
        minimum="amount",
        code="INSUFFICIENT_STOCK",
    )
    cost_lines = explode_building_lines(state["buildings"], "initial_costs").selectExpr(
        "*",
        "building_id AS seq",
        "string(NULL) AS fault",
        f"array({debit_step}) AS steps",
    )
    return post_requests(materialize(cost_lines), state, BALANCE_KEY, rules).selectExpr(
        "building_id",
        "resource_no",
        "amount AS cost",
        "nvl2(after[0], reject_code, 'NO_STOCK_ROW') AS reject_code",
        "after[0] AS balance",
    )


def get_listed_lines(
    buildings: DataFrame, lines_col: str, balances: DataFrame
) -> DataFrame:
    """Return the building lines that match a balance of a listed resource, with its `qty`."""
    listed_balances = balances.filter(isnotnull("cap")).select(*BALANCE_KEY, "qty")
    return explode_building_lines(buildings, lines_col).join(
        listed_balances, BALANCE_KEY
    )


def get_upkeep_lines(buildings: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the applicable upkeep lines with a `paid` flag.

    Every line is checked against the same opening balance, so together they may overdraw it.
    """
    upkeep_lines = get_listed_lines(buildings, "upkeep_costs", balances)
    return upkeep_lines.withColumn("paid", col("qty") >= col("amount")).drop("qty")


def debit_upkeep(balances: DataFrame, buildings: DataFrame) -> DataFrame:
    """Debit the paid upkeep lines from `balances`."""
    debits = (
        get_upkeep_lines(buildings, balances)
        .filter("paid")
        .withColumn("delta", -col("amount"))
    )
    return apply_building_lines(
        balances, debits, explode_building_lines(buildings, "upkeep_costs")
    )


def upkeep_by_building(buildings: DataFrame, balances: DataFrame) -> DataFrame:
    """Aggregate upkeep for each building that owes any. It is `active` if all its lines are paid."""
    return (
        get_upkeep_lines(buildings, balances)
        .groupBy("building_id")
        .agg(
            count("*").alias("line_count"),
            count_if("paid").alias("paid_count"),
            F.sum(when(col("paid"), col("amount")).otherwise(0)).alias("debited"),
            bool_and("paid").alias("active"),
        )
    )


def charge_upkeep(
    buildings: DataFrame, stock: DataFrame, resources: DataFrame
) -> DataFrame:
    """Compute one round's upkeep, active status and resulting output for every building."""
    balances = with_resource_terms(stock, resources)
    output_lines = get_listed_lines(buildings, "outputs", balances)
    potential_output = output_lines.groupBy("building_id").agg(
        F.sum("amount").alias("yielded")
    )
    return (
        buildings.select("building_id")
        .join(upkeep_by_building(buildings, balances), "building_id", "left")
        .join(potential_output, "building_id", "left")
        .withColumn("yielded", when(col("active"), col("yielded")))
        .fillna(0)
        .fillna(False)
    )
