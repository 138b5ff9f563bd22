"""Graph analysis of each game's trade network."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, greatest, least

from tallyhouse.operators.economy.construction import explode_building_lines
from tallyhouse.plans.graphs import connected_components, find_nearest_sources
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.sources.schemas import (
    BALANCE_KEY,
    COUNTRY_KEY,
    GAME_KEY,
    RESOURCE_KEY,
    State,
)


def _build_trade_edges(countries: DataFrame, trades: DataFrame) -> DataFrame:
    """Build one undirected edge per pair of known countries that have traded, one graph per game."""
    endpoints = ["origin_id", "destination_id"]
    edges = (
        trades.filter("origin_id != destination_id")
        .select("game_id", least(*endpoints), greatest(*endpoints))
        .toDF("graph", "low", "high")
        .distinct()
    )
    for endpoint in ("low", "high"):
        edges = edges.join(
            countries.select(*COUNTRY_KEY).toDF("graph", endpoint), ["graph", endpoint]
        )
    return materialize(edges.select("graph", "low", "high"))


def trade_blocs(countries: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each country's bloc: its connected component, identified by the lowest country id."""
    components = connected_components(_build_trade_edges(countries, trades)).toDF(
        *COUNTRY_KEY, "bloc_id"
    )
    members = materialize(
        countries.join(components, COUNTRY_KEY, "left").select(
            *COUNTRY_KEY, coalesce("bloc_id", "country_id").alias("bloc_id")
        )
    )
    sizes = members.groupBy(*GAME_KEY, "bloc_id").agg(count("*").alias("bloc_size"))
    return skew_safe_join(members, sizes, [*GAME_KEY, "bloc_id"]).select(
        *COUNTRY_KEY, "bloc_id", "bloc_size"
    )


def supply_route_hops(state: State) -> DataFrame:
    """Find the nearest producer in the trade graph, if any, for each country and listed resource."""
    countries = state["countries"].select(*COUNTRY_KEY)
    resources = state["game_resources"].select(*RESOURCE_KEY)
    producers = materialize(
        explode_building_lines(state["buildings"], "outputs")
        .filter("amount > 0")
        .select(*BALANCE_KEY)
        .distinct()
        .join(countries, COUNTRY_KEY)
        .join(resources, RESOURCE_KEY)
        .selectExpr("game_id AS graph", "resource_no AS label", "country_id AS node")
    )
    routes = find_nearest_sources(
        _build_trade_edges(countries, state["trades"]), producers
    ).toDF("game_id", "resource_no", "country_id", "hops", "supplier_id")
    return countries.join(resources, GAME_KEY).join(routes, BALANCE_KEY, "left")
