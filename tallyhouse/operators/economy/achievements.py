"""Validate achievement awards, parse their rewards and attribute them to players."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tallyhouse.functions.columns import first_matching_code, size_or_zero
from tallyhouse.functions.times import timestamp_literal
from tallyhouse.operators.economy.intake import deduplicate_requests
from tallyhouse.operators.economy.stock import build_claim_step_sql
from tallyhouse.plans.posting import step
from tallyhouse.plans.scratch import as_table
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.rules import STANDARD, Rules
from tallyhouse.sources.schemas import BALANCE_KEY, COUNTRY_KEY, RESOURCE_KEY, State

# A reward is a comma-separated list of items, each of the form resource:quantity.
_REWARD_ITEM_PATTERN = r"^\d{1,9}:-?\d{1,9}(\.\d\d?)?\z"
_ACHIEVEMENT_KEY = [*COUNTRY_KEY, "achievement_no"]


def _is_blank_reward() -> Column:
    return isnull("reward") | (trim("reward") == "")


def _player_error_code(player_count: Column) -> Column:
    return first_matching_code(
        NO_PLAYER=player_count == 0, SEVERAL_PLAYERS=player_count > 1
    )


def resolve_country_player(countries: DataFrame) -> DataFrame:
    """Return each country's sole player, or a `problem` code if it is ineligible for awards."""
    player_count = size_or_zero("members")
    return countries.select(
        *COUNTRY_KEY,
        player_count.alias("player_count"),
        when(player_count == 1, get("members.alias", 0)).alias("alias"),
        _player_error_code(player_count).alias("problem"),
    )


def player_medals(countries: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Count each player's medals across all games. A country's medals count for every member.

    Any `alias` in `players` that belongs to no country is included with a count of zero.
    """
    medal_counts = countries.select(
        explode(array_distinct("members.alias")).alias("alias"),
        size_or_zero("achievements.achievement_no").alias("medals"),
    )
    if players is not None:
        medal_counts = medal_counts.union(players.selectExpr("alias", "0L"))
    return medal_counts.groupBy("alias").agg(F.sum("medals").alias("medals"))


def validate_achievements(requests: DataFrame, countries: DataFrame) -> DataFrame:
    """Check each award request for an unknown country or a blank reward."""
    known_countries = countries.select(*COUNTRY_KEY, lit(True).alias("known"))
    reject_code = first_matching_code(
        UNKNOWN_COUNTRY=isnull("known"), EMPTY_REWARD=_is_blank_reward()
    )
    awards = deduplicate_requests(requests, "award").join(
        known_countries, COUNTRY_KEY, "left"
    )
    return awards.select("seq", reject_code.alias("reject_code"))


def _explode_reward_items(awards: DataFrame) -> DataFrame:
    """Explode `reward` into one row per item. Awards with no items get one row with null `item`."""
    tokens = transform(
        split(replace("reward", lit(" ")), ","),
        lambda text, i: struct(
            (i + 1).cast("bigint").alias("item_no"), text.alias("item")
        ),
    )
    items = F.filter(tokens, lambda token: token["item"].contains(":"))
    is_valid = col("item").rlike(_REWARD_ITEM_PATTERN)
    return awards.select("*", inline_outer(items)).withColumns(
        {
            "valid": is_valid,
            "resource_no": when(is_valid, substring_index("item", ":", 1)).cast(
                "bigint"
            ),
            "qty": when(is_valid, substring_index("item", ":", -1)).cast(
                "decimal(18,2)"
            ),
        }
    )


def parse_rewards(requests: DataFrame) -> DataFrame:
    """Parse each award's reward into one row per item, ignoring tokens without a colon."""
    awards = deduplicate_requests(requests, "award").select("seq", "reward")
    return _explode_reward_items(awards).filter(isnotnull("item")).drop("reward")


def plan_awards(requests: DataFrame, state: State) -> DataFrame:
    """Return each award's `seq`, country, posting `steps` and any `fault` found before posting.

    The steps claim the achievement for the country, then credit the reward items. Use this when
    awards are interleaved with barters, which can create the balance needed to credit an
    unlisted resource.
    """
    items = _plan_reward_items(requests, state["game_resources"])
    awards = _validate_awards(items, state["countries"], ["step"])
    claim_step = expr(
        build_claim_step_sql(
            "achievement", "achievement_no", "is_held", "ALREADY_AWARDED"
        )
    )
    steps = concat(array(claim_step), "credits.step").alias("steps")
    return awards.select("seq", *COUNTRY_KEY, "fault", steps)


def evaluate_awards(
    requests: DataFrame, state: State, rules: Rules = STANDARD
) -> DataFrame:
    """Return each award with its `reject_code` or, if accepted, its player `alias` and `credits`.

    Each credit holds a `step` plus the account's opening `balance` and `cap`. In a batch of only
    awards, no outcome depends on an amount: the first valid award per country and achievement is
    accepted, and all later ones are rejected as already awarded. Text columns are joined back
    only after the outcomes are computed.
    """
    balances = state["stock"].select(*BALANCE_KEY, col("qty").alias("balance"))
    resource_error = first_matching_code(
        UNKNOWN_RESOURCE=expr("valid AND listed IS NULL AND balance IS NULL")
    )
    items = (
        _plan_reward_items(requests, state["game_resources"])
        .join(balances, BALANCE_KEY, "left")
        .withColumns(
            {
                "item_fault": coalesce("item_fault", resource_error),
                "cap": rules.storage_cap(),
            }
        )
    )
    validated = as_table(
        _validate_awards(items, state["countries"], ["step", "balance", "cap"])
    )
    first_valid = (
        validated.filter(isnull("fault"))
        .groupBy(*_ACHIEVEMENT_KEY)
        .agg(F.min("seq").alias("first_seq"))
    )
    reject_code = coalesce(
        first_matching_code(ALREADY_AWARDED=expr("is_held OR first_seq < seq")), "fault"
    )
    outcomes = skew_safe_join(validated, first_valid, _ACHIEVEMENT_KEY).select(
        "seq",
        reject_code.alias("reject_code"),
        *(
            when(reject_code.isNull(), col(name)).alias(name)
            for name in ("alias", "credits")
        ),
    )
    return deduplicate_requests(requests, "award").join(outcomes, "seq")


def _plan_reward_items(requests: DataFrame, resources: DataFrame) -> DataFrame:
    """Return one row per reward item, with its `step`, `item_fault` and the award's `form_fault`.

    An unlisted resource can only be credited to an existing balance.
    """
    is_complete = expr(
        "achievement_no IS NOT NULL AND name != '' AND description != ''"
    )
    form_error = first_matching_code(
        EMPTY_REWARD=_is_blank_reward(), MISSING_FIELD=~is_complete.eqNullSafe(True)
    )
    awards = requests.filter("kind = 'award'").withColumn("form_fault", form_error)
    listed_resources = resources.select(
        *RESOURCE_KEY, "production_limit", lit(True).alias("listed")
    )
    credit_sql = step(
        "resource_no", "qty", "if(listed, 'open', 'refuse')", code="UNKNOWN_RESOURCE"
    )
    return (
        _explode_reward_items(
            awards.select("seq", *_ACHIEVEMENT_KEY, "form_fault", "reward")
        )
        .join(listed_resources, RESOURCE_KEY, "left")
        .withColumn("step", expr(credit_sql))
        .withColumn("item_fault", first_matching_code(BAD_REWARD_ITEM=~col("valid")))
    )


def _validate_awards(
    items: DataFrame, countries: DataFrame, credit_cols: list[str]
) -> DataFrame:
    """Aggregate items to one row per award, with its `fault`, player and `is_held` flag.

    `is_held` is true if the country already has the achievement. `credits` holds the `credit_cols`
    of the items preceding the fault, since a rejection by one of their steps takes precedence.
    Duplicate requests have identical items, so the aggregation deduplicates them.
    """
    credit = when(col("valid"), struct("item_no", *credit_cols))
    item_error = when(isnotnull("item_fault"), struct("item_no", "item_fault"))
    awards = items.groupBy("seq", *_ACHIEVEMENT_KEY, "form_fault").agg(
        sort_array(collect_set(credit)).alias("credits"),
        F.min(item_error).alias("faulty"),
    )
    country_lookup = countries.select(
        *COUNTRY_KEY,
        size_or_zero("members").alias("players"),
        get("members.alias", 0).alias("alias"),
        col("achievements.achievement_no").alias("held"),
    )
    header_error = coalesce(
        _player_error_code(coalesce("players", lit(0))), "form_fault"
    )

    def precedes_first_error(item: Column) -> Column:
        is_earlier = isnull("faulty") | (item["item_no"] < col("faulty.item_no"))
        return header_error.isNull() & is_earlier

    return awards.join(country_lookup, COUNTRY_KEY, "left").select(
        "seq",
        *_ACHIEVEMENT_KEY,
        "alias",
        coalesce(header_error, "faulty.item_fault").alias("fault"),
        F.filter("credits", precedes_first_error).alias("credits"),
        expr("array_contains(held, achievement_no) AS is_held"),
    )


def append_achievements(
    countries: DataFrame, awards: DataFrame, as_of: datetime
) -> DataFrame:
    """Append the accepted awards to each country's `achievements` array, in `seq` order."""
    achievement = struct(
        "achievement_no",
        "name",
        "description",
        "reward",
        timestamp_literal(as_of).alias("completed_at"),
    )
    # A country earns each achievement once, so the array is bounded by the number of achievements.
    sorted_awards = sort_array(collect_list(struct("seq", achievement.alias("medal"))))
    new_achievements = awards.groupBy(*COUNTRY_KEY).agg(
        sorted_awards["medal"].alias("earned")
    )
    return (
        countries.join(new_achievements, COUNTRY_KEY, "left")
        .withColumn("achievements", concat("achievements", coalesce("earned", array())))
        .select(countries.columns)
    )
