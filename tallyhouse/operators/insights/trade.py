"""Trade analytics: reconciliation, trade balances, exchange rates and proposal-to-trade matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from tallyhouse.functions.columns import evaluate_once, first_matching_code
from tallyhouse.operators.chat.fields import is_private, is_proposal
from tallyhouse.operators.economy.stock import trade_legs
from tallyhouse.plans.ordering import OrderedGroups, aggregate_as_of
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.skew import skew_safe_join
from tallyhouse.sources.schemas import BALANCE_KEY, GAME_KEY, State

_VOLUME_TYPE = "decimal(28,2)"
_RESOURCE_PAIR_KEY = ["game_id", "resource_a", "resource_b"]
_PARTIES_KEY = ["game_id", "origin_id", "destination_id"]
_TERMS_KEY = [*_PARTIES_KEY, "offered_no", "requested_no"]


def reconcile_trades(trades: DataFrame) -> DataFrame:
    """Check that, per trade and resource, the quantity one side sends equals what the other receives.

    Returns the `sent`, `received` and `unmatched` amounts and the first applicable `problem`:
    NO_LEGS, BAD_LEG (a leg with an unknown side or direction, which is excluded from all amounts),
    UNBALANCED, or ONE_WAY (a barter in which a side sends nothing). Runs without a shuffle.
    """
    zero = lit(0).cast(_VOLUME_TYPE)
    # The origin's send leg and the destination's receive leg share the same flow key.
    flows = expr("""sort_array(transform(
        filter(legs, leg ->
            leg.side IN ('origin', 'destination') AND leg.direction IN ('ENVIO', 'RECEPCION')),
        leg -> struct(
            struct(leg.resource_no, (leg.side = 'origin') = (leg.direction = 'ENVIO')) AS flow,
            leg.direction = 'ENVIO' AS sends, leg.side AS side, leg.qty AS qty)))""")
    sent_legs = F.filter("flows", lambda leg: leg["sends"])

    def sum_qty(legs: Column) -> Column:
        return aggregate(
            legs, zero, lambda acc, leg: (acc + leg["qty"]).cast(_VOLUME_TYPE)
        )

    def accumulate_imbalance(acc: Column, index: Column) -> Column:
        """Update the flow's imbalance with one leg, and add it to the total on the flow's last leg."""
        leg = get("flows", index)
        imbalance = acc["gap"] + when(leg["sends"], leg["qty"]).otherwise(-leg["qty"])
        next_is_same_flow = get("flows", index + 1)["flow"] == leg["flow"]
        flushed_acc = make_acc(zero, acc["total"] + F.abs(imbalance))
        return when(next_is_same_flow, make_acc(imbalance, acc["total"])).otherwise(
            flushed_acc
        )

    def make_acc(imbalance: Column, total: Column) -> Column:
        return struct(
            imbalance.cast(_VOLUME_TYPE).alias("gap"),
            total.cast(_VOLUME_TYPE).alias("total"),
        )

    indexes = transform("flows", lambda _, index: index)
    problem = first_matching_code(
        NO_LEGS=size("legs") == 0,
        BAD_LEG=size("flows") < size("legs"),
        UNBALANCED=col("unmatched") > 0,
        ONE_WAY=(col("kind") == "TRUEQUE")
        & (size(array_distinct(sent_legs["side"])) < 2),
    )
    return (
        trades.withColumn("flows", evaluate_once(flows))
        .withColumn(
            "unmatched",
            aggregate(indexes, make_acc(zero, zero), accumulate_imbalance)["total"],
        )
        .select(
            "trade_id",
            sum_qty(sent_legs).alias("sent"),
            sum_qty(F.filter("flows", lambda leg: ~leg["sends"])).alias("received"),
            "unmatched",
            problem.alias("problem"),
        )
    )


def compute_trade_balance(trades: DataFrame) -> DataFrame:
    """Return the sent, received and net quantities and the partner count per country and resource."""

    def sum_qty(direction: str) -> Column:
        qty = when(col("direction") == direction, col("qty")).otherwise(0)
        return F.sum(qty).cast(_VOLUME_TYPE)

    sent = sum_qty("ENVIO")
    received = sum_qty("RECEPCION")
    return (
        trade_legs(trades)
        .filter(col("direction").isin("ENVIO", "RECEPCION"))
        .dropna(subset=BALANCE_KEY)
        .groupBy(*BALANCE_KEY)
        .agg(
            sent.alias("sent"),
            received.alias("received"),
            (received - sent).cast(_VOLUME_TYPE).alias("net"),
            count_distinct("partner_id").alias("partner_count"),
        )
    )


def compute_exchange_rates(trades: DataFrame) -> DataFrame:
    """Compute each game's barter exchange rates, in units of `resource_b` per unit of `resource_a`.

    The median is exact. It is computed by ranking a resource pair's rates instead of collecting
    them, so it scales to any number of trades per pair.
    """
    sent_legs = F.filter("legs", lambda leg: leg["direction"] == "ENVIO")
    goods = sort_array(
        transform(sent_legs, lambda leg: leg.dropFields("side", "direction"))
    )
    leg_a = get("goods", 0)
    leg_b = get("goods", 1)
    barters = (
        trades.filter("kind = 'TRUEQUE' AND game_id IS NOT NULL")
        .select("trade_id", "game_id", evaluate_once(goods).alias("goods"))
        .filter(array_size("goods") == 2)
        .select(
            "trade_id",
            "game_id",
            leg_a["resource_no"].alias("resource_a"),
            leg_b["resource_no"].alias("resource_b"),
            leg_a["qty"].alias("qty_a"),
            leg_b["qty"].alias("qty_b"),
        )
        .filter("resource_a != resource_b AND qty_a > 0 AND qty_b > 0")
        .withColumn("rate", col("qty_b").cast("double") / col("qty_a").cast("double"))
    )
    ranked = OrderedGroups.of(
        barters, _RESOURCE_PAIR_KEY, ["rate", "trade_id"]
    ).with_position("rank", "size")
    is_median_row = (2 * col("rank") - col("size")).between(0, 2)
    volume_a = F.sum("qty_a")
    volume_b = F.sum("qty_b")
    return (
        ranked.rows()
        .groupBy(*_RESOURCE_PAIR_KEY)
        .agg(
            count("*").alias("trade_count"),
            volume_a.alias("volume_a"),
            volume_b.alias("volume_b"),
            (volume_b.cast("double") / volume_a.cast("double")).alias("mean_rate"),
            avg(when(is_median_row, col("rate"))).alias("median_rate"),
        )
    )


def match_proposals_to_barters(state: State) -> DataFrame:
    """Match each private trade proposal to the earliest barter that fulfilled it before it expired.

    The barter must go from the sender's country to the recipient's, and swap an offered resource
    for a requested one. Elapsed turns never decrease, so only the earliest such barter needs to be
    checked for expiry.
    """
    proposals = materialize(_select_private_proposals(state["messages"]))
    barters = state["trades"].filter("kind = 'TRUEQUE' AND traded_at IS NOT NULL")
    traded_terms = materialize(_explode_traded_terms(barters))
    next_trades = aggregate_as_of(
        materialize(
            _explode_proposed_terms(proposals, state["countries"], traded_terms)
        ),
        traded_terms,
        _TERMS_KEY,
        -unix_micros("ts"),
        "message_id",
        next_trade=(F.min, "trade"),
    )
    matches = materialize(
        next_trades.filter(isnotnull("next_trade"))
        .groupBy("message_id", "game_id", "ts", "valid_turns")
        .agg(F.min("next_trade").alias("trade"))
        .select(
            "message_id",
            "game_id",
            "ts",
            "valid_turns",
            "trade.trade_id",
            "trade.traded_at",
        )
    )
    valid_matches = _with_turns_waited(matches, state["rounds"]).filter(
        "valid_turns IS NULL OR turns_waited <= valid_turns"
    )
    return proposals.select("message_id").join(
        valid_matches.drop("valid_turns"), "message_id", "left"
    )


def _select_private_proposals(messages: DataFrame) -> DataFrame:
    return messages.filter(is_private() & is_proposal()).selectExpr(
        "message_id",
        "chat_id AS game_id",
        "sender",
        "recipient",
        "ts",
        "content.proposal.valid_turns",
        "array_distinct(content.proposal.offered.resource_no) AS offered",
        "array_distinct(content.proposal.requested.resource_no) AS requested",
    )


def _explode_proposed_terms(
    proposals: DataFrame, countries: DataFrame, traded_terms: DataFrame
) -> DataFrame:
    """Return one row per proposal and (offered, requested) pair that its two countries have traded."""
    members = countries.select(
        *GAME_KEY, "country_id", explode(array_distinct("members.alias"))
    )
    offers = (
        proposals.filter(isnotnull("ts"))
        .join(members.toDF("game_id", "origin_id", "sender"), ["game_id", "sender"])
        .join(
            members.toDF("game_id", "destination_id", "recipient"),
            ["game_id", "recipient"],
        )
        .withColumn("offered_no", explode("offered"))
    )
    return (
        skew_safe_join(
            offers,
            traded_terms.select(*_TERMS_KEY).distinct(),
            [*_PARTIES_KEY, "offered_no"],
            "inner",
        )
        .filter("array_contains(requested, requested_no)")
        .select("message_id", *_TERMS_KEY, "ts", "valid_turns")
    )


def _explode_traded_terms(barters: DataFrame) -> DataFrame:
    """Return one row per barter and (offered, requested) resource pair. Most barters have one pair."""

    def explode_sent_resources(side: str) -> Column:
        sent_legs = F.filter(
            "legs", lambda leg: (leg["side"] == side) & (leg["direction"] == "ENVIO")
        )
        return explode(array_distinct(sent_legs["resource_no"]))

    return (
        barters.withColumn("offered_no", explode_sent_resources("origin"))
        .withColumn("requested_no", explode_sent_resources("destination"))
        .selectExpr(
            *_TERMS_KEY, "traded_at AS ts", "struct(traded_at, trade_id) AS trade"
        )
    )


def _with_turns_waited(matches: DataFrame, rounds: DataFrame) -> DataFrame:
    """Add `turns_waited`: the rounds started as of the trade minus those started as of the proposal."""
    match_columns = ["message_id", "valid_turns", "trade_id", "traded_at"]
    events = matches.selectExpr(
        *match_columns, *GAME_KEY, "stack(2, ts, -1, traded_at, 1) AS (at, sign)"
    )
    round_starts = rounds.selectExpr(
        *GAME_KEY, "started_at AS at", "1 AS start"
    ).dropna()
    round_counts = aggregate_as_of(
        events, round_starts, GAME_KEY, "at", "message_id", begun=(F.sum, "start")
    )
    turns_waited = F.sum(col("sign") * coalesce("begun", lit(0)))
    return round_counts.groupBy(*match_columns).agg(turns_waited.alias("turns_waited"))
