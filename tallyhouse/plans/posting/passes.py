"""Post the requests of very large scopes in parallel, using fixed-point iteration.

Given an estimate of each step's `delta`, running totals give all balances. These determine whether
each request is accepted, which yields a better estimate. A pass is correct at least up to its first
correction, so an estimate that a pass leaves unchanged is the exact result. Loosely coupled
requests converge in a few passes, regardless of their number and even if one account is a hot key.
The initial estimate evaluates every request against the opening balances. Once corrections are
few, a pass re-evaluates only the requests on accounts that the previous pass corrected.

Passes stall on accounts where nearly every outcome depends on the previous one. Such dependency
chains cannot be parallelized, so only the steps on these unresolved accounts (flagged `in_knot`)
are replayed sequentially, each connected component in its own task, before the passes resume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.plans.balances import capped_balance, with_history
from tallyhouse.plans.graphs import connected_components
from tallyhouse.plans.ordering import OrderedGroups
from tallyhouse.plans.posting.folding import is_single_balance_scope
from tallyhouse.plans.posting.replay import relay
from tallyhouse.plans.posting.steps import ACCOUNT_KEY
from tallyhouse.plans.scratch import as_table
from tallyhouse.plans.skew import prefilter_by_keys, skew_safe_join

_REQUEST_KEY = ["seq", "scope"]
# Spark sorts fastest on the first key, so put the game last: a scope's accounts all share it.
_ACCOUNT_PARTITION_KEY = [*ACCOUNT_KEY[1:], ACCOUNT_KEY[0]]
_STEP_ORDER = ["seq", "pos"]

# Continue while the correction count is at most this ratio of the count this many passes earlier.
_MAX_STALLED_PASSES = 4
_PROGRESS_RATIO = 0.9
# Below this fraction of corrected steps, an incremental pass is cheaper than a full one.
_SMALL_FRACTION = 0.025


def post_iteratively(
    requests: DataFrame, accounts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Post requests by fixed-point iteration. See `post_in_order` for the arguments and result."""
    keyed_requests = requests.withColumn("scope", struct(*scope))
    step_fields = requests.schema["steps"].dataType.elementType.names
    initial_steps = (
        keyed_requests.select("game_id", *_REQUEST_KEY, "fault", posexplode("steps"))
        .select("game_id", *_REQUEST_KEY, "fault", "pos", "col.*")
        .join(accounts, ACCOUNT_KEY, "left")
        .withColumns({"delta": lit(None).cast("bigint"), "before": col("balance")})
    )
    estimate = as_table(_with_deltas(initial_steps))
    unresolved_keys = accounts.select(*ACCOUNT_KEY).limit(0)
    while (
        not (estimate := _run_correction_passes(estimate)).filter("corrected").isEmpty()
    ):
        unresolved_keys = as_table(
            unresolved_keys.union(
                estimate.filter("corrected").select(*ACCOUNT_KEY)
            ).distinct()
        )
        flagged_steps = estimate.join(
            unresolved_keys.withColumn("in_knot", lit(True)), ACCOUNT_KEY, "left"
        )
        unresolved_requests = as_table(
            _restrict_to_unresolved_steps(flagged_steps, step_fields)
        )
        replayed = _replay_components(
            unresolved_requests, accounts.join(unresolved_keys, ACCOUNT_KEY), scope
        )
        estimate = as_table(_merge_replayed_deltas(flagged_steps, replayed))
    return _with_outcomes(keyed_requests, estimate).select(
        *requests.columns, "reject_code", "before", "after"
    )


def _run_correction_passes(estimate: DataFrame) -> DataFrame:
    """Run passes until the estimate converges or progress stalls."""
    # Passes never change a step's account, so checking for skew once is enough.
    has_hot_account = (
        OrderedGroups.of(estimate, _ACCOUNT_PARTITION_KEY, _STEP_ORDER).is_cut
        is not None
    )
    metrics = count_if("corrected").alias("corrections"), count("*").alias("steps")
    correction_counts, incremental = [], False
    while True:
        observation = Observation()
        estimate = as_table(
            _judge_again(estimate, has_hot_account, incremental).observe(
                observation, *metrics
            )
        )
        correction_counts.append(observation.get["corrections"])
        incremental = correction_counts[-1] < _SMALL_FRACTION * observation.get["steps"]
        earlier_counts = correction_counts[:-_MAX_STALLED_PASSES]
        if not correction_counts[-1] or (
            earlier_counts
            and correction_counts[-1] > _PROGRESS_RATIO * earlier_counts[-1]
        ):
            return estimate


def _judge_again(
    estimate: DataFrame, has_hot_account: bool, incremental: bool
) -> DataFrame:
    """Recompute balances from each step's `delta` (null for none), then recompute the deltas.

    If `estimate` comes from a previous pass, `incremental` gives the same result: balances can
    change only on accounts with a corrected step, and outcomes only for requests on those accounts.
    """
    if not incremental:
        return _with_deltas(_with_balances(estimate, has_hot_account))
    stale, up_to_date = _split_by_key_match(
        estimate, estimate.filter("corrected"), ACCOUNT_KEY
    )
    sibling_steps, unaffected = _split_by_key_match(up_to_date, stale, _REQUEST_KEY)
    affected = _with_balances(stale, has_hot_account).unionByName(
        sibling_steps, allowMissingColumns=True
    )
    return _with_deltas(affected).unionByName(unaffected)


def _split_by_key_match(
    steps: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> list[DataFrame]:
    """Split `steps` into those whose key may appear in `lookup` and the rest."""
    return [
        prefilter_by_keys(steps, lookup, on, how) for how in ("left_semi", "left_anti")
    ]


def _with_balances(estimate: DataFrame, has_hot_account: bool) -> DataFrame:
    """Derive the balance `before` each step from the deltas. Requires all steps of each account."""
    estimate = estimate.drop("before", "after", "refused", "accepted", "corrected")
    account_exists = isnotnull("balance") | isnotnull("moved")
    build_groups = OrderedGroups.of if has_hot_account else OrderedGroups.uncut
    history = with_history(
        build_groups(estimate, _ACCOUNT_PARTITION_KEY, _STEP_ORDER),
        is_capped=account_exists,
    )
    before = when(account_exists, capped_balance(coalesce("balance", lit(0))))
    return history.withColumn("before", before).drop("moved", "peak")


def _with_deltas(steps: DataFrame) -> DataFrame:
    """Derive each step's `delta` from the `before` balances. Requires all steps of each request."""
    is_absent = isnull("before")
    balance = coalesce("before", lit(0))
    is_below_minimum = coalesce(balance < col("minimum"), lit(False))
    any_rejected = bool_or("refused").over(Window.partitionBy(*_REQUEST_KEY))
    is_applied = col("accepted") & (~is_absent | (col("if_absent") == "open"))
    rounds_down = col("is_half") & (balance + col("rounded") <= 0)
    delta = when(is_applied, col("rounded") - rounds_down.cast("bigint"))
    after = when(is_applied, least(balance + delta, when(~is_absent, col("cap"))))
    return (
        steps.withColumn(
            "refused", is_below_minimum | (is_absent & (col("if_absent") == "refuse"))
        )
        .withColumn("accepted", isnull("fault") & ~any_rejected)
        .withColumns(
            {
                "after": coalesce(after, "before"),
                "corrected": ~delta.eqNullSafe(col("delta")),
                "delta": delta,
            }
        )
    )


def _restrict_to_unresolved_steps(
    flagged_steps: DataFrame, step_fields: list[str]
) -> DataFrame:
    """Rebuild requests from their steps on unresolved accounts only.

    A rejection on any other account becomes the request's `fault`.
    """
    external_reject_code = when(col("refused") & isnull("in_knot"), col("code"))
    unresolved_step = when(col("in_knot"), struct("pos", *step_fields))
    return (
        flagged_steps.groupBy(*_REQUEST_KEY)
        .agg(
            F.max(coalesce("fault", external_reject_code)).alias("fault"),
            sort_array(collect_list(unresolved_step)).alias("steps"),
        )
        .filter(array_size("steps") > 0)
        .select("scope.*", "*")
    )


def _replay_components(
    requests: DataFrame, accounts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replay each connected component of accounts, linked by `requests`, as a separate scope."""
    if is_single_balance_scope(scope):
        return relay(requests, accounts, scope)
    nodes = transform(
        "steps", lambda step: xxhash64(*(step[name] for name in ACCOUNT_KEY[1:]))
    )
    keyed_requests = requests.withColumns(
        {"graph": to_json("scope"), "node": array_min(nodes)}
    )
    edges = keyed_requests.select(
        "graph", col("node").alias("low"), explode(nodes).alias("high")
    )
    components = connected_components(as_table(edges.filter("low < high").distinct()))
    component_id = coalesce("component", "node").alias("knot_no")
    labelled_requests = skew_safe_join(
        keyed_requests, components, ["graph", "node"]
    ).select(*requests.columns, component_id)
    return relay(as_table(labelled_requests), accounts, [*scope, "knot_no"])


def _merge_replayed_deltas(flagged_steps: DataFrame, replayed: DataFrame) -> DataFrame:
    """Overwrite the estimated deltas on unresolved accounts with the replayed ones."""
    exact_deltas = (
        replayed.filter(isnull("reject_code"))
        .select(*_REQUEST_KEY, inline(arrays_zip("steps", "before", "after")))
        .selectExpr(*_REQUEST_KEY, "steps.pos", "after - nvl(before, 0) AS exact_delta")
    )
    joined = flagged_steps.join(exact_deltas, [*_REQUEST_KEY, "pos"], "left")
    delta = expr("if(in_knot, exact_delta, delta)")
    return joined.withColumn("delta", delta).drop("in_knot", "exact_delta")


def _with_outcomes(keyed_requests: DataFrame, converged_steps: DataFrame) -> DataFrame:
    """Add `reject_code`, `before` and `after` to each request from its converged steps."""
    outcomes = converged_steps.groupBy(*_REQUEST_KEY).agg(
        min_by("code", when(col("refused"), col("pos"))).alias("refusal"),
        sort_array(collect_list(struct("pos", "before", "after"))).alias("done"),
    )
    return keyed_requests.join(outcomes, _REQUEST_KEY, "left").withColumns(
        {
            "reject_code": coalesce("refusal", "fault"),
            "before": coalesce("done.before", array()),
            "after": coalesce("done.after", array()),
        }
    )
