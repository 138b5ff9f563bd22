"""Every posting strategy matches a sequential reference implementation."""

from decimal import ROUND_HALF_UP, Decimal
from importlib import import_module
from random import Random

import pytest

from tallyhouse.plans import in_task, posting
from tallyhouse.plans.posting import passes
from tallyhouse.plans.skew import TASK_ROWS_SETTING
from tallyhouse.sources.schemas import BALANCE_KEY
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("fine_slices")

relaying = import_module("tallyhouse.plans.posting.replay")

GAMES = ["large", "a", "b"]
REQUEST_SCHEMA = """game_id string, seq bigint, fault string,
    wishes array<struct<item int, amount decimal(9,2), minimum decimal(9,2), if_absent string>>"""
ACCOUNT_SCHEMA = """game_id string, country_id bigint, book string, resource_no bigint,
    balance bigint, cap bigint"""


def generate_posting_case(seed, request_count, items, tight_share=0):
    """Generate random requests and accounts for three games.

    A `tight_share` fraction of the requests targets three extra, contended accounts whose
    balances stay near the required minimum.
    """
    rng = Random(seed)
    regular_items = range(items)
    contended_items = range(items, items + 3)

    def generate_step(item):
        amount = Decimal(rng.randint(-48, 32)) / 4
        return dict(
            item=item,
            amount=amount,
            minimum=-amount if item in contended_items else rng.choice([None, -amount]),
            if_absent=rng.choice(["open", "open", "skip", "refuse"]),
        )

    def sample_items():
        if rng.random() >= tight_share:
            return rng.sample(regular_items, rng.randint(0, 3))
        return rng.sample(contended_items, 2) + rng.sample(
            regular_items, int(rng.random() < 0.1)
        )

    def generate_balance_and_cap(item):
        balance_and_cap = rng.choice([None, -3, 5, 20, 60]), rng.choice(
            [None, 0, 30, 30]
        )
        return (5, None) if item in contended_items else balance_and_cap

    requests = [
        dict(
            game_id=rng.choices(GAMES, [18, 1, 1])[0],
            seq=seq,
            fault="FAULT" if rng.random() < 0.1 else None,
            wishes=[generate_step(item) for item in sample_items()],
        )
        for seq in range(request_count)
    ]
    return requests, {
        (game, item): generate_balance_and_cap(item)
        for game in GAMES
        for item in [*regular_items, *contended_items]
    }


def reference_post_requests(requests, accounts):
    balances = {key: balance for key, (balance, _) in accounts.items()}

    def should_reject(balance, minimum, if_absent, **_):
        below_minimum = minimum is not None and (balance or 0) < minimum
        return below_minimum or (balance is None and if_absent == "refuse")

    for request in requests:
        steps = {(request["game_id"], step["item"]): step for step in request["wishes"]}
        before = [balances[key] for key in steps]
        is_rejected = any(
            should_reject(balances[key], **step) for key, step in steps.items()
        )
        reject_code = "REFUSED" if is_rejected else request["fault"]
        for key, step in steps.items():
            balance, cap = balances[key], accounts[key][1]
            if reject_code is None and (
                balance is not None or step["if_absent"] == "open"
            ):
                total = int(
                    ((balance or 0) + step["amount"]).quantize(1, ROUND_HALF_UP)
                )
                balances[key] = (
                    total if balance is None or cap is None else min(total, cap)
                )
        after = [balances[key] for key in steps]
        yield dict(
            seq=request["seq"], reject_code=reject_code, before=before, after=after
        )


def assert_posting_matches_reference(spark, requests, accounts, scope=("game_id",)):
    step = posting.step(
        "w.item", "w.amount", "w.if_absent", country="1", minimum="w.minimum"
    )
    account_rows = [
        (game, 1, posting.STOCK, item, *balance_and_cap)
        for (game, item), balance_and_cap in accounts.items()
    ]
    posted_df = posting.post_in_order(
        spark.createDataFrame(requests, REQUEST_SCHEMA).selectExpr(
            "*",
            "1L AS country_id",
            "bigint(get(wishes, 0).item) AS resource_no",
            f"transform(wishes, w -> {step}) AS steps",
        ),
        spark.createDataFrame(account_rows, ACCOUNT_SCHEMA),
        scope,
    )
    expected = list(reference_post_requests(requests, accounts))
    assert_same_rows(posted_df.select(*expected[0]), expected)


@pytest.fixture
def route(monkeypatch):
    """Record each parallel pass and the number of requests in each `relay` call."""
    calls = []

    def spy_on(module, name, get_label):
        original = getattr(module, name)
        monkeypatch.setattr(
            module,
            name,
            lambda *args: calls.append(get_label(args[0])) or original(*args),
        )

    spy_on(passes, "_judge_again", lambda _: "pass")
    spy_on(passes, "relay", lambda requests_df: requests_df.count())
    return calls


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 10000])
def test_small_scopes_are_replayed_for_any_arrow_batch_size(
    spark, settings, route, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    assert_posting_matches_reference(
        spark, *generate_posting_case(batch_rows, request_count=300, items=6)
    )
    assert route == []


def test_large_low_contention_scope_converges_in_parallel_passes(
    spark, settings, route
):
    settings(TASK_ROWS_SETTING, 50)
    assert_posting_matches_reference(
        spark, *generate_posting_case(1, request_count=900, items=400)
    )
    assert set(route) == {"pass"}


def test_final_passes_reevaluate_only_affected_steps(spark, settings, monkeypatch):
    row_counts, with_history = [], passes.with_history

    def with_history_spy(steps, **options):
        row_counts.append(steps.rows().count())
        return with_history(steps, **options)

    monkeypatch.setattr(passes, "with_history", with_history_spy)
    settings(TASK_ROWS_SETTING, 50)
    assert_posting_matches_reference(
        spark, *generate_posting_case(7, request_count=400, items=200)
    )
    assert 0 < row_counts[-1] < row_counts[0] / 10


def test_large_scope_without_steps_preserves_fault_codes(spark, settings):
    settings(TASK_ROWS_SETTING, 10)
    requests, accounts = generate_posting_case(8, request_count=40, items=3)
    assert_posting_matches_reference(
        spark, [request | {"wishes": []} for request in requests], accounts
    )


def test_movements_preserve_request_order_for_any_seq(spark):
    seq_values = [None, -(2**63), -1, 0, 2**63 - 2, 2**63 - 1]
    rows = [(seq, [2 * i, 2 * i + 1]) for i, seq in enumerate(seq_values)]
    posted_df = spark.createDataFrame(
        rows, "seq bigint, after array<bigint>"
    ).selectExpr(
        "*",
        "'G' AS game_id",
        "1L AS country_id",
        "string(NULL) AS reject_code",
        "after AS before",
        f"array_repeat({posting.step('1', '1', repr('open'))}, 2) AS steps",
    )
    sorted_movements = sorted(
        (row.place, -row.after) for row in posting.movements(posted_df).collect()
    )
    assert [-after for _, after in sorted_movements] == list(range(12))


def test_large_scope_replays_only_contended_requests(spark, settings, route):
    settings(TASK_ROWS_SETTING, 400)
    assert_posting_matches_reference(
        spark,
        *generate_posting_case(4, request_count=2400, items=1000, tight_share=0.1),
    )
    replay_sizes = [size for size in route if size != "pass"]
    assert replay_sizes and max(replay_sizes) < 2400 / 4 and route[-1] == "pass"


def test_large_fully_contended_scope_is_replayed_between_passes(spark, settings, route):
    settings(TASK_ROWS_SETTING, 200)
    assert_posting_matches_reference(
        spark, *generate_posting_case(2, request_count=1000, items=3, tight_share=1)
    )
    assert route[0] == route[-1] == "pass" and set(route) != {"pass"}


def test_low_contention_scope_just_over_task_limit_is_not_replayed(
    spark, settings, route
):
    requests, accounts = generate_posting_case(3, request_count=300, items=150)
    settings(
        TASK_ROWS_SETTING,
        sum(request["game_id"] == "large" for request in requests) - 1,
    )
    assert_posting_matches_reference(spark, requests, accounts)
    assert set(route) == {"pass"}


def test_independent_components_are_replayed_in_parallel(spark, settings, monkeypatch):
    requests, accounts = generate_posting_case(
        5, request_count=900, items=3, tight_share=1
    )
    for request in requests:
        offset = 10 * (request["seq"] % 3)
        request["wishes"] = [
            step | {"item": step["item"] + offset} for step in request["wishes"][:2]
        ]
    accounts = {
        (game, item + offset): (5, None)
        for game, item in accounts
        for offset in (0, 10, 20)
    }
    max_group_sizes = []
    replay_chunk = relaying.replay

    def replay_spy(chunk_df, accounts_df, scope):
        max_group_sizes.append(
            max(size for *_, size in chunk_df.groupBy(*scope).count().collect())
        )
        return replay_chunk(chunk_df, accounts_df, scope)

    monkeypatch.setattr(relaying, "replay", replay_spy)
    settings(TASK_ROWS_SETTING, 700)
    assert_posting_matches_reference(spark, requests, accounts)
    assert max_group_sizes and max(max_group_sizes) <= 300


@pytest.mark.parametrize("task_rows", [10_000, 200])
def test_single_balance_scopes_avoid_python_replay_even_for_hot_keys(
    spark, settings, monkeypatch, task_rows
):
    settings(TASK_ROWS_SETTING, task_rows)
    monkeypatch.delattr(in_task, "replay")
    requests, accounts = generate_posting_case(
        6, request_count=1500, items=3, tight_share=0.2
    )
    single_step_requests = [
        row | {"wishes": row["wishes"][:1]} for row in requests if row["wishes"]
    ]
    assert_posting_matches_reference(spark, single_step_requests, accounts, BALANCE_KEY)
