"""Tests for the error bounds of approximate queries and model quality on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tallyhouse import Snapshot
from tallyhouse.models import debt_risk, proposal_value, report_risk, segments
from tallyhouse.queries import chat, insights
from tallyhouse.queries.insights import TRAINING_CUTOFF
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    timestamp_at_minute,
    create_state,
    values,
)


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_approx_active_senders_are_within_five_percent(spark, large):
    exact = run_duckdb_query(
        large,
        """SELECT ts::DATE AS day, count(*) AS messages, list(DISTINCT sender) AS senders
        FROM messages WHERE ts IS NOT NULL AND sender IS NOT NULL GROUP BY ALL""",
    )
    senders = {row["day"]: row["senders"] for row in exact}
    estimates = collect_rows(chat.approx_active_senders(spark, large))
    assert {row["day"]: row["message_count"] for row in estimates} == {
        row["day"]: row["messages"] for row in exact
    }
    for row in estimates:
        weekly_senders = {
            s for lag in range(7) for s in senders.get(row["day"] - timedelta(lag), [])
        }
        assert row["daily_senders"] == pytest.approx(len(senders[row["day"]]), rel=0.05)
        assert row["weekly_senders"] == pytest.approx(len(weekly_senders), rel=0.05)


def test_heavy_hitters_are_detected_at_high_sender_cardinality(spark):
    messages = spark.range(200_000).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id % 3 = 0 THEN 'hot'
        WHEN id % 260 = 1 THEN 'too light' ELSE string(id) END AS sender"""
    )
    exact = dict(messages.groupBy("sender").count().where("count > 1").collect())
    estimates = collect_rows(chat.activity.approx_heavy_senders(messages))
    assert {row["sender"] for row in estimates} == {"hot", "just heavy"}
    for row in estimates:
        assert row["total_messages"] == 200_000
        assert row["estimated_messages"] == pytest.approx(exact[row["sender"]], abs=200)


def test_approx_quantiles_are_within_rank_error_bound(spark, large):
    exact = run_duckdb_query(
        large,
        """SELECT kind, measure, list(value) AS amounts
        FROM (UNPIVOT ledger ON consumed, produced, debt INTO NAME measure VALUE value)
        JOIN game_resources USING (game_id, resource_no)
        WHERE value > 0 AND kind IS NOT NULL GROUP BY ALL""",
    )
    groups = {(row["kind"], row["measure"]): np.array(row["amounts"]) for row in exact}
    estimates = collect_rows(insights.approx_ledger_quantiles(spark, large))
    assert len(estimates) == len(groups)
    for row in estimates:
        amounts = groups[row["resource_kind"], row["measure"]]
        assert (row["value_count"], row["max_value"]) == (len(amounts), amounts.max())
        for quantile, estimate in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert estimate in amounts
            assert (amounts < estimate).mean() <= quantile + 0.005
            assert (amounts <= estimate).mean() >= quantile - 0.005


@pytest.mark.parametrize("tables", ["sample", "large"])
@pytest.mark.parametrize(
    "query, outcome, least_area",
    [
        (insights.report_risk_model, "reported", 0.8),
        (insights.debt_risk_model, "in_debt", 0.72),
    ],
)
def test_risk_models_meet_min_auc_on_holdout(
    spark, request, tables, query, outcome, least_area
):
    scored = query(spark, request.getfixturevalue(tables)).toArrow().to_pandas()
    assert scored["risk"].between(0, 1).all()
    assert compute_roc_auc(scored[outcome], scored["risk"]) >= least_area
    assert scored["risk"].mean() == pytest.approx(scored[outcome].mean(), rel=0.3)


def test_report_risk_has_no_target_leakage(spark, sample, tmp_path):
    messages = Snapshot.open(spark, sample)["messages"]
    model_path = str(tmp_path / "model")
    report_risk.train(messages, TRAINING_CUTOFF, model_path)
    masked_columns = {
        name: lit(None).cast(messages.schema[name].dataType)
        for name in ("interactions", "status", "moderation")
    }
    assert_same_rows(
        report_risk.score(messages, TRAINING_CUTOFF, model_path).drop("reported"),
        report_risk.score(
            messages.withColumns(masked_columns), TRAINING_CUTOFF, model_path
        ).drop("reported"),
    )


def test_debt_risk_features_use_only_earlier_rounds(spark, sample):
    state = dict(Snapshot.open(spark, sample))
    prior_rounds = state["rounds"].where("round_no < 30")
    prior_state = state | {
        "ledger": state["ledger"].join(
            prior_rounds, ["game_id", "round_id"], "left_semi"
        )
    }
    full_history_features, point_in_time_features = (
        collect_rows(
            debt_risk.build_examples(tables).where("round_no = 30").drop("label")
        )
        for tables in (state, prior_state)
    )
    assert full_history_features
    assert_same_rows(full_history_features, point_in_time_features)


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_predicted_proposal_values_are_close_to_holdout_estimates(
    spark, request, tables
):
    scored = insights.proposal_value_model(spark, request.getfixturevalue(tables))
    scored = scored.toArrow().to_pandas()
    assert (
        np.isfinite(scored["predicted_value"]).all()
        and (scored["predicted_value"] >= 0).all()
    )
    labeled = scored[scored["estimated_value"] > 0]
    assert (
        labeled["predicted_value"] / labeled["estimated_value"] - 1
    ).abs().median() <= 0.25


def test_unseen_resources_fall_back_to_global_price(spark, tmp_path):
    def make_proposal(minute, *items):
        """Build a synthetic trade proposal message."""
        content = dict(kind="propuesta_comercio", proposal=dict(offered=items))
        return dict(
            message_id=str(minute), ts=timestamp_at_minute(minute), content=content
        )

    wood = dict(resource_no=1, name="madera", qty=10, estimated_value=20)
    iron = dict(resource_no=2, name="hierro", qty=1, estimated_value=9)
    holdout = make_proposal(
        1, None, dict(name=" Hierro", qty=2), dict(resource_no=7, qty=3), dict(qty=0)
    )
    messages = create_state(
        spark, messages=[make_proposal(0, *[wood] * 6, *[iron] * 5), holdout]
    )["messages"]
    proposal_value.train(messages, timestamp_at_minute(1), str(tmp_path / "model"))
    scored = proposal_value.score(
        messages, timestamp_at_minute(1), str(tmp_path / "model")
    )
    assert values(scored, "item_no", "predicted_value") == [(2, 18.0), (3, 6.0)]


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_segments_meet_min_explained_variance(spark, request, tables):
    players = (
        insights.player_segments(spark, request.getfixturevalue(tables))
        .toArrow()
        .to_pandas()
    )
    features = players.filter(like="share").assign(
        volume=np.log(players["message_count"])
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(players["segment"]).transform("mean")
    assert set(players["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.6 * (features**2).sum().sum()


def test_players_with_identical_features_share_a_segment(spark):
    rows = [dict(message_id=alias, sender=alias) for alias in "abc"]
    result = segments.player_segments(create_state(spark, messages=rows)["messages"])
    assert values(result, "private_share", "segment") == [(0.0, 0)] * 3
