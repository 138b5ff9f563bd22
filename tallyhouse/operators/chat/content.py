"""Flatten typed message content: trade proposals, game actions and shared strategies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    explode,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.columns import size_or_zero
from tallyhouse.operators.chat.fields import is_proposal, only


def messages_by_content_type(messages: DataFrame, kind: str | None = None) -> DataFrame:
    """Flatten each message's content into columns. Fields of other content kinds are null."""
    fields_by_kind = {
        "propuesta_comercio": {
            "transport": col("content.proposal.transport"),
            "valid_turns": col("content.proposal.valid_turns"),
            "offered_count": size_or_zero("content.proposal.offered.qty"),
            "requested_count": size_or_zero("content.proposal.requested.qty"),
        },
        "accion_juego": {
            "action_kind": col("content.action.kind"),
            "building": col("content.action.building"),
            "detail": col("content.action.detail"),
            "total_cost": col("content.action.total_cost"),
        },
        "estrategia_compartida": {
            "turns": col("content.strategy.turns"),
            "notes": col("content.strategy.notes"),
            "goals": concat_ws(",", "content.strategy.goals"),
        },
    }
    content_kind = col("content.kind")
    content_cols = [
        when(content_kind == variant, value).alias(name)
        for variant, fields in fields_by_kind.items()
        for name, value in fields.items()
    ]
    flattened_df = messages.select(
        "message_id", "chat_id", content_kind.alias("content_kind"), *content_cols
    )
    return only(flattened_df, content_kind=kind)


def explode_proposal_items(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per offered or requested proposal item, with the message's `extra_cols`."""
    items_by_side = create_map(
        lit("offered"),
        col("content.proposal.offered"),
        lit("requested"),
        col("content.proposal.requested"),
    )
    item_no = (col("pos") + 1).cast("bigint").alias("item_no")
    return (
        messages.filter(is_proposal())
        .select(
            "message_id", *extra_cols, explode(items_by_side).alias("side", "items")
        )
        .select("*", posexplode("items"))
        .select("message_id", "side", item_no, *extra_cols, "col.*")
    )


def trade_proposal_items(messages: DataFrame) -> DataFrame:
    """Return one row per offered or requested proposal item, with its chat and sender."""
    return explode_proposal_items(messages, "chat_id", "sender")
