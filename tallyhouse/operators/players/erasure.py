"""Erasure of player data from the live game and chat tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from tallyhouse.functions.columns import size_or_zero
from tallyhouse.plans.scratch import as_table
from tallyhouse.session import run_concurrently
from tallyhouse.sources.schemas import COUNTRY_KEY, GAME_KEY, State
from tallyhouse.sources.snapshots import Changes


def closed_accounts(games: DataFrame) -> DataFrame:
    """Return each `alias` that is inactive in every chat listing it. A null flag is not inactive."""
    return (
        games.select(inline("chat.participants"))
        .filter(isnotnull("alias"))
        .groupBy("alias")
        .agg(expr("bool_and(active IS FALSE) AS is_closed"))
        .filter("is_closed")
        .select("alias")
    )


def erase_players(state: State, aliases: DataFrame) -> Changes:
    """Remove all references to each `alias` from the games, countries and messages tables.

    Messages sent by these players are deleted. Their aliases are removed from the participants,
    members, likes and reports arrays, preserving order, and set to null as recipient or moderator.
    Free text and stored counters are unchanged. Aliases are matched exactly.

    The `erasures` report lists each affected row with its `outcome`, the number of references to
    erased players (`erased_count`), and the number of remaining references to others (`kept_count`).
    """
    aliases = as_table(aliases.select("alias").distinct())
    lookup_tasks = [
        partial(spec.affected, state[name], aliases)
        for name, spec in _ERASURE_SPECS.items()
    ]
    updated_tables, outcomes = {}, []
    for name, affected_keys in zip(
        _ERASURE_SPECS, run_concurrently(aliases.sparkSession, lookup_tasks)
    ):
        spec, df = _ERASURE_SPECS[name], state[name]
        redacted_df = spec.erased(df.join(affected_keys, spec.key, "left"))
        updated_tables[name] = redacted_df.filter("outcome = 'rewritten'").select(
            df.columns
        )
        changed_df = spec.erased(df.join(affected_keys, spec.key))
        outcomes.append(changed_df.withColumn("table_name", lit(name)))
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), outcomes
    ).select(
        "table_name",
        coalesce("game_id", "chat_id").alias("game_id"),
        *("country_id", "message_id", "outcome", "erased_count", "kept_count"),
    )
    return Changes(replace=updated_tables, reports={"erasures": report})


@dataclass(frozen=True)
class _ErasureSpec:
    """Describes where a table references players and how to redact those references.

    Attributes:
        key: The table's key columns.
        lists: SQL expressions, each evaluating to an array of referenced aliases.
        rewrite: Returns the redacted column expressions, which read the aliases to erase from the
            `erased` column.
        author: Optional column holding the row's author. The row is deleted if its author is erased.
    """

    key: list[str]
    lists: list[str]
    rewrite: Callable[[], dict[str, Column]]
    author: str | None = None

    def affected(self, df: DataFrame, aliases: DataFrame) -> DataFrame:
        """Return the key and matched aliases of each row referencing `aliases`. Reads no free text."""
        return as_table(
            df.select(*self.key, explode(self._all()).alias("alias"))
            .join(aliases, "alias", "left_semi")
            .groupBy(*self.key)
            .agg(collect_set("alias").alias("erased"), count("*").alias("erased_count"))
        )

    def erased(self, df: DataFrame) -> DataFrame:
        """Redact each row's `erased` aliases and add the `outcome` and `kept_count` columns."""
        is_deleted = _is_erased(col(self.author)) if self.author else lit(False)
        return df.withColumns(self.rewrite()).withColumns(
            {
                "outcome": when(is_deleted, "deleted").otherwise("rewritten"),
                "kept_count": when(is_deleted, 0).otherwise(size_or_zero(self._all())),
            }
        )

    def _all(self) -> Column:
        return array_compact(
            concat(*(expr(f"nvl({array_sql}, array())") for array_sql in self.lists))
        )


def _is_erased(alias: Column) -> Column:
    return array_contains("erased", alias).eqNullSafe(True)


def _filter_out_erased(array_column: str, field: str | None = None) -> Column:
    return F.filter(
        array_column, lambda element: ~_is_erased(element[field] if field else element)
    )


def _nullify_if_erased(alias_column: str) -> Column:
    return when(~_is_erased(col(alias_column)), col(alias_column))


def _redact_game() -> dict[str, Column]:
    return {
        "chat": col("chat").withField(
            "participants", _filter_out_erased("chat.participants", "alias")
        )
    }


def _redact_country() -> dict[str, Column]:
    return {"members": _filter_out_erased("members", "alias")}


def _redact_message() -> dict[str, Column]:
    interactions = col("interactions").withField(
        "likes", _filter_out_erased("interactions.likes")
    )
    reports = _filter_out_erased("interactions.reports", "reporter")
    return {
        "recipient": _nullify_if_erased("recipient"),
        "interactions": interactions.withField("reports", reports),
        "moderation": col("moderation").withField(
            "moderator", _nullify_if_erased("moderation.moderator")
        ),
    }


_ERASURE_SPECS = {
    "games": _ErasureSpec(GAME_KEY, ["chat.participants.alias"], _redact_game),
    "countries": _ErasureSpec(COUNTRY_KEY, ["members.alias"], _redact_country),
    "messages": _ErasureSpec(
        ["message_id"],
        [
            "array(sender, recipient, moderation.moderator)",
            "interactions.likes",
            "interactions.reports.reporter",
        ],
        _redact_message,
        author="sender",
    ),
}
