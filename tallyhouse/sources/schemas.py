"""Schemas and join keys of the stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

State = Mapping[str, DataFrame]
"""Tables by name: a `Snapshot`, or a plain dict of DataFrames."""

# Country ids, round ids and resource numbers are scoped to their game.
GAME_KEY = ["game_id"]
COUNTRY_KEY = ["game_id", "country_id"]
RESOURCE_KEY = ["game_id", "resource_no"]
ROUND_KEY = ["game_id", "round_id"]
BALANCE_KEY = ["game_id", "country_id", "resource_no"]
TABLE_KEYS = {
    "games": GAME_KEY,
    "countries": COUNTRY_KEY,
    "game_resources": RESOURCE_KEY,
    "rounds": ROUND_KEY,
    "stock": BALANCE_KEY,
}

ARCHIVE_TABLE = "ledger_archive"
"""Table with the ledger's schema, holding entries that no future round close needs."""

# Id columns that increase monotonically across all games as rows are appended.
ID_COLUMNS = {
    "rounds": "round_id",
    "buildings": "building_id",
    "trades": "trade_id",
    "ledger": "entry_id",
    ARCHIVE_TABLE: "entry_id",
}

_LINES_TYPE = "array<struct<resource_no bigint, qty bigint>>"
_ITEMS_TYPE = """array<struct<
    resource_no bigint, name string, qty bigint, estimated_value bigint, transport string>>"""

CHAT_SCHEMA = """
    created_at timestamp,
    settings struct<
        allow_private boolean, moderated boolean, max_chars bigint, allow_emojis boolean>,
    participants array<struct<
        alias string, joined_at timestamp, active boolean,
        reports_received bigint, messages_sent bigint>>,
    stats struct<
        messages bigint, public_messages bigint, private_messages bigint,
        likes bigint, reports bigint, last_message_at timestamp>,
    schema_version string, updated_at timestamp"""

SCHEMAS = {
    "games": f"""
        game_id string, name string, created_at timestamp, current_turn bigint,
        chat struct<{CHAT_SCHEMA}>""",
    "countries": """
        game_id string, country_id bigint, name string, capital string, status string,
        debt_counter bigint, area_km2 bigint, city_blocks bigint,
        members array<struct<alias string, turn_order bigint, joined_at timestamp>>,
        achievements array<struct<
            achievement_no bigint, name string, description string, reward string,
            completed_at timestamp>>""",
    "game_resources": """
        game_id string, resource_no bigint, name string, kind string,
        production_limit bigint, base_output bigint""",
    "stock": "game_id string, country_id bigint, resource_no bigint, qty bigint",
    "rounds": """
        game_id string, round_id bigint, round_no bigint,
        started_at timestamp, ended_at timestamp""",
    "ledger": """
        entry_id bigint, game_id string, country_id bigint, resource_no bigint, round_id bigint,
        consumed bigint, produced bigint, debt bigint, suspended boolean, reduced boolean,
        note string, entry_kind string, building_id bigint, quota_resource_no bigint""",
    "asset_types": """
        type_id bigint, family string, name string, category string,
        capacity bigint, max_units bigint""",
    "buildings": f"""
        building_id bigint, game_id string, country_id bigint, type_id bigint,
        initial_costs {_LINES_TYPE}, upkeep_costs {_LINES_TYPE}, outputs {_LINES_TYPE}""",
    "trades": """
        trade_id bigint, game_id string, origin_id bigint, destination_id bigint,
        transport_id bigint, carrier_id bigint, traded_at timestamp, kind string,
        legs array<struct<side string, resource_no bigint, qty decimal(18,2), direction string>>""",
    "requests": """
        seq bigint, requested_at timestamp, kind string, game_id string, country_id bigint,
        type_id bigint, destination_id bigint, transport_id bigint, carrier_id bigint,
        give_resource_no bigint, give_qty decimal(18,2),
        take_resource_no bigint, take_qty decimal(18,2),
        achievement_no bigint, name string, description string, reward string""",
    "moves": """
        move_id bigint, game_id string, country_id bigint, resource_no bigint, round_id bigint,
        consumed bigint, produced bigint, suspended boolean, reduced boolean, note string""",
    "messages": f"""
        message_id string, chat_id string, ts timestamp, visibility string,
        sender string, recipient string,
        content struct<
            kind string, text string, emojis array<string>, original_hash string,
            proposal struct<
                offered {_ITEMS_TYPE}, requested {_ITEMS_TYPE}, transport string, valid_turns bigint>,
            action struct<kind string, building string, detail string, total_cost bigint>,
            strategy struct<goals array<string>, turns bigint, notes string>>,
        interactions struct<
            likes array<string>,
            reports array<struct<reporter string, reason string, ts timestamp>>>,
        status string,
        moderation struct<
            ts timestamp, moderator string, reason string, action string,
            sanction struct<kind string, mute_duration bigint>>""",
    "dump_lines": "line_id bigint, source string, body string",
}


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast `df` to the exact schema of `table`, filling missing columns with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({c.name if c.name in existing_columns else 'NULL'} AS {c.dataType.simpleString()})"
            f" AS {c.name}"
            for c in StructType.fromDDL(SCHEMAS[table])
        )
    )
