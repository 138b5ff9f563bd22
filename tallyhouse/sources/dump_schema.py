"""Declared schemas of the 19 economy tables in a raw dump."""

from dataclasses import dataclass, field

NOW = "now"
"""Sentinel default for time columns, resolved to the as-of time of the load."""


@dataclass(frozen=True)
class Field:
    """A column definition.

    Attributes:
        name: The column name, which is also the field name in a dump line.
        kind: One of text, flag (the strings S and N), integer, decimal (scale 2) or time.
        size: The maximum UTF-8 bytes for text, or digits before the decimal point for numbers.
        required: Whether the column is non-nullable. Primary key columns are always required.
        default: The value to use when the column is omitted.
        allowed: The allowed values, if the column is restricted to a fixed set.
    """

    name: str
    kind: str
    size: int | None = None
    required: bool = False
    default: str | None = None
    allowed: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        fields: The column definitions.
        primary_key: The primary key columns.
        parents: Maps the first column of each foreign key to the table it references. The key's
            other columns have the same names as the rest of the parent's primary key.
        unique_key: The columns of an additional unique constraint.
    """

    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    parents: dict[str, str] = field(default_factory=dict)
    unique_key: tuple[str, ...] = ()

    def foreign_key(self, column: str) -> tuple[str, ...]:
        """Return all columns of the foreign key that starts with `column`."""
        return (column, *TABLES[self.parents[column]].primary_key[1:])

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting from this table."""
        return max(
            (TABLES[parent].depth + 1 for parent in self.parents.values()), default=0
        )


def _code_field(name: str) -> Field:
    return Field(name, "integer", 5)


def _amount(name: str) -> Field:
    return Field(name, "integer", 10, required=True, default="0")


_ALIAS_FIELD = Field("alias", "text", 50)
_GAME_ID_FIELD = Field("game_id", "text", 80)
_COUNTRY_ID_FIELD = _code_field("country_id")
_RESOURCE_NO_FIELD = _code_field("resource_no")
_NAME_FIELD = Field("name", "text", 100, required=True)
_DESCRIPTION_FIELD = Field("description", "text", 500, required=True)

_BUILDING_LINES_TABLE = Table(
    (
        Field("building_id", "integer"),
        _RESOURCE_NO_FIELD,
        _COUNTRY_ID_FIELD,
        _GAME_ID_FIELD,
        _amount("qty"),
    ),
    primary_key=("building_id", "resource_no", "country_id", "game_id"),
    parents={"building_id": "buildings", "resource_no": "stock"},
)

TABLES = {
    "users": Table(
        (
            _ALIAS_FIELD,
            _NAME_FIELD,
            Field("email", "text", 100, required=True),
            Field("registered_at", "time", required=True, default=NOW),
            Field("nationality", "text", 100, required=True),
            Field("phone", "text", 50),
            Field("gender", "text", 50),
            Field("password_hash", "text", 100),
        ),
        primary_key=("alias",),
        unique_key=("email",),
    ),
    "players": Table(
        (_ALIAS_FIELD,), primary_key=("alias",), parents={"alias": "users"}
    ),
    "admins": Table(
        (_ALIAS_FIELD,), primary_key=("alias",), parents={"alias": "users"}
    ),
    "games": Table(
        (
            _GAME_ID_FIELD,
            Field("created_at", "time", required=True, default=NOW),
            Field("current_turn", "integer", 2),
            Field("name", "text", 50, required=True),
        ),
        primary_key=("game_id",),
    ),
    "countries": Table(
        (
            _COUNTRY_ID_FIELD,
            Field("debt_counter", "integer", 1, required=True),
            Field("status", "text", 100, required=True),
            _GAME_ID_FIELD,
            _NAME_FIELD,
            Field("capital", "text", 100, required=True),
            _amount("area_km2"),
            Field("city_blocks", "integer", default="0"),
        ),
        primary_key=("country_id", "game_id"),
        parents={"game_id": "games"},
        unique_key=("capital", "game_id"),
    ),
    "memberships": Table(
        (
            _ALIAS_FIELD,
            _GAME_ID_FIELD,
            Field("turn_order", "integer", 2, required=True, default="0"),
            Field("joined_at", "time", required=True, default=NOW),
            Field("country_id", "integer", 5, required=True),
        ),
        primary_key=("alias", "game_id"),
        parents={"alias": "players", "game_id": "games", "country_id": "countries"},
    ),
    "achievements": Table(
        (
            _code_field("achievement_no"),
            _COUNTRY_ID_FIELD,
            _GAME_ID_FIELD,
            _NAME_FIELD,
            _DESCRIPTION_FIELD,
            Field("reward", "text", 200, required=True, default="0"),
            Field("completed_at", "time", required=True),
        ),
        primary_key=("achievement_no", "country_id", "game_id"),
        parents={"country_id": "countries"},
    ),
    "catalog": Table(
        (
            _RESOURCE_NO_FIELD,
            _GAME_ID_FIELD,
            _NAME_FIELD,
            Field("kind", "text", 20, allowed=("consumo", "construccion", "pbn")),
            _amount("production_limit"),
            _amount("base_output"),
        ),
        primary_key=("resource_no", "game_id"),
        parents={"game_id": "games"},
    ),
    "stock": Table(
        (_RESOURCE_NO_FIELD, _COUNTRY_ID_FIELD, _GAME_ID_FIELD, _amount("qty")),
        primary_key=("resource_no", "country_id", "game_id"),
        parents={"resource_no": "catalog", "country_id": "countries"},
    ),
    "rounds": Table(
        (
            _code_field("round_id"),
            _GAME_ID_FIELD,
            Field("round_no", "integer", 2, default="0"),
            Field("started_at", "time", default=NOW),
            Field("ended_at", "time"),
        ),
        primary_key=("round_id", "game_id"),
        parents={"game_id": "games"},
        unique_key=("round_no", "game_id"),
    ),
    "ledger": Table(
        (
            Field("entry_id", "integer"),
            _RESOURCE_NO_FIELD,
            _COUNTRY_ID_FIELD,
            _GAME_ID_FIELD,
            _code_field("round_id"),
            _amount("consumed"),
            _amount("produced"),
            _amount("debt"),
            Field("suspended", "flag", 1, allowed=("S", "N")),
            Field("reduced", "flag", 1, allowed=("S", "N")),
            Field("note", "text", 500),
        ),
        primary_key=("entry_id",),
        parents={"resource_no": "stock", "round_id": "rounds"},
    ),
    "transports": Table(
        (
            _code_field("transport_id"),
            Field("kind", "text", 20, allowed=("barco", "tren", "avion")),
            _amount("capacity"),
        ),
        primary_key=("transport_id",),
    ),
    "trades": Table(
        (
            Field("trade_id", "integer"),
            _GAME_ID_FIELD,
            _code_field("origin_id"),
            _code_field("destination_id"),
            _code_field("transport_id"),
            _code_field("carrier_id"),
            Field("traded_at", "time", default=NOW),
            Field("kind", "text", 20, allowed=("COMPRA", "VENTA", "TRUEQUE")),
        ),
        primary_key=("trade_id",),
        parents={
            "game_id": "games",
            "origin_id": "countries",
            "destination_id": "countries",
            "transport_id": "transports",
            "carrier_id": "countries",
        },
    ),
    "trade_legs": Table(
        (
            Field("trade_id", "integer"),
            _RESOURCE_NO_FIELD,
            _COUNTRY_ID_FIELD,
            _GAME_ID_FIELD,
            Field("qty", "decimal", 8, required=True, default="0"),
            Field("direction", "text", 20, allowed=("ENVIO", "RECEPCION")),
        ),
        primary_key=("trade_id", "resource_no", "country_id", "game_id"),
        parents={"trade_id": "trades", "resource_no": "stock"},
    ),
    "building_types": Table(
        (
            _code_field("type_id"),
            _NAME_FIELD,
            _DESCRIPTION_FIELD,
            Field(
                "category",
                "text",
                50,
                allowed=("transporte", "produccion", "fabrica", "urbano"),
            ),
            Field("max_units", "integer", 10),
        ),
        primary_key=("type_id",),
    ),
    "buildings": Table(
        (
            Field("building_id", "integer"),
            _COUNTRY_ID_FIELD,
            _GAME_ID_FIELD,
            _code_field("type_id"),
        ),
        primary_key=("building_id",),
        parents={"country_id": "countries", "type_id": "building_types"},
    ),
    "initial_costs": _BUILDING_LINES_TABLE,
    "upkeep_costs": _BUILDING_LINES_TABLE,
    "building_outputs": _BUILDING_LINES_TABLE,
}

# Foreign keys with ON DELETE CASCADE semantics, listed per table by their first column.
CASCADES = {
    "players": ("alias",),
    "admins": ("alias",),
    "countries": ("game_id",),
    "memberships": ("alias", "game_id"),
    "achievements": ("country_id",),
    "catalog": ("game_id",),
    "stock": ("resource_no", "country_id"),
    "rounds": ("game_id",),
    "ledger": ("resource_no", "round_id"),
    "buildings": ("country_id",),
}
