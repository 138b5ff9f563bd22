"""Generate small random tables that satisfy only the declared key and required-column constraints.

All data is synthetic, including the chat messages and malformed dump lines. Values are drawn from
narrow ranges so that ties, boundary values, duplicates and orphaned foreign keys are all common.
"""

import json
from decimal import Decimal
from itertools import product
from random import Random

from tallyhouse.sources.dump_schema import TABLES
from tests.support import timestamp_at_minute

GAMES = ["HOT", "B", "Ñ", "d", "E"]
ALIASES = ["ana", "Ana", "bo", "ñu", "zed "]
COUNTRIES = range(1, 7)
RESOURCES = range(1, 6)


class RandomDataGenerator(Random):
    def maybe(self, value, probability=0.95):
        return value if self.random() < probability else None

    def pick(self, *options):
        return self.maybe(self.choice(options))

    def some(self, options, max_size):
        return self.sample(list(options), self.randint(0, max_size))

    def several(self, factory, max_size):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))], 0.9
        )

    def game(self):
        return self.pick(*["HOT"] * 6, "B", "B", "Ñ", "GONE")

    def country(self):
        return self.pick(1, 1, 1, 2, 2, 3, 3, 4, 5, 9)

    def resource(self):
        return self.pick(1, 1, *RESOURCES)

    def time(self):
        return self.maybe(timestamp_at_minute(self.randint(-20, 130) * 15))

    def quantity(self):
        return Decimal(self.randint(-12, 90)) / 4


def generate_dirty_tables(seed):
    rng = RandomDataGenerator(seed)
    return {
        "games": [_generate_game(rng, game) for game in GAMES],
        "countries": [
            _generate_country(rng, *key) for key in product(GAMES, COUNTRIES)
        ],
        "game_resources": [
            _generate_resource(rng, game, resource_no)
            for game in GAMES
            for resource_no in rng.sample(RESOURCES, 4)
        ],
        "stock": [
            dict(game_id=g, country_id=c, resource_no=r, qty=rng.randint(-10, 70))
            for g, c, r in product([*GAMES, "GONE"], [*COUNTRIES, 9], RESOURCES)
            if rng.random() < 0.75
        ],
        "rounds": [row for game in GAMES for row in _generate_rounds(rng, game)],
        "ledger": [
            _generate_ledger_entry(rng, 2**33 + i)
            for i in rng.sample(range(9000), 4000)
        ],
        "asset_types": [
            dict(type_id=1, family="building", category="produccion", capacity=0),
            dict(type_id=2, family="building", category="produccion", capacity=0),
            dict(type_id=3, family="building", category="urbano", capacity=0),
            dict(type_id=101, family="transport", capacity=30),
            dict(type_id=102, family="transport", capacity=500),
        ],
        "buildings": [_generate_building(rng, i) for i in rng.sample(range(500), 120)],
        "trades": [_generate_trade(rng, i) for i in rng.sample(range(900), 250)],
        "requests": [
            row
            for seq in rng.sample(range(2000), 500)
            for row in [_generate_request(rng, seq)] * rng.choice([1, 1, 1, 2])
        ],
        "messages": [_generate_message(rng, f"m{i}") for i in range(700)],
        "dump_lines": [
            _generate_dump_line(rng, i) for i in rng.sample(range(5000), 1500)
        ],
        "moves": [
            row
            for move_id in rng.sample(range(900), 300)
            for row in [_generate_ledger_entry(rng, None) | dict(move_id=move_id)]
            * rng.choice([1, 1, 2])
        ],
    }


def _generate_game(rng, game_id):
    def generate_participant():
        return dict(
            alias=rng.pick(*ALIASES), joined_at=rng.time(), active=rng.pick(True, False)
        )

    settings = dict(
        allow_private=rng.pick(True, False),
        max_chars=rng.pick(3, 10),
        allow_emojis=rng.pick(True, False),
    )
    chat = dict(
        created_at=rng.pick(timestamp_at_minute(0), timestamp_at_minute(1), None),
        settings=rng.maybe(settings),
        participants=rng.several(generate_participant, 8),
        stats=rng.maybe(dict(messages=0, last_message_at=rng.time())),
    )
    return dict(
        game_id=game_id,
        name="Partida",
        created_at=timestamp_at_minute(0),
        current_turn=rng.pick(39, 40, 50),
        chat=None if game_id == "Ñ" else chat,
    )


def _generate_country(rng, game_id, country_id):
    members = rng.sample(ALIASES, rng.choice([0, 1, 1, 1, 1, 2]))
    achievement = dict(
        name="n", description="d", reward="1:1", completed_at=timestamp_at_minute(0)
    )
    return dict(
        game_id=game_id,
        country_id=country_id,
        name="País",
        capital=f"C{country_id}",
        status=rng.choice(
            ["ACTIVO", "ACTIVO", "ACTIVO", "ELIMINADO", "ELIMINADO", "activo"]
        ),
        debt_counter=rng.randint(0, 3),
        area_km2=1,
        city_blocks=rng.maybe(rng.randint(0, 50), 0.8),
        members=[
            dict(alias=alias, turn_order=1, joined_at=timestamp_at_minute(0))
            for alias in members
        ],
        achievements=[
            dict(achievement_no=n, **achievement) for n in rng.some(range(1, 9), 2)
        ],
    )


def _generate_resource(rng, game_id, resource_no):
    return dict(
        game_id=game_id,
        resource_no=resource_no,
        name=rng.choice([" alimento", "Energía", "aliento energético", "álamo"]),
        kind=rng.pick("consumo", "consumo", "pbn", "construccion"),
        production_limit=rng.choice([0, 10, 20, 20, 5000]),
        base_output=rng.randint(-2, 15),
    )


def _generate_rounds(rng, game_id):
    round_numbers = [
        None,
        0,
        *rng.sample([10, 20, 30, 40], rng.randint(3, 4)),
        1,
        11,
        39,
        41,
        45,
    ]
    last_round_no = 50 if game_id == "HOT" else rng.choice([50, 51])
    for round_id, round_no in zip(
        rng.sample(range(1, 13), 12), [last_round_no, *round_numbers]
    ):
        is_open = round_no == last_round_no and game_id in GAMES[:3]
        yield dict(
            game_id=game_id,
            round_id=round_id,
            round_no=round_no,
            started_at=rng.maybe(timestamp_at_minute(rng.randint(0, 12) * 150)),
            ended_at=None if is_open else rng.time(),
        )


def _generate_ledger_entry(rng, entry_id):
    kind = rng.pick(
        "play", "play", "output", "grant", "audit", "charge", "charge", "expulsion"
    )
    return dict(
        entry_id=entry_id,
        game_id=rng.choice([rng.game(), rng.game(), rng.choice(GAMES)]),
        country_id=rng.country(),
        resource_no=rng.resource(),
        round_id=rng.pick(*range(1, 14)),
        consumed=rng.choice([0, 0, -3, 7, 21, 999, 2000]),
        produced=rng.choice([0, 0, -1, 10, 21, 999]),
        debt=rng.choice([0, 0, 0, 3, 8, -1]),
        suspended=rng.pick(True, False, None),
        note=rng.pick("nota", "", None),
        entry_kind=kind,
        building_id=rng.pick(*range(500)) if kind == "output" else None,
        quota_resource_no=rng.resource() if kind == "audit" else None,
    )


def _generate_building(rng, building_id):
    def generate_line_items():
        return [
            dict(resource_no=r, qty=rng.randint(-8, 30)) for r in rng.some(RESOURCES, 3)
        ]

    return dict(
        building_id=building_id,
        game_id=rng.game(),
        country_id=rng.country(),
        type_id=rng.pick(1, 2, *range(1, 12)),
        initial_costs=generate_line_items(),
        upkeep_costs=generate_line_items(),
        outputs=generate_line_items(),
    )


def _generate_trade(rng, trade_id):
    def generate_leg():
        return dict(
            side=rng.choice(["origin", "destination"] * 9 + ["carrier"]),
            resource_no=rng.choice(RESOURCES),
            qty=rng.quantity(),
            direction=rng.pick(*["ENVIO", "RECEPCION"] * 9, "envio"),
        )

    return dict(
        trade_id=trade_id,
        game_id=rng.game(),
        origin_id=rng.country(),
        destination_id=rng.country(),
        transport_id=rng.pick(101, 101, 102, 1),
        carrier_id=rng.country(),
        traded_at=rng.time(),
        kind=rng.pick("TRUEQUE", "TRUEQUE", "VENTA"),
        legs=[generate_leg() for _ in range(rng.randint(0, 6))],
    )


def _generate_request(rng, seq):
    def generate_reward_item():
        item = f"{rng.randint(1, 6)}: {rng.quantity()}"
        return rng.choice([item] * 14 + ["", "7", "1:x", "1:2:3", "2:1.234", "1:5\n"])

    fields_by_kind = {
        "build": dict(type_id=rng.pick(*range(1, 13))),
        "barter": dict(
            destination_id=rng.country(),
            transport_id=rng.pick(101, 102, 102, 102, 102, 1),
            carrier_id=rng.country(),
            give_resource_no=rng.resource(),
            give_qty=rng.maybe(rng.quantity()),
            take_resource_no=rng.resource(),
            take_qty=rng.maybe(rng.quantity()),
        ),
        "award": dict(
            achievement_no=rng.pick(*range(1, 9)),
            name=rng.pick(*["Logro"] * 15, ""),
            description=rng.pick("Hecho", " "),
            reward=rng.maybe(
                ",".join(generate_reward_item() for _ in range(rng.randint(0, 4)))
            ),
        ),
    }
    kind = rng.choice(["build", "barter", "barter", "barter", "award"])
    common_fields = dict(
        seq=seq,
        requested_at=timestamp_at_minute(0),
        game_id=rng.game(),
        country_id=rng.country(),
    )
    return dict(kind=kind, **common_fields, **fields_by_kind[kind])


def _generate_message(rng, message_id):
    def generate_alias():
        return rng.pick("ana", "bo", *ALIASES)

    def generate_item():
        return dict(
            resource_no=rng.resource(), qty=rng.pick(0, 5), estimated_value=rng.pick(9)
        )

    proposal = dict(
        offered=rng.several(generate_item, 3),
        requested=rng.several(generate_item, 3),
        valid_turns=rng.pick(0, 1, 3),
    )
    content = dict(
        kind=rng.pick(
            "texto",
            "accion_juego",
            "estrategia_compartida",
            *["propuesta_comercio"] * 3,
        ),
        text=rng.pick("", "hola", "👋👋👋", "un texto bastante largo"),
        emojis=rng.several(lambda: "👋", 1),
        proposal=rng.maybe(proposal),
        action=rng.maybe(dict(kind="construir", total_cost=5), 0.5),
        strategy=rng.maybe(
            dict(goals=rng.several(lambda: rng.choice(["a", ""]), 3)), 0.7
        ),
    )
    interactions = dict(
        likes=rng.several(generate_alias, 3),
        reports=rng.several(lambda: dict(reporter=generate_alias(), ts=rng.time()), 2),
    )
    moderation = dict(
        ts=rng.time(), sanction=rng.maybe(dict(mute_duration=rng.pick(0, 30, 900)))
    )
    return dict(
        message_id=message_id,
        chat_id=rng.game(),
        ts=rng.time(),
        visibility=rng.pick("publico", "privado", "privado", "Privado"),
        sender=generate_alias(),
        recipient=generate_alias(),
        content=rng.maybe(content),
        interactions=rng.maybe(interactions),
        status=rng.pick("activo", "moderado", "eliminado"),
        moderation=rng.maybe(moderation, 0.2),
    )


def _generate_dump_line(rng, line_id):
    source = rng.choice([*TABLES, "Stock", "messages", "messages", "messages", "chats"])
    date = rng.pick(
        *["2025-03-01T10:00:00Z", "2025-03-01T10:00:00.25+02:00"] * 4, "ayer"
    )
    if source == "messages":
        document = {
            "_id": {"$oid": rng.pick(*(f"m{i}" for i in range(680, 730)))},
            "timestamp": rng.maybe({"$date": date}),
            "contenido": {"texto": rng.pick('dijo "sí"', "a\nb")},
            "interacciones": {
                "denuncias": [{"timestamp": {"$date": date}}] * rng.randint(0, 2)
            },
        }
    elif source == "chats":
        document = {
            "_id": rng.pick(*GAMES),
            "fecha_creacion": rng.maybe({"$date": date}),
        }
    else:
        fields = TABLES.get(source, TABLES["stock"]).fields
        document = {
            f.name: _generate_dump_value(rng, f) for f in fields if rng.random() < 0.97
        }
    body = json.dumps(document, ensure_ascii=rng.random() < 0.5)
    malformed_body = rng.choice([body[:-1], body + "}", f"[{body}]", "", None, "null"])
    return dict(
        line_id=line_id,
        source=source,
        body=body if rng.random() < 0.95 else malformed_body,
    )


def _generate_dump_value(rng, field):
    if field.kind == "time":
        typical = ["2025-03-01", "2025-03-01 00:00:00", "2025-08-02 10:11:12"]
        edge_cases = ["2025-02-30"]
    elif field.kind in ("integer", "decimal"):
        typical = [1, 2, "2", 1.5, "01", 3]
        edge_cases = [-0.4, 99999.5, 12345678901.25, "1,5", 10**18, True]
    else:
        typical = list(field.allowed or ["a", "b", "A"])
        edge_cases = ["ñ" * 26, " ", 7, "x" * 501]
    return rng.choice(typical if rng.random() < 0.95 else [*edge_cases, "", None])
