"""Pure-Python reference implementation that applies requests sequentially to verify the Spark jobs."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate


class ReferenceState:
    """The state of all games, stored in dicts and mutated in place by `apply`."""

    def __init__(self, tables):
        def index_by(table_name, *key_columns):
            return {
                tuple(row[column] for column in key_columns): row
                for row in tables[table_name]
            }

        stock = index_by("stock", "game_id", "country_id", "resource_no")
        self.stock = {key: row["qty"] for key, row in stock.items()}
        self.resources = index_by("game_resources", "game_id", "resource_no")
        self.countries = index_by("countries", "game_id", "country_id")
        self.transports = {
            row["type_id"]: row["capacity"]
            for row in tables["asset_types"]
            if row["family"] == "transport"
        }
        buildings = index_by("buildings", "game_id", "country_id", "type_id")
        self.sites = {key for key in buildings if None not in key}
        self.prices = {}
        for row in sorted(tables["buildings"], key=lambda row: row["building_id"]):
            if row["type_id"] is not None:
                self.prices.setdefault(
                    (row["game_id"], row["type_id"]), row["initial_costs"]
                )
        self.medals = {
            (*key, achievement["achievement_no"])
            for key, row in self.countries.items()
            for achievement in row["achievements"]
        }
        self.building_id = max(
            (row["building_id"] for row in tables["buildings"]), default=0
        )
        self.trade_id = max((row["trade_id"] for row in tables["trades"]), default=0)
        self.barter_counts = Counter()
        self.requests = index_by("requests", "seq")

    def apply(self, *kinds):
        """Apply all requests of the given kinds in `seq` order and return their outcomes."""
        requests = [
            row for _, row in sorted(self.requests.items()) if row["kind"] in kinds
        ]
        outcomes = []
        for row in requests:
            total_before = sum(self.stock.values())
            result = getattr(self, row["kind"])(**row)
            if isinstance(result, str):
                outcomes.append(row | {"reject_code": result})
            else:
                outcomes.append(
                    row
                    | result
                    | {"stock_change": sum(self.stock.values()) - total_before}
                )
        return outcomes

    def stock_rows(self):
        return [
            dict(game_id=game, country_id=country, resource_no=resource, qty=qty)
            for (game, country, resource), qty in self.stock.items()
        ]

    def add(self, key, amount):
        balance = int(
            Decimal(self.stock.get(key, 0) + amount).quantize(1, ROUND_HALF_UP)
        )
        resource = self.resources.get((key[0], key[2]))
        if resource and key in self.stock:
            balance = min(balance, 3 * resource["production_limit"])
        self.stock[key] = balance
        return balance

    def build(self, game_id, country_id, type_id, **_):
        costs = {
            (game_id, country_id, item["resource_no"]): item["qty"]
            for item in self.prices.get((game_id, type_id), [])
            if (game_id, item["resource_no"]) in self.resources
        }
        if not costs:
            return "NO_COSTS"
        if any(cost > self.stock.get(key, 0) for key, cost in costs.items()):
            return "CANNOT_AFFORD"
        if (game_id, country_id, type_id) in self.sites:
            return "DUPLICATE_BUILDING"
        if (game_id, country_id) not in self.countries:
            return "UNKNOWN_COUNTRY"
        self.sites.add((game_id, country_id, type_id))
        self.building_id += 1
        remaining = sum(
            self.add(key, -cost) for key, cost in costs.items() if key in self.stock
        )
        return dict(
            building_id=self.building_id, spent=sum(costs.values()), remaining=remaining
        )

    def barter(
        self, game_id, country_id, destination_id, carrier_id, give_qty, take_qty, **row
    ):
        give_resource = row["give_resource_no"]
        take_resource = row["take_resource_no"]
        capacity = self.transports.get(row["transport_id"])
        if give_qty is None or take_qty is None:
            return "MISSING_FIELD"
        if capacity is None:
            return "UNKNOWN_TRANSPORT"
        if give_qty + take_qty > capacity:
            return "LOAD_OVER_CAPACITY"
        if (
            self.stock.get((game_id, country_id, give_resource), float("-inf"))
            < give_qty
        ):
            return "ORIGIN_SHORT"
        if (
            self.stock.get((game_id, destination_id, take_resource), float("-inf"))
            < take_qty
        ):
            return "DESTINATION_SHORT"
        if country_id == destination_id:
            return "SAME_COUNTRY"
        if carrier_id is not None and (game_id, carrier_id) not in self.countries:
            return "UNKNOWN_CARRIER"
        if max(accumulate([give_qty, give_qty, take_qty, take_qty])) > capacity:
            return "CARGO_OVER_CAPACITY"
        if give_resource == take_resource:
            return "SAME_RESOURCE"
        updates = {
            "origin_give_balance": ((game_id, country_id, give_resource), -give_qty),
            "origin_take_balance": ((game_id, country_id, take_resource), take_qty),
            "destination_give_balance": (
                (game_id, destination_id, give_resource),
                give_qty,
            ),
            "destination_take_balance": (
                (game_id, destination_id, take_resource),
                -take_qty,
            ),
        }
        self.barter_counts.update(key for key, _ in updates.values())
        self.trade_id += 1
        return {"trade_id": self.trade_id} | {
            name: self.add(*update) for name, update in updates.items()
        }

    def award(
        self, game_id, country_id, achievement_no, name, description, reward, **_
    ):
        members = self.countries.get((game_id, country_id), {}).get("members", [])
        if (game_id, country_id, achievement_no) in self.medals:
            return "ALREADY_AWARDED"
        if len(members) != 1:
            return "SEVERAL_PLAYERS" if members else "NO_PLAYER"
        if not (reward or "").strip(" "):
            return "EMPTY_REWARD"
        if achievement_no is None or not name or not description:
            return "MISSING_FIELD"
        items = []
        for raw_item in reward.replace(" ", "").split(","):
            if ":" not in raw_item:
                continue
            if not re.fullmatch(r"\d{1,9}:-?\d{1,9}(\.\d\d?)?", raw_item, re.ASCII):
                return "BAD_REWARD_ITEM"
            resource, qty = raw_item.split(":")
            key = (game_id, country_id, int(resource))
            if key not in self.stock and (game_id, int(resource)) not in self.resources:
                return "UNKNOWN_RESOURCE"
            items.append((key, Decimal(qty)))
        self.medals.add((game_id, country_id, achievement_no))
        credited = sum(
            -self.stock.get(key, 0) + self.add(key, qty) for key, qty in items
        )
        return dict(alias=members[0]["alias"], credited=credited)
