"""Configurable game rule parameters."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod


@dataclass(frozen=True)
class Rules:
    """Game economy parameters. Operators accept an instance so that rule variants can be tested.

    Attributes:
        storage_factor: Storage capacity as a multiple of a resource's production limit.
        period: Number of rounds per period. Rounds divisible by this are checkpoint rounds.
        surcharge: Cost multiplier applied to each unpaid unit.
        pbn_quota: Units of each PBN resource due per period.
        pbn_grant: Units of each PBN resource granted per period.
        food_quota: Units of food due per period.
        energy_quota: Units of energy due per period.
        strikes: Number of consecutive checkpoint rounds in debt that eliminates a country.
        city_charges: Number of times a city is charged for each consumer good per checkpoint round.
        count_each_charge: Whether to update the debt counter after every charge instead of
            once per checkpoint round.
    """

    storage_factor: int = 3
    period: int = 10
    surcharge: Decimal = Decimal("1.5")
    pbn_quota: int = 2000
    pbn_grant: int = 10000
    food_quota: int = 5000
    energy_quota: int = 3000
    strikes: int = 3
    city_charges: int = 1
    count_each_charge: bool = False

    def at_checkpoint(self) -> Column:
        """Return a boolean column that is true when `round_no` is a checkpoint round."""
        return col("round_no") % self.period == 0

    def checkpoint_no(self) -> Column:
        """Return the checkpoint round that ends the period containing `round_no`."""
        round_no = col("round_no")
        return round_no + pmod(-round_no, lit(self.period))

    def storage_cap(self) -> Column:
        """Return the storage capacity derived from `production_limit`."""
        return col("production_limit") * self.storage_factor


STANDARD = Rules()
