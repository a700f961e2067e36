"""Cleaning rules that filter out voided, test and faulty meter records."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from curbline.functions.clock import within_days
from curbline.schemas import DROPOFF_TIME, PICKUP_TIME, UNKNOWN_ZONE


@dataclass(frozen=True)
class CleaningRules:
    """Thresholds for a valid trip. The date range is inclusive."""

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2024, 9, 30)
    min_passengers: int = 1
    # Initial meter charge; a valid trip's fare must exceed it.
    starting_fare: float = 3.0
    unknown_zone: int = UNKNOWN_ZONE

    def __post_init__(self) -> None:
        if self.first_day > self.last_day:
            raise ValueError(
                f"The date range {self.first_day}..{self.last_day} is empty."
            )

    def conditions(self) -> dict[str, Column]:
        """Return the predicates a trip must satisfy, keyed by rule name. A null result fails."""
        date_range = (self.first_day, self.last_day)
        return {
            "date_range": within_days(PICKUP_TIME, *date_range)
            & within_days(DROPOFF_TIME, *date_range),
            "flag": col("store_and_fwd_flag").isNotNull(),
            "passengers": col("passenger_count") >= self.min_passengers,
            "total": col("total_amount") > 0,
            "fare": col("fare_amount") > self.starting_fare,
            "distance": col("trip_distance") > 0,
            "pickup_zone": col("pulocationid") != self.unknown_zone,
            "dropoff_zone": col("dolocationid") != self.unknown_zone,
        }


DEFAULT_RULES = CleaningRules()


def clean_trips(trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return trips that pass every rule. Trips have no unique ID, so they are not deduplicated."""
    return trips.filter(reduce(and_, rules.conditions().values()))
