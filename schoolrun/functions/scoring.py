"""The disruption score used to rank bus companies."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from schoolrun.functions.incidents import (
    LONG_DELAY_MIN,
    MECHANICAL,
    TRAFFIC,
    has_long_delay,
)

CAUSES = ("mechanical", "traffic", "other")
POINTS_PER_UNIT = 10


@dataclass(frozen=True)
class ScoreRule:
    """Points per incident for each cause. A delay of over ``long_over`` minutes counts twice.

    A point is a tenth of a score unit. Integer points sum exactly in any order, so rankings
    and thresholds are unaffected by floating-point error.
    """

    mechanical: int = 5
    traffic: int = 3
    other: int = 2
    long_over: int = LONG_DELAY_MIN

    def __post_init__(self) -> None:
        if self.least_points < 1:
            raise ValueError("every cause must earn at least one point")

    @property
    def least_points(self) -> int:
        """The minimum number of points per incident."""
        return min(self.mechanical, self.traffic, self.other)

    def cause_counts(self) -> dict[str, Column]:
        """Return an incident's contribution to each cause count."""
        return counts_by_cause(when(has_long_delay(self.long_over), 2).otherwise(1))

    def incident_points(self) -> Column:
        """Compute the points for a single incident."""
        return self._weigh(**self.cause_counts())

    def points(self) -> Column:
        """Compute total points from the three cause count columns."""
        return self._weigh(*map(col, CAUSES))

    def printed_score(self) -> Column:
        """Format the score for text reports. Sums doubles, so 0.6000000000000001 can occur."""
        return (
            col("mechanical") * (self.mechanical / POINTS_PER_UNIT)
            + col("traffic") * (self.traffic / POINTS_PER_UNIT)
            + col("other") * (self.other / POINTS_PER_UNIT)
        ).cast("string")

    def _weigh(self, mechanical: Column, traffic: Column, other: Column) -> Column:
        return (
            mechanical * self.mechanical + traffic * self.traffic + other * self.other
        )


STANDARD_RULE = ScoreRule()


def counts_by_cause(count: Column) -> dict[str, Column]:
    """Assign ``count`` to the cause matching the row's reason and 0 to the other two."""
    reason = col("reason")
    return {
        "mechanical": when(reason == MECHANICAL, count).otherwise(0),
        "traffic": when(reason == TRAFFIC, count).otherwise(0),
        "other": when(reason.isin(MECHANICAL, TRAFFIC), 0).otherwise(count),
    }


def points_to_score(points: Column) -> Column:
    """Convert integer points to a score."""
    return points / POINTS_PER_UNIT
