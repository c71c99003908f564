"""The three standard reports, each defined once for batch, streaming and instrumented runs.

Every mode uses the same stages: filter the incidents, sum the measures per window and key, derive
results from the totals, and format each window's results as one line.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    desc,
    lit,
    when,
)

from schoolrun.functions.incidents import (
    has_borough,
    has_company,
    has_valid_delay,
    in_service_hours,
    indicator,
)
from schoolrun.functions.scoring import STANDARD_RULE, ScoreRule, points_to_score
from schoolrun.functions.times import DAILY, WEEKLY, WINDOW_SIZES, window_label
from schoolrun.operators.ranking import top_k
from schoolrun.operators.windows import WINDOW_KEYS, collect_entries, window_totals


class Report(ABC):
    """Base class for reports computed per tumbling window."""

    query_no: ClassVar[int]
    key: ClassVar[str]
    sizes: ClassVar[tuple[int, ...]]
    inputs: ClassVar[tuple[str, ...]]
    outputs: ClassVar[tuple[str, ...]]

    @abstractmethod
    def usable(self) -> Column:
        """Return whether the incident has the values the report requires."""

    @abstractmethod
    def measures(self) -> dict[str, Column]:
        """Return the per-incident expressions to sum for each key."""

    @abstractmethod
    def _entries(self, totals: DataFrame) -> DataFrame:
        """Compute each window's ``outputs``, with each row's formatted text in ``printed``."""

    def counted(self) -> Column:
        """Return whether the incident is included in the report."""
        return self.usable() & in_service_hours()

    def totals(
        self, incidents: DataFrame, sizes: Sequence[int] | None = None
    ) -> DataFrame:
        """Sum the measures of eligible incidents per window and key."""
        eligible = incidents.filter(self.counted())
        return window_totals(eligible, [self.key], sizes or self.sizes, self.measures())

    def figures(self) -> dict[str, Column]:
        """Return the metrics derived from a single key's totals."""
        return {}

    def results(self, totals: DataFrame) -> DataFrame:
        """Return the report results as typed rows."""
        return self._entries(totals).select(*WINDOW_KEYS, *self.outputs)

    def windows(self, totals: DataFrame) -> DataFrame:
        """Return one row per window, with results in ``entries`` and formatted text in ``line``."""
        collected = collect_entries(
            self._entries(totals), WINDOW_KEYS, [*self.outputs, "printed"]
        )
        return collected.withColumn("line", concat(window_label(), self.body()))

    def body(self) -> Column:
        """Format the part of the output line that follows the window label."""
        return concat(lit(", "), array_join("entries.printed", ", "))

    def latency_line(self, latency_ms: Column) -> Column:
        """Format a window's output line for an instrumented run."""
        return concat(window_label(), lit(";"), latency_ms.cast("string"))

    def name(self, window_hours: int) -> str:
        """Return the output name for a window size."""
        return f"query{self.query_no}_{window_hours}"

    def file_name(self, window_hours: int) -> str:
        """Return the text file name for a window size."""
        return f"{self.name(window_hours)}.txt"


@dataclass(frozen=True)
class BoroughDelay(Report):
    """The average delay per borough, sorted by borough name."""

    query_no = 1
    key = "borough"
    sizes = WINDOW_SIZES
    inputs = ("occurred_at", "slot", "borough", "delay_min")
    outputs = ("borough", "incidents", "avg_delay_min")

    def usable(self) -> Column:
        return has_valid_delay() & has_borough()

    def measures(self) -> dict[str, Column]:
        return {"incidents": lit(1), "delay_sum": col("delay_min")}

    def figures(self) -> dict[str, Column]:
        return {"avg_delay_min": col("delay_sum") / col("incidents")}

    def _entries(self, totals: DataFrame) -> DataFrame:
        entry_text = concat_ws(", ", "borough", col("avg_delay_min").cast("string"))
        return totals.withColumns(self.figures()).withColumn("printed", entry_text)

    def latency_line(self, latency_ms: Column) -> Column:
        return concat(window_label(), lit("; "), latency_ms.cast("string"))


@dataclass(frozen=True)
class TopReasons(Report):
    """The ``k`` most frequent reasons in each of the AM and PM slots.

    Every reason seen in the window is ranked in both slots, so results can include zero counts.
    """

    k: int = 3

    query_no = 2
    key = "reason"
    sizes = (DAILY, WEEKLY)
    inputs = ("occurred_at", "slot", "reason")
    outputs = ("slot", "rank", "reason", "incidents")

    def usable(self) -> Column:
        return in_service_hours()

    def measures(self) -> dict[str, Column]:
        slot = col("slot")
        return {
            "incidents": lit(1),
            "am_count": indicator(slot == "AM"),
            "pm_count": indicator(slot == "PM"),
        }

    def _entries(self, totals: DataFrame) -> DataFrame:
        counts = [col("am_count").alias("AM"), col("pm_count").alias("PM")]
        by_slot = totals.unpivot([*WINDOW_KEYS, "reason"], counts, "slot", "incidents")
        top_reasons = top_k(
            by_slot, [*WINDOW_KEYS, "slot"], [desc("incidents"), "reason"], self.k
        )
        return top_reasons.withColumn("printed", col("reason"))

    def body(self) -> Column:
        am_reasons, pm_reasons = (
            array_join(self.reasons_in(slot), ", ") for slot in ("AM", "PM")
        )
        return concat(lit(",  AM: "), am_reasons, lit("; PM: "), pm_reasons)

    def latency_line(self, latency_ms: Column) -> Column:
        return concat(super().latency_line(latency_ms), self.body())

    @staticmethod
    def reasons_in(slot: str) -> Column:
        """Extract a slot's ranked reasons from a window's ``entries``."""
        return F.filter("entries", lambda entry: entry["slot"] == slot)["reason"]


@dataclass(frozen=True)
class TopCompanies(Report):
    """The ``k`` companies with the highest disruption score."""

    k: int = 5
    rule: ScoreRule = STANDARD_RULE

    query_no = 3
    key = "company"
    sizes = (DAILY, WEEKLY)
    inputs = ("occurred_at", "slot", "company", "reason", "delay_min")
    outputs = ("rank", "company", "score")

    def usable(self) -> Column:
        return has_valid_delay() & has_company()

    def measures(self) -> dict[str, Column]:
        return {"incidents": lit(1), **self.rule.cause_counts()}

    def figures(self) -> dict[str, Column]:
        points = self.rule.points()
        return {"points": points, "score": points_to_score(points)}

    def _entries(self, totals: DataFrame) -> DataFrame:
        scored = totals.withColumns(self.figures())
        top_companies = top_k(scored, WINDOW_KEYS, [desc("points"), "company"], self.k)
        entry_text = concat_ws(", ", "company", self.rule.printed_score())
        return top_companies.withColumn("printed", entry_text)


BOROUGH_DELAY = BoroughDelay()
TOP_REASONS = TopReasons()
TOP_COMPANIES = TopCompanies()
REPORTS = (BOROUGH_DELAY, TOP_REASONS, TOP_COMPANIES)


def select_reports(query_nos: Sequence[int] | None = None) -> list[Report]:
    """Select reports by number (all by default). Unknown numbers fall back to ``BOROUGH_DELAY``."""
    reports_by_no = {report.query_no: report for report in REPORTS}
    selected = (
        reports_by_no.get(query_no, BOROUGH_DELAY)
        for query_no in query_nos or reports_by_no
    )
    return list(dict.fromkeys(selected))


def matching_query_nos() -> Column:
    """Return an array of report query numbers, with null where a report excludes the incident."""
    return array(*(when(report.counted(), report.query_no) for report in REPORTS))
