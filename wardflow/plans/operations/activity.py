"""Operational monitoring events: pipeline runs, quality snapshots and patient triage."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, lit

from wardflow.functions.dates import timestamp_literal, is_on_day


@dataclass(frozen=True)
class Activity:
    """Runs, quality snapshots and triaged patients, as batch or streaming DataFrames."""

    runs: DataFrame
    snapshots: DataFrame
    triaged: DataFrame

    @classmethod
    def of(cls, runs: DataFrame, snapshots: DataFrame, documents: DataFrame) -> Self:
        """Create an `Activity`, extracting the triaged patients from the patient documents."""
        triaged = documents.filter(col("triage.triaged_at").isNotNull()).select(
            "external_id", "name", "triage.level", "triage.reasons", "triage.triaged_at"
        )
        return cls(runs, snapshots, triaged)

    def since(self, start: datetime) -> Self:
        """Filter to events at or after `start`."""
        return self._where(lambda event_time: event_time >= timestamp_literal(start))

    def on(self, day: date) -> Self:
        """Filter to events on the given UTC day."""
        return self._where(lambda event_time: is_on_day(event_time, day))

    def timeline(self) -> DataFrame:
        """Union all events into one DataFrame of `happened_at`, `kind`, `subject` and a human-readable `outcome`."""

        def select_events(
            df: DataFrame, time_column: str, kind: str, subject: Column, outcome: Column
        ) -> DataFrame:
            return df.select(time_column, lit(kind), subject, outcome).toDF(
                "happened_at", "kind", "subject", "outcome"
            )

        snapshot_key = concat_ws(":", "run_id", "dimension")
        rejection_summary = format_string("%d of %d rejected", "rejected", "total")
        return (
            select_events(self.runs, "started_at", "run", col("run_id"), col("status"))
            .union(
                select_events(
                    self.snapshots,
                    "recorded_at",
                    "quality",
                    snapshot_key,
                    rejection_summary,
                )
            )
            .union(
                select_events(
                    self.triaged,
                    "triaged_at",
                    "triage",
                    col("external_id"),
                    col("level"),
                )
            )
        )

    def _where(self, time_predicate: Callable[[Column], Column]) -> Self:
        return type(self)(
            self.runs.filter(time_predicate(col("started_at"))),
            self.snapshots.filter(time_predicate(col("recorded_at"))),
            self.triaged.filter(time_predicate(col("triaged_at"))),
        )
