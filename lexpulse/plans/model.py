"""The product-quality model: every derived table defined once, lazily.

``QualityModel`` turns the four raw tables into staged tables, enriched
events, the snapshot and the three marts. Nothing runs until a result is
used. Jobs that read the same intermediate many times (the check report, the
full build) call ``materialized()``, which writes staged and enriched tables
as Parquet to the shared folder once and cuts their lineage, so that 40
checks do not recompute deduplication 40 times and a lost executor recomputes
from the written table rather than from raw files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexpulse.operators import cleaning, enrich, marts
from lexpulse.operators.windows import WINDOW_WEEKS, Snapshot
from lexpulse.sources.readers import RawTables, load_raw
from lexpulse.sources.store import stored


class QualityModel:
    """Staged, enriched and mart tables derived from one set of raw inputs."""

    def __init__(
        self,
        raw: RawTables,
        anchor_date: Column | None = None,
        staged: dict[str, DataFrame] | None = None,
    ):
        self.raw = raw
        self._anchor_date = anchor_date
        self._staged = staged or {}

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> "QualityModel":
        """Model over the raw tables stored in data_dir."""
        return cls(load_raw(spark, data_dir), **kwargs)

    @property
    def spark(self) -> SparkSession:
        return self.raw.events.sparkSession

    # staging -------------------------------------------------------------
    @cached_property
    def staged_events(self) -> DataFrame:
        return self._staged.get("events") or cleaning.stage_events(self.raw.events)

    @cached_property
    def staged_feedback(self) -> DataFrame:
        return self._staged.get("feedback") or cleaning.stage_feedback(self.raw.feedback)

    @cached_property
    def staged_users(self) -> DataFrame:
        return self._staged.get("users") or cleaning.stage_users(self.raw.users)

    @cached_property
    def staged_workspaces(self) -> DataFrame:
        return self._staged.get("workspaces") or cleaning.stage_workspaces(self.raw.workspaces)

    # enrichment ----------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        if "counted" in self._staged:
            return stored(self.enriched_from_counted(), "enriched")
        return self._staged.get("enriched") or enrich.enrich_events(
            self.staged_events,
            self.staged_feedback,
            self.staged_users,
            self.staged_workspaces,
        )

    def enriched_from_counted(self) -> DataFrame:
        """Enriched events from the stored events that carry their feedback counts."""
        return enrich.with_context(self._staged["counted"], self.staged_users, self.staged_workspaces, by_pair=True)

    @cached_property
    def recent(self) -> DataFrame:
        """Enriched events of the trailing weeks.

        The newest copy of an event is kept, so raw copies from before the window can be
        dropped ahead of deduplication: they never keep an event in the window.
        """
        if self._staged:
            return self.enriched
        first_day = self.snapshot.days_from_week(-7 * (WINDOW_WEEKS - 1))
        events = self.raw.events.filter(F.col("created_at") >= first_day.cast("timestamp"))
        return enrich.enrich_events(
            cleaning.stage_events(events), self.staged_feedback, self.staged_users, self.staged_workspaces
        )

    @cached_property
    def snapshot(self) -> Snapshot:
        source = self.staged_events if "events" in self._staged else self.raw.events
        return Snapshot.of(source, self._anchor_date)

    # marts ---------------------------------------------------------------
    @cached_property
    def module_weekly(self) -> DataFrame:
        return marts.module_weekly(self.recent, self.snapshot)

    @cached_property
    def quality_weekly(self) -> DataFrame:
        return marts.quality_weekly(self.recent, self.snapshot)

    @cached_property
    def workspace_health(self) -> DataFrame:
        return marts.workspace_health(self.recent, self.staged_workspaces, self.snapshot)

    # lineage cut ---------------------------------------------------------
    def materialized(self, include_marts: bool = False, recent_only: bool = False) -> "QualityModel":
        """A model whose staged tables (and optionally marts) are stored and read back.

        Enriched events are stored when they are first asked for. With ``recent_only`` the marts do not
        ask for them: ``recent`` is stored with the columns that marts read. It suits jobs that need no other enriched events.
        """
        # Comments are read from the raw table alone.
        feedback = stored(self.staged_feedback.drop("free_text"), "feedback")
        # Feedback is counted while deduplication still has the events together by id, so they are not moved again for it.
        counted = stored(enrich.with_feedback_counts(self.staged_events, enrich.feedback_by_event(feedback)), "events")
        frozen = {
            "events": counted.drop(*enrich.FEEDBACK_COUNT_COLUMNS),
            "counted": counted,
            "feedback": feedback,
            "users": stored(self.staged_users, "users"),
            "workspaces": stored(self.staged_workspaces, "workspaces"),
        }
        out = QualityModel(self.raw, self._anchor_date, frozen)
        if recent_only:
            repeated = [
                stored(enrich.repeated_ids(frozen[name], key), f"repeated_{name}")
                for name, key in (("users", "user_id"), ("workspaces", "workspace_id"))
            ]
            out.recent = stored(enrich.for_marts(counted, *repeated).filter(out.snapshot.in_window()), "recent")
        if include_marts:
            for name in ("module_weekly", "quality_weekly", "workspace_health"):
                out.__dict__[name] = stored(getattr(out, name), name)
        return out
