"""Publishing of marts from sound records alone; the others are set aside with their reasons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from lexpulse.operators import enrich, quarantine
from lexpulse.plans.model import QualityModel
from lexpulse.plans.publish import publish_checked
from lexpulse.sources.store import TableStore, new_version, stored

RECORD_IDS = {"stage_users": "user_id", "stage_workspaces": "workspace_id", "stage_events": "event_id"}


def quarantine_and_publish(spark: SparkSession, data_dir: str, store_root: str) -> DataFrame:
    """Set aside records that break the data contract and publish the marts of the rest; one row per record and reason.

    The records set aside are stored with all their columns as ``set_aside_<staged table>``. The
    marts of the others replace the published ones only if no error check fails on them; the table
    ``build_outcome`` says whether they did. Feedback is never set aside.
    """
    m, store, version = QualityModel.from_dir(spark, data_dir), TableStore(spark, store_root), new_version()
    marked = {"stage_users": stored(quarantine.mark_users(m.staged_users), "marked_users")}
    users = quarantine.kept(marked["stage_users"])
    marked["stage_workspaces"] = stored(quarantine.mark_workspaces(m.staged_workspaces), "marked_workspaces")
    feedback = stored(m.staged_feedback, "feedback")
    # Feedback is counted while deduplication still has the events together by id, so they are not moved again for it.
    counted = enrich.with_feedback_counts(m.staged_events, enrich.feedback_by_event(feedback))
    events = stored(quarantine.mark_events(counted, users), "marked_events")
    marked["stage_events"] = events.drop(*enrich.FEEDBACK_COUNT_COLUMNS)
    store.write({f"set_aside_{name}": quarantine.set_aside(df) for name, df in marked.items()}, version)

    sound = {
        "events": quarantine.kept(marked["stage_events"]),
        "counted": quarantine.kept(events),
        "feedback": feedback,
        "users": users,
        "workspaces": quarantine.kept(marked["stage_workspaces"]),
    }
    outcome = publish_checked(QualityModel(m.raw, staged=sound), store_root, version)
    store.write({"build_outcome": outcome}, version)
    return reduce(
        DataFrame.unionByName,
        [quarantine.findings(name, key, store.read(f"set_aside_{name}", version)) for name, key in RECORD_IDS.items()],
    )
