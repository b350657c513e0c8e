"""Jobs: one function per query, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is the folder holding the four raw tables. Every job reads the
whole tables and lets Catalyst plan the rest; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexpulse.operators import approx, checks, cleaning, profile, reconcile, serving, uncertainty, windows
from lexpulse.operators import adoption, backtest, breakpoints, change_drivers, feed_volume, health_history, orphan_match
from lexpulse.operators import comment_terms as terms
from lexpulse.operators import rate_ranking, rating_delay, retention, review_sample, selection, silence, sittings
from lexpulse.operators.latency_effect import feedback_latency_effect as latency_effect
from lexpulse.plans import suite
from lexpulse.plans.model import QualityModel
from lexpulse.sources.readers import RawTables, read_table
from lexpulse.sources.session import shared_dir
from lexpulse.sources.store import TableStore, new_version, stored


def model(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.from_dir(spark, data_dir)


# --- staging and enrichment ------------------------------------------------
def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_events(read_table(spark, data_dir, "answer_events"))


def stage_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_feedback(read_table(spark, data_dir, "answer_feedback"))


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_users(read_table(spark, data_dir, "workspace_users"))


def stage_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.stage_workspaces(read_table(spark, data_dir, "workspaces"))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).enriched


def snapshot_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return windows.snapshot_window(read_table(spark, data_dir, "answer_events"))


# --- marts -------------------------------------------------------------------
def module_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).module_weekly


def quality_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).quality_weekly


def workspace_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return model(spark, data_dir).workspace_health


# --- uncertainty and approximate monitoring ------------------------------
def module_weekly_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncertainty.module_weekly_intervals(model(spark, data_dir).module_weekly)


def module_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return uncertainty.module_period_comparison(m.recent, m.snapshot)


def workspace_period_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return uncertainty.workspace_period_intervals(m.recent, m.staged_workspaces, m.snapshot)


def approx_module_p95_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return approx.approx_module_p95_latency(m.recent, m.snapshot)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_active_counts(model(spark, data_dir).staged_events)


# --- serving -------------------------------------------------------------------
def product_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.product_quality(model(spark, data_dir).module_weekly)


def workspace_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.workspace_risk(model(spark, data_dir).workspace_health)


def north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.north_star(model(spark, data_dir).quality_weekly)


def top_risk_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_risk_signals(model(spark, data_dir).workspace_health)


def confidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.confidence_counts(model(spark, data_dir).workspace_health)


def risk_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.risk_queue(model(spark, data_dir).workspace_health)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.filter_options(model(spark, data_dir).staged_workspaces)


def latest_week_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latest_week_evidence(model(spark, data_dir).module_weekly)


def score_components_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.score_components_long(model(spark, data_dir).quality_weekly)


def headline_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.headline_summary(model(spark, data_dir).quality_weekly)


def segment_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.segment_health_rollup(model(spark, data_dir).workspace_health)


# --- checks --------------------------------------------------------------------
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite.check_unique(model(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite.check_not_null(model(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite.check_accepted_values(model(spark, data_dir))


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite.check_relationships(model(spark, data_dir))


def check_signal_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return checks.check_signal_conservation(m.enriched, m.module_weekly)


def check_metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return checks.check_metric_ranges(m.module_weekly, m.quality_weekly, m.workspace_health)


def check_module_week_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_module_week_grain(model(spark, data_dir).module_weekly)


def check_clean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_clean_latency(model(spark, data_dir).enriched)


def check_quality_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_quality_formula(model(spark, data_dir).quality_weekly)


def check_risk_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_risk_completeness(model(spark, data_dir).workspace_health)


def warn_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return checks.warn_duplicate_ids(m.raw.events, m.raw.feedback)


def warn_missing_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return checks.warn_missing_workspace(m.staged_users, m.staged_events, m.staged_workspaces)


def warn_invalid_thumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warn_invalid_thumbs(model(spark, data_dir).staged_feedback)


def warn_orphan_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return checks.warn_orphan_feedback(m.staged_feedback, m.staged_events)


def warn_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warn_missing_country(model(spark, data_dir).raw.workspaces)


def warn_negative_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warn_negative_latency(model(spark, data_dir).staged_events)


def warn_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warn_temporal(model(spark, data_dir).enriched)


def warn_reason_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.warn_reason_tags(model(spark, data_dir).staged_feedback)


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return suite.check_report(model(spark, data_dir).materialized(include_marts=True))


# --- profiling -------------------------------------------------------------------
def _id_counts(r: RawTables) -> DataFrame:
    return profile.id_counts({
        "answer_events": (r.events, "event_id"),
        "answer_feedback": (r.feedback, "feedback_id"),
        "workspace_users": (r.users, "user_id"),
        "workspaces": (r.workspaces, "workspace_id"),
    })


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_row_counts(_id_counts(model(spark, data_dir).raw))


def profile_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_duplicate_rows(_id_counts(model(spark, data_dir).raw))


def profile_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_conflicting_duplicates(_id_counts(model(spark, data_dir).raw))


def profile_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_orphans(m.staged_feedback, m.staged_events, m.raw.users, m.raw.workspaces)


def profile_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_value_anomalies(m.staged_feedback, m.staged_events, m.raw.workspaces)


def profile_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_temporal(m.staged_events, m.staged_users, m.staged_workspaces)


def profile_multi_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_multi_feedback(m.staged_feedback, m.staged_events)


def profile_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_deleted_users(m.raw.users, m.staged_events)


def profile_unexpected_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_unexpected_modules(model(spark, data_dir).staged_events)


def profile_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_latency(model(spark, data_dir).staged_events)


def profile_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_time_range(model(spark, data_dir).staged_events)


def profile_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_frequencies(m.staged_events, cleaning.latest_feedback(m.raw.feedback))


def profile_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.profile_arrival_lag(model(spark, data_dir).raw.events)


def profile_late_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return profile.profile_late_feedback(m.staged_feedback, m.staged_events)


def source_profile_sections(m: QualityModel) -> list[tuple[str, DataFrame, tuple[str, ...]]]:
    """The twelve source profiles as (section, result, key columns)."""
    r = m.raw
    # Three profiles read these few rows, so raw events are moved by id once for all of them.
    counts = stored(_id_counts(r), "id_counts")
    return [
        ("row_counts", profile.profile_row_counts(counts), ("table_name",)),
        ("duplicate_rows", profile.profile_duplicate_rows(counts), ("record_type",)),
        ("conflicting_duplicates", profile.profile_conflicting_duplicates(counts), ("record_type",)),
        ("orphans", profile.profile_orphans(m.staged_feedback, m.staged_events, r.users, r.workspaces), ()),
        ("value_anomalies", profile.profile_value_anomalies(m.staged_feedback, m.staged_events, r.workspaces), ()),
        ("temporal", profile.profile_temporal(m.staged_events, m.staged_users, m.staged_workspaces), ()),
        ("multi_feedback", profile.profile_multi_feedback(m.staged_feedback, m.staged_events), ()),
        ("deleted_users", profile.profile_deleted_users(r.users, m.staged_events), ()),
        ("unexpected_modules", profile.profile_unexpected_modules(m.staged_events), ("module_tag",)),
        ("latency", profile.profile_latency(m.staged_events), ()),
        ("time_range", profile.profile_time_range(m.staged_events), ()),
        ("frequencies", profile.profile_frequencies(m.staged_events, cleaning.latest_feedback(r.feedback)), ("field", "value")),
    ]


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-form source profile, stored as the data-profile receipt and read back."""
    m = model(spark, data_dir).materialized()
    parts = [profile.to_long_form(name, df, keys) for name, df, keys in source_profile_sections(m)]
    store, version = TableStore(spark, _run_store(spark, "source_profile")), new_version()
    store.write({"profile_receipt": reduce(DataFrame.unionByName, parts)}, version)
    return store.read("profile_receipt", version)


# --- reconciliation ------------------------------------------------------------
def reconcile_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return reconcile.reconcile_week_rollup(m.quality_weekly, m.module_weekly)


# --- history, validation and publishing ---------------------------------------
def quality_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.operators.backfill import quality_history_backfill as backfill

    m = model(spark, data_dir)
    return backfill(m.enriched, m.staged_feedback)


def metric_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the marts with a second computation; the result is stored with its evidence as the validation receipt."""
    from lexpulse.plans.audit import receipt, validation_sections

    store, version = TableStore(spark, _run_store(spark, "metric_validation")), new_version()
    (name, summary, keys), *evidence = validation_sections(model(spark, data_dir).materialized(include_marts=True, recent_only=True))
    summary = stored(summary, "validation_summary")
    store.write({"metric_validation": summary, "validation_receipt": receipt("validation", [(name, summary, keys), *evidence])}, version)
    return store.read("metric_validation", version)


def _run_store(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's stored tables inside the shared checkpoint folder."""
    return f"{shared_dir(spark)}/lexpulse-store/{job}/{new_version()}"


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.plans.publish import build_marts as build

    return build(spark, data_dir, _run_store(spark, "build_marts"))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.plans.publish import publish_marts as publish

    return publish(spark, data_dir, _run_store(spark, "publish_marts"))


# --- streaming ---------------------------------------------------------------
def stream_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.streaming.jobs import stream_stage_events as run

    return run(spark, f"{data_dir}/answer_events.parquet", _run_store(spark, "stream_stage_events"))


def stream_feedback_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.streaming.jobs import stream_feedback_by_event as run

    return run(spark, f"{data_dir}/answer_feedback.parquet", _run_store(spark, "stream_feedback_by_event"))


def stream_quality_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.streaming.jobs import stream_quality_weekly as run

    m = model(spark, data_dir)
    return run(
        spark,
        f"{data_dir}/answer_events.parquet",
        f"{data_dir}/answer_feedback.parquet",
        _run_store(spark, "stream_quality_weekly"),
        m.staged_users,
        m.staged_workspaces,
    )


def incremental_enrich_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.streaming.incremental import replay_daily

    m = model(spark, data_dir)
    return replay_daily(
        spark, m.raw.events, m.raw.feedback, m.staged_users, m.staged_workspaces,
        _run_store(spark, "incremental_enrich_merge"),
    )


# --- receipts ------------------------------------------------------------------
def write_validation_receipt(spark: SparkSession, data_dir: str, path: str) -> None:
    """Validate the marts and write the validation receipt as JSON to path."""
    from lexpulse.plans.validation import metric_validation as validate
    from lexpulse.sources.receipts import validation_receipt, write_json

    m = model(spark, data_dir).materialized()
    doc = validation_receipt(
        validate(m),
        windows.snapshot_window(m.staged_events),
        m.quality_weekly,
        uncertainty.module_period_comparison(m.recent, m.snapshot),
        serving.top_risk_signals(m.workspace_health),
        serving.confidence_counts(m.workspace_health),
    )
    write_json(doc, path)


def write_profile_receipt(spark: SparkSession, data_dir: str, path: str) -> None:
    """Profile the raw sources and write the data-profile receipt to the file ``path``, one JSON object a line."""
    from lexpulse.sources.receipts import write_lines

    write_lines(source_profile(spark, data_dir), path)


def export_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both receipts as JSON files fit for version control, read back from them."""
    from lexpulse.plans.audit import export_receipts as export

    return export(spark, data_dir, _run_store(spark, "export_receipts"))


def feedback_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    from lexpulse.operators.reasons import feedback_reason_mix as mix

    m = model(spark, data_dir)
    return mix(m.staged_feedback, m.staged_events, m.snapshot)


def feedback_latency_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive feedback by latency band and module, and what faster answers could gain."""
    m = model(spark, data_dir)
    return latency_effect(m.staged_events, m.staged_feedback)


# --- reviews and adoption -------------------------------------------------------
def feed_volume_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily answers and ratings against the usual volume of that weekday, to notice a broken feed."""
    m = model(spark, data_dir)
    # The oldest day shown looks back four weeks. Older copies of an event never keep it in range.
    first_day = m.snapshot.days_from_week(-49 - max(feed_volume.USUAL_DAYS))
    events = cleaning.stage_events(m.raw.events.filter(F.col("created_at") >= first_day.cast("timestamp")))
    return feed_volume.feed_volume_watch(events, m.staged_feedback, windows.snapshot_window(m.raw.events))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the users who started in a week, how many still ask questions in each later one, by plan."""
    m = model(spark, data_dir)
    return retention.user_retention(m.staged_events, m.staged_users, m.staged_workspaces)


def quality_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which segments moved the positive feedback rate, and how much is only a shift in who rates."""
    m = model(spark, data_dir)
    return change_drivers.quality_change_drivers(m.recent, m.snapshot)


def legal_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of answers per legal area and jurisdiction, with weights."""
    m = model(spark, data_dir)
    return review_sample.legal_review_sample(m.staged_events, m.staged_workspaces)


def workspace_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and confidence of every workspace as of each past week."""
    m = model(spark, data_dir)
    return health_history.workspace_health_history(m.enriched, m.staged_feedback, m.staged_workspaces)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts and store the ten dashboard views computed from them."""
    from lexpulse.plans.dashboard import refresh_dashboard as refresh

    return refresh(spark, data_dir, _run_store(spark, "refresh_dashboard"))


def audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check and validate the marts, write both receipts, and list what changed since last week's close."""
    from lexpulse.plans.audit import audit_run as audit

    return audit(spark, data_dir, _run_store(spark, "audit_run"))


# --- what young, small or odd samples can tell -----------------------------------
def rating_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings that each closed week will have once late ones are in, so a young week is not taken for a decline."""
    m = model(spark, data_dir)
    return rating_delay.rating_delay_forecast(m.staged_events, m.staged_feedback, m.snapshot.anchor_date)


def quality_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a module's positive feedback rate shifted, to hold against releases."""
    m = model(spark, data_dir)
    return breakpoints.quality_breakpoints(m.recent, m.snapshot)


def workspace_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workspaces by satisfaction, without one or two ratings putting a small customer first or last."""
    return rate_ranking.workspace_rate_ranking(model(spark, data_dir).workspace_health)


def question_sittings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' questions grouped into sittings, and which of them end in a down-vote."""
    m = model(spark, data_dir)
    return sittings.question_sittings(m.staged_events, m.staged_feedback)


def orphan_rating_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of unknown answers with the answer that their user saw last, to repair broken links."""
    m = model(spark, data_dir)
    return orphan_match.orphan_rating_match(m.staged_events, m.staged_feedback)


def workspace_silence_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """By plan, the share of workspaces still active so many weeks after their first question."""
    m = model(spark, data_dir)
    return silence.workspace_silence_curve(m.staged_events, m.staged_workspaces, m.snapshot.anchor_date)


def selection_adjusted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly positive rate as if all kinds of answers were rated equally often."""
    m = model(spark, data_dir)
    return selection.selection_adjusted_quality(m.recent, m.snapshot)


def risk_score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a high risk score came before less use of the product, for every past week."""
    m = model(spark, data_dir)
    return backtest.risk_score_backtest(workspace_health_history(spark, data_dir), m.staged_events, m.snapshot.anchor_date)


def adoption_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly and four-weekly active users and workspaces, from daily sketches that are stored once."""
    store, version = TableStore(spark, _run_store(spark, "adoption_by_range")), new_version()
    store.write({"daily_sketches": adoption.daily_sketches(model(spark, data_dir).staged_events)}, version)
    return adoption.active_by_range(store.read("daily_sketches", version))


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which far fewer answer events arrived than in the week before, told from the stream."""
    from lexpulse.streaming.volume import stream_volume_alerts as run

    return run(spark, f"{data_dir}/answer_events.parquet", _run_store(spark, "stream_volume_alerts"))


# --- comments, privacy and records that break the contract --------------------------
def comment_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set comments on bad answers apart from comments on good ones, without showing anyone's comment."""
    m = model(spark, data_dir)
    return terms.comment_terms(m.staged_events, m.staged_feedback)


def erase_deleted_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the source tables without the identity and comments of deleted accounts, and report what changed."""
    from lexpulse.plans.erasure import erase_deleted_users as erase

    return erase(spark, data_dir, _run_store(spark, "erase_deleted_users"))


def quarantine_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside records that break the data contract, with their reasons, and publish the marts of the rest."""
    from lexpulse.plans.quarantine import quarantine_and_publish as publish

    return publish(spark, data_dir, _run_store(spark, "quarantine_and_publish"))
