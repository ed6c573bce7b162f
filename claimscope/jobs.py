"""Registry of jobs by area, used by the CLI and other callers that run jobs by name."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from claimscope.plans.evaluation import calibration, errors, ranking, triage
from claimscope.plans.features import encoding, profiles, samples, tables
from claimscope.plans.intake import book, exports, history, incidents, quality
from claimscope.plans.lifecycle import (
    handoff,
    inputs,
    portable,
    registration,
    run_log,
    scoring,
    stages,
)
from claimscope.plans.pricing import frequency, losses, rating, severity, stores
from claimscope.plans.reserving import audits, development, movements, projections
from claimscope.plans.risk import hazards, portfolio, sketches
from claimscope.plans.training import (
    bakeoff,
    experiments,
    glm,
    litigation,
    trees,
    validation,
)
from claimscope.streaming import bursts, notices, revisions

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Intake": (
        incidents.build_claims_table,
        incidents.classify_by_rule_book,
        exports.ingest_claim_exports,
        quality.validate_claims,
        quality.preview_claims,
        quality.spelling_variants,
        book.merge_claim_revisions,
        history.claim_version_history,
        book.publish_claims_table,
    ),
    "Features": (
        tables.build_feature_table,
        tables.refresh_feature_table,
        encoding.calendar_features,
        encoding.category_vocabulary,
        encoding.encode_new_claims,
        profiles.feature_profile,
        profiles.feature_drift,
        samples.train_test_split,
        samples.assign_cohorts,
        samples.stratified_audit_sample,
    ),
    "Training": (
        bakeoff.model_bakeoff_lift,
        bakeoff.holdout_predictions,
        bakeoff.bakeoff_by_segment,
        experiments.run_model_experiment,
        glm.fit_gamma_glm,
        glm.glm_penalty_path,
        glm.glm_per_brand,
        trees.gbt_learning_curve,
        trees.tune_gbt,
        trees.gbt_feature_importance,
        trees.publish_gbt_trees,
        trees.store_age_effects,
        validation.cross_validate_models,
        validation.out_of_time_backtest,
        litigation.predict_litigation,
    ),
    "Model lifecycle": (
        stages.run_all_stages,
        handoff.hand_off_named_tables,
        registration.train_and_register_model,
        inputs.register_with_inferred_signature,
        registration.retrain_and_promote,
        portable.export_portable_models,
        scoring.score_new_claims,
        scoring.explain_claim_predictions,
        scoring.check_model_signature,
        run_log.run_leaderboard,
        run_log.registry_history,
    ),
    "Evaluation": (
        errors.compare_logged_models,
        errors.errors_by_segment,
        errors.monthly_backtest,
        errors.worst_misses,
        errors.bootstrap_model_gap,
        ranking.assign_deciles,
        ranking.lift_table,
        ranking.lift_ratio,
        ranking.double_lift_chart,
        ranking.decile_migration,
        ranking.gini_index,
        ranking.approx_decile_cuts,
        triage.flag_high_exposure,
        triage.triage_cutoffs,
        calibration.calibrate_scores,
    ),
    "Reserving": (
        audits.reserve_tier_audit,
        audits.reserve_adequacy,
        audits.litigation_flag_audit,
        audits.open_claim_ageing,
        projections.develop_open_claims,
        projections.reserve_risk_margin,
        projections.recommend_reserves,
        movements.incurred_movements,
        development.development_triangles,
        development.reserve_unreported_claims,
        development.time_to_settlement,
    ),
    "Pricing": (
        rating.score_with_rating_terms,
        rating.segment_relativities,
        rating.balanced_rating_factors,
        stores.allocate_cost_to_stores,
        stores.store_experience_rating,
        frequency.price_store_years,
        severity.store_level_severity,
        losses.severity_trend,
        losses.cost_by_layer,
    ),
    "Risk": (
        hazards.risk_hotspots,
        hazards.fryer_equipment_risk,
        hazards.seasonal_severity,
        hazards.store_claim_history,
        portfolio.portfolio_totals,
        portfolio.severity_percentiles,
        sketches.approx_store_severity,
        sketches.approx_stores_affected,
        sketches.approx_frequent_hazards,
    ),
    "Streams": (
        notices.stream_land_notices,
        notices.stream_triage_notices,
        notices.stream_under_reserved_claims,
        notices.stream_daily_notice_totals,
        bursts.stream_store_bursts,
        revisions.stream_incurred_totals,
        revisions.stream_model_error_monitor,
        revisions.stream_first_valuation,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for area in AREAS.values() for job in area}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default settings, or None if there is none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
