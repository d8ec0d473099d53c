"""Registry of batch jobs and reports that can be run by name, grouped by stage in dependency order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aftercare.plans.bronze import ingest
from aftercare.plans.dashboard import reports as dashboard
from aftercare.plans.evaluation import reports as evaluation
from aftercare.plans.features import jobs as features
from aftercare.plans.gold import labels
from aftercare.plans.job import run_history
from aftercare.plans.quality import reports as quality
from aftercare.plans.silver import jobs as silver
from aftercare.plans.silver import notes
from aftercare.plans.training import classifiers, cox, survival
from aftercare.sources.lake import Lake

Plan = Callable[[SparkSession, Lake], DataFrame]

STAGES: dict[str, list[Plan]] = {
    "Further loads": [
        ingest.ingest_typed_chartevents,
        ingest.ingest_score_requests,
    ],
    "Silver": [
        silver.silver_admissions,
        silver.silver_vitals_24h,
        silver.silver_labs_24h,
        silver.silver_diagnoses,
        silver.silver_eicu_harmonized,
        silver.vitals_whole_stay,
        silver.labs_whole_stay,
        silver.diagnosis_features,
        notes.silver_notes_clean,
        notes.note_word_vectors,
        notes.note_embeddings,
        notes.note_eligibility,
    ],
    "Data quality": [
        quality.source_integrity_audit,
        quality.cast_failure_report,
        quality.chart_item_usage,
        quality.signal_quantiles_approx,
        quality.distinct_counts_approx,
        quality.silver_admissions_metrics,
        quality.admityear_top5,
        quality.silver_vitals_metrics,
        quality.silver_labs_metrics,
        quality.silver_diagnoses_metrics,
        quality.eicu_hospital_report,
        quality.note_token_distribution,
        quality.gold_feature_profile,
        quality.feature_coverage,
        quality.event_rates,
        quality.leakage_audit,
        run_history,
    ],
    "Model inputs": [
        features.train_medians,
        features.model_matrix,
        features.training_sample,
    ],
    "Evaluation": [
        evaluation.concordance_index,
        evaluation.concordance_index_approx,
        evaluation.horizon_metrics,
        evaluation.roc_pr_points,
        evaluation.calibration_curve,
        evaluation.threshold_metrics,
        evaluation.score_histogram,
        evaluation.integrated_brier,
        evaluation.inhospital_km_curve,
        evaluation.postdischarge_km_curves,
    ],
    "Dashboards": [
        dashboard.ward_risk_rollup,
        dashboard.monthly_risk_overview,
        dashboard.discharge_worklist,
        dashboard.current_inpatient_worklist,
        dashboard.discharge_option_demand,
        dashboard.inpatient_census,
        dashboard.drug_demand,
    ],
}

JOBS: dict[str, Plan] = {
    plan.__name__: plan for plans in STAGES.values() for plan in plans
}
