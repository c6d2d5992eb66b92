"""Catalog of the jobs by name, for the command line and the tests."""

from __future__ import annotations

from casewise.plans import case_features, csv_exports, early_warning, incident, landing, modelling, new_cases, prefix_models, process_map, rolling

JOBS = {
    "load_event_log": incident.event_log,
    "duration_outcome_labels": incident.duration_outcome_labels,
    "log_profile": incident.log_profile,
    "events_per_case": incident.events_per_case,
    "attribute_values": incident.attribute_values,
    "case_durations": incident.case_durations,
    "median_duration": incident.median_duration,
    "label_by_duration": incident.label_by_duration,
    "label_by_duration_strict": incident.label_by_duration_strict,
    "outcome_counts": incident.outcome_counts,
    "order_events": incident.order_events,
    "preview": incident.preview,
    "attach_labels": incident.attach_labels,
    "case_labels": incident.case_labels,
    "attribute_cardinality": incident.attribute_cardinality,
    "trace_length_stats": incident.trace_length_stats,
    "case_duration_stats": incident.case_duration_stats,
    "activities_per_case_stats": incident.activities_per_case_stats,
    "approx_median_duration": incident.approx_median_duration,
    "approx_duration_quantiles": incident.approx_duration_quantiles,
    "approx_daily_case_count": incident.approx_daily_case_count,
    "approx_attribute_cardinality": incident.approx_attribute_cardinality,
    "exact_median_large": incident.exact_median_large,
    "exploration_report": incident.exploration_report,
    "feature_vocabulary": modelling.feature_vocabulary,
    "encode_presence": modelling.encode_presence,
    "encode_numeric": modelling.encode_numeric,
    "encode_cases_long": modelling.encode_cases_long,
    "encode_cases": modelling.encode_cases,
    "stratified_split": modelling.stratified_split,
    "three_way_split": modelling.three_way_split,
    "time_ordered_split": modelling.time_ordered_split,
    "fit_majority": modelling.fit_majority,
    "predict_majority": modelling.predict_majority,
    "build_predictions": modelling.build_predictions,
    "baseline_outcome_job": modelling.baseline_outcome_job,
    "fit_white_box": modelling.fit_white_box,
    "fit_black_box": modelling.fit_black_box,
    "score_model": modelling.score_model,
    "model_comparison": modelling.model_comparison,
    "csv_event_log_ingest": csv_exports.csv_event_log_ingest,
    "csv_quarantine": csv_exports.csv_quarantine,
    "csv_duration_outcome_labels": csv_exports.csv_duration_outcome_labels,
    "early_warning_job": early_warning.early_warning_job,
    "case_prefixes": case_features.case_prefixes,
    "encode_prefixes": case_features.encode_prefixes,
    "encode_repeat_counts": case_features.encode_repeat_counts,
    "encode_transitions": case_features.encode_transitions,
    "encode_time_features": case_features.encode_time_features,
    "encode_case_attributes": case_features.encode_case_attributes,
    "prefix_outcome_model": prefix_models.prefix_outcome_model,
    "metrics_by_prefix_length": prefix_models.metrics_by_prefix_length,
    "dedupe_event_log": landing.dedupe_event_log,
    "clean_event_log": landing.clean_event_log,
    "write_labelled_log": landing.write_labelled_log,
    "explain_cases": modelling.explain_cases,
    "feature_importance": modelling.feature_importance,
    "explain_lime": modelling.explain_lime,
    "directly_follows_graph": process_map.directly_follows_graph,
    "trace_variants": process_map.trace_variants,
    "case_duration_histogram": process_map.case_duration_histogram,
    "remaining_cases_by_day": process_map.remaining_cases_by_day,
    "group_ping_pong": process_map.group_ping_pong,
    "outcome_drivers": case_features.outcome_drivers,
    "slow_case_bottlenecks": process_map.slow_case_bottlenecks,
    "score_new_cases": new_cases.score_new_cases,
    "score_without_probabilities": modelling.score_without_probabilities,
    "explainable_outcome_job": modelling.explainable_outcome_job,
    "rolling_month_evaluation": rolling.rolling_month_evaluation,
}
