"""Registry of all jobs that run on a directory of raw tables, keyed by their CLI name."""

from peneira.plans.cleaning import (
    course_rules,
    dictionaries,
    impact,
    repairs,
    user_rules,
)
from peneira.plans.incremental import (
    applications,
    archive,
    education,
    history,
    mart,
    recovery,
    students,
)
from peneira.plans.loads import (
    applicants,
    catch_up,
    collections,
    daily,
    dossiers,
    edition,
    publish,
    wide_table,
)
from peneira.plans.matching import identities, spellings
from peneira.plans.models import education_area, leniency, linking, outcomes, segments
from peneira.plans.privacy import pseudonyms, purge, release
from peneira.plans.quality import (
    documents,
    exports,
    identifiers,
    losses,
    sketches,
    values,
)
from peneira.plans.reports import backgrounds, cohorts, grades, selection
from peneira.plans.steps import cells, tables
from peneira.streaming import loads, matching, monitors

_JOBS = (
    applicants.load_applicants,
    applicants.merge_applicant_exports,
    applicants.load_applicant_files,
    collections.load_education_warehouse,
    collections.load_education_relational,
    collections.load_students,
    collections.load_grades,
    collections.load_bootcamps,
    daily.run_daily_loads,
    daily.reload_warehouse_strict,
    catch_up.catch_up_grade_runs,
    publish.publish_applicant_extracts,
    edition.publish_warehouse_edition,
    dossiers.export_student_dossiers,
    wide_table.documents_to_wide_table,
    students.upsert_students,
    students.apply_student_changes,
    applications.upsert_applications,
    applications.diff_applicant_exports,
    applications.dedupe_cleaned_applicants,
    education.sync_education_relational,
    history.student_status_history,
    history.grades_with_status_at_time,
    mart.build_grade_mart,
    archive.compact_grade_table,
    recovery.recover_rejected_grades,
    dictionaries.applicant_text_dictionary,
    dictionaries.course_name_dictionary,
    dictionaries.applicant_date_dictionary,
    dictionaries.document_date_dictionary,
    dictionaries.education_text_dictionary,
    dictionaries.undo_misdecoding,
    course_rules.course_rule_usage,
    course_rules.course_rule_stability,
    course_rules.suggest_course_rules,
    user_rules.apply_cleaning_rules,
    repairs.repair_education_lists,
    repairs.fill_city_from_postcode,
    impact.cleaning_impact,
    impact.sample_changed_cells,
    exports.infer_export_types,
    exports.profile_applicant_columns,
    exports.detect_export_drift,
    exports.audit_applicant_files,
    documents.discover_document_keys,
    documents.infer_date_order,
    documents.reconcile_education_targets,
    identifiers.check_references,
    identifiers.find_repeated_ids,
    identifiers.audit_tax_ids,
    values.list_unfit_values,
    values.check_applicant_consistency,
    values.recompute_grade_averages,
    losses.summarise_rejections,
    losses.salvage_lost_answers,
    losses.suggest_header_aliases,
    sketches.approx_distinct_applicants,
    sketches.approx_column_cardinality,
    sketches.approx_grade_quantiles,
    sketches.approx_frequent_values,
    cohorts.student_overview,
    cohorts.bootcamp_outcomes,
    cohorts.top_students_per_bootcamp,
    grades.grade_statistics,
    backgrounds.student_work_experience,
    backgrounds.student_languages,
    backgrounds.education_by_institution,
    selection.selection_funnel,
    selection.applicant_diversity,
    selection.referral_conversion,
    selection.repeat_applications,
    selection.contract_termination_cohorts,
    selection.daily_application_volume,
    identities.resolve_applicant_identities,
    identities.applicant_golden_records,
    spellings.cluster_city_spellings,
    spellings.similar_applicant_names,
    education_area.predict_education_area,
    outcomes.impute_technical_score,
    outcomes.forecast_applicant_approval,
    outcomes.predict_student_dropout,
    linking.link_students_to_applicants,
    segments.segment_applicants,
    segments.describe_applicant_segments,
    leniency.adjust_grades_for_teachers,
    purge.purge_deleted_students,
    release.release_deidentified_applications,
    pseudonyms.pseudonymise_source_tables,
    loads.stream_applicant_files,
    loads.stream_education_load,
    monitors.stream_grade_quality,
    monitors.stream_bootcamp_headcount,
    matching.stream_match_grades_to_students,
)
_PREVIEWS = [
    job
    for module in (tables, cells)
    for name, job in vars(module).items()
    if name.startswith("preview_")
]

QUERIES = {job.__name__: job for job in (*_JOBS, *_PREVIEWS)}
