"""Index of all batch jobs by name, grouped by stage of the campaign workflow."""

from ballotlink.models import (
    active_review,
    field_weights,
    learned_links,
    pair_classifier,
    url_choice,
)
from ballotlink.plans import (
    backlog,
    blocking,
    collecting,
    cycle,
    diagnostics,
    incremental,
    initial,
    initial_audit,
    intake,
    linking,
    maintenance,
    profiles,
    profiling,
    publishing,
    recoding,
    reconciling,
    recovery,
    registry,
    registry_changes,
    repairs,
    reports,
    reviews,
    supplement,
)

JOB_GROUPS = {
    "Deliveries": (
        cycle.delivery_cycle,
        cycle.release_status,
        cycle.restate_releases,
        initial.initial_delivery,
        incremental.incremental_worklist,
        incremental.incremental_delivery,
        backlog.build_backlog,
        backlog.backlog_link,
        recovery.recovery_delivery,
        backlog.unmatched_profiles,
        recovery.registry_remaining,
        collecting.collection_sheets,
        repairs.repaired_release,
        supplement.supplementary_delivery,
        publishing.delivery_export_csv,
        publishing.delivery_export_json,
    ),
    "Registry": (
        registry.import_extracts,
        registry.import_download,
        registry.registry_prepare,
        registry.filter_eligible,
        registry.flag_duplicates,
        registry.registry_id_conflicts,
        registry.registry_candidate_index,
        registry_changes.registry_snapshot_diff,
        registry_changes.registry_history,
        registry_changes.status_transitions,
        registry_changes.ballot_substitutions,
    ),
    "Batches and profiles": (
        recoding.recode_folder,
        intake.batch_file_ingest,
        intake.batch_file_report,
        intake.conform_batches,
        intake.batch_overlap,
        profiles.normalize_labels,
        profiles.match_keys,
        profiles.canonical_urls,
        profiles.repair_state_labels,
        profiles.enrich_profiles,
        profiles.profile_validation,
        profiles.split_duplicates,
        profiles.duplicate_policies,
        profiles.shared_urls,
        profiles.identity_clusters,
    ),
    "Linking": (
        linking.link_exact,
        linking.link_normalized,
        backlog.link_allow_deny,
        linking.link_cascade,
        linking.link_edit_distance,
        linking.approx_similar_names,
        linking.one_to_one_assignment,
        linking.golden_profiles,
        registry_changes.refresh_stored_links,
    ),
    "Reviews and upkeep": (
        backlog.review_export,
        reviews.review_import,
        reconciling.reconcile_review_sheets,
        reviews.merge_reviews,
        maintenance.merge_corrections,
        maintenance.revalidate_delivery,
        maintenance.deny_list_screen,
        maintenance.deduplicate_delivery,
        maintenance.delivery_upsert,
        maintenance.delivery_change_feed,
        linking.override_ids_by_name,
        repairs.repair_person_ids,
        repairs.state_code_arbitration,
        repairs.party_list_check,
    ),
    "Reports": (
        reports.office_totals,
        reports.registry_office_counts,
        reports.null_profile,
        reports.key_uniqueness,
        reports.delivery_preview,
        reports.delivery_balance,
        reports.coverage_rollup,
        recovery.registry_gaps,
        reports.delivery_field_drift,
        initial_audit.initial_coverage_gaps,
        initial_audit.initial_step_audit,
        initial_audit.initial_row_fates,
        initial_audit.quarantined_persons,
        initial_audit.resolve_pair_conflicts,
    ),
    "Diagnostics": (
        diagnostics.unmatched_reasons,
        backlog.deny_list_escapes,
        blocking.blocking_rule_search,
        diagnostics.match_rule_yield,
        diagnostics.match_rule_quality,
        diagnostics.match_key_collisions,
        diagnostics.place_alias_discovery,
        diagnostics.spelling_confusions,
        diagnostics.name_tokens,
        profiling.column_alias_discovery,
        profiling.approx_distinct_counts,
        profiling.approx_hot_keys,
    ),
    "Models": (
        field_weights.match_weights_em,
        pair_classifier.match_classifier,
        pair_classifier.suspect_labels,
        learned_links.learned_recovery,
        active_review.active_review,
        url_choice.url_choice_model,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
