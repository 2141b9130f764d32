"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from starwright.plans.audits import integrity, joins, rollups, scorecard, times, units
from starwright.plans.design import aggregates, layout, proposal
from starwright.plans.dimensions import attributes, duplicates, hierarchies, members
from starwright.plans.facts import invoices, stock
from starwright.plans.history import lookups, repair, statuses, versions
from starwright.plans.learning import categories, twins, volumes
from starwright.plans.loads import (
    accounts,
    extracts,
    ledger,
    lines,
    revisions,
    star,
    upkeep,
)
from starwright.plans.profiling import columns, estimates, structure
from starwright.plans.reports import comparisons, open_items, totals
from starwright.streaming import dimensions, facts, matching, monitoring

JOBS_BY_TOPIC: dict[str, list[Callable]] = {
    "Audits": [
        scorecard.audit_warehouse,
        integrity.audit_grain,
        integrity.audit_references,
        integrity.audit_dependency,
        integrity.audit_rules,
        integrity.audit_totals,
        integrity.audit_load_gaps,
        joins.audit_fanout,
        joins.audit_chasm_trap,
        joins.audit_version_join,
        rollups.audit_mixed_grain,
        rollups.audit_nonadditive_rollup,
        times.audit_arrival_delay,
        times.audit_placeholder_dates,
        units.audit_mixed_units,
    ],
    "Profiling": [
        columns.profile_columns,
        columns.profile_value_patterns,
        columns.audit_types,
        columns.recommend_column_types,
        columns.audit_key_skew,
        columns.audit_schema_drift,
        structure.discover_keys,
        structure.discover_dependencies,
        structure.discover_references,
        estimates.approx_column_cardinality,
        estimates.approx_distinct_summary,
        estimates.approx_value_bands,
        estimates.approx_join_size,
    ],
    "Design": [
        proposal.propose_star_schema,
        aggregates.choose_aggregates,
        aggregates.build_aggregates,
        layout.relayout_fact_table,
    ],
    "Dimensions": [
        members.date_dimension,
        members.flatten_dimension,
        members.assign_keys,
        members.infer_members,
        attributes.junk_dimension,
        attributes.extract_dimension,
        attributes.conform_labels,
        attributes.pivot_attributes,
        hierarchies.audit_hierarchy,
        hierarchies.hierarchy_bridge,
        hierarchies.flatten_ragged_hierarchy,
        hierarchies.hierarchy_rollup,
        duplicates.durable_keys,
        duplicates.duplicate_member_groups,
        duplicates.near_duplicate_members,
    ],
    "History": [
        versions.latest_version,
        versions.build_history,
        versions.bitemporal_history,
        versions.audit_attribute_churn,
        repair.audit_history,
        repair.reconcile_history,
        repair.repair_history,
        lookups.lookup_version,
        lookups.as_was_as_is_totals,
        lookups.mini_dimension,
        lookups.rekey_late_changes,
        statuses.invoice_status_spans,
    ],
    "Facts": [
        invoices.allocate_freight,
        invoices.accumulating_snapshot,
        invoices.convert_currency,
        invoices.local_date_time_keys,
        stock.closing_balance,
        stock.periodic_snapshot,
        stock.derive_stock_movements,
    ],
    "Reports": [
        comparisons.drill_across,
        comparisons.budget_versus_actual,
        comparisons.bridge_weighted_totals,
        totals.summary_table,
        totals.summary_cube,
        totals.period_to_date,
        open_items.receivables_aging,
        open_items.unsold_stock,
    ],
    "Loads": [
        star.rebuild_star_schema,
        extracts.load_payment_extract,
        extracts.load_shipment_payloads,
        accounts.load_account_dimension,
        accounts.merge_full_extract,
        revisions.upsert_invoice_headers,
        revisions.refresh_monthly_summary,
        lines.backfill_late_partitions,
        lines.publish_validated_loads,
        ledger.close_monthly_books,
        upkeep.remap_fact_keys,
        upkeep.archive_old_facts,
        upkeep.erase_deleted_accounts,
    ],
    "Streams": [
        dimensions.stream_latest_version,
        dimensions.stream_build_history,
        facts.stream_load_facts,
        facts.stream_daily_totals,
        facts.stream_stock_balance,
        matching.stream_match_headers,
        monitoring.stream_feed_health,
    ],
    "Learning": [
        categories.predict_product_category,
        twins.match_duplicate_accounts,
        volumes.forecast_load_volume,
    ],
}

JOBS: dict[str, Callable] = {
    job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs
}
