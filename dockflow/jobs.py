"""Registry of all CLI jobs, grouped by category."""

from dockflow.models.affinities import co_received_families
from dockflow.models.anomalies import load_anomaly_scores
from dockflow.models.bookings import (
    booking_outlook,
    delivery_duration_model,
    no_show_model,
)
from dockflow.models.forecast import client_load_forecast
from dockflow.models.load_types import load_profile_clusters
from dockflow.models.matching import (
    item_product_matching,
    product_quantity_reconciliation,
)
from dockflow.models.queues import dock_waiting_forecast
from dockflow.models.scan_times import duration_band_model, unload_time_model
from dockflow.models.slots import dock_slot_planning
from dockflow.models.standards import family_handling_fit, unload_time_factors
from dockflow.plans.catalogue.conflicts import (
    master_data_conflicts,
    supplier_name_duplicates,
)
from dockflow.plans.catalogue.records import product_supplier_names, supplier_directory
from dockflow.plans.deliveries.changes import republish_manifest
from dockflow.plans.deliveries.conflicts import booking_conflicts
from dockflow.plans.deliveries.docks import (
    dock_cargo_lists,
    dock_compatibility,
    dock_daily_schedule,
    dock_vehicle_lists,
)
from dockflow.plans.deliveries.manifest import delivery_manifest, manifest_fanout
from dockflow.plans.deliveries.nested import (
    delivery_goods_value,
    delivery_manifest_nested,
)
from dockflow.plans.deliveries.orders import delivery_groups, purchase_order_progress
from dockflow.plans.ingest.batches import unload_times_in_batches
from dockflow.plans.ingest.corrections import scan_upsert, unload_times_incremental
from dockflow.plans.ingest.export import (
    parse_scan_times,
    scan_export_fields,
    scan_export_ingest,
)
from dockflow.plans.ingest.layouts import import_booking_layout, import_scan_feed
from dockflow.plans.ingest.period import period_load_extract
from dockflow.plans.ingest.ranged import ranged_table_extract
from dockflow.plans.ingest.snapshot import document_snapshot, relational_snapshot
from dockflow.plans.ingest.whole_documents import whole_document_import
from dockflow.plans.invoices.items import (
    invoice_item_csv_round_trip,
    invoice_item_summary,
    item_price_outliers,
)
from dockflow.plans.invoices.links import (
    delivery_load_links,
    invoice_reconciliation,
    quantity_reconciliation,
)
from dockflow.plans.invoices.receipts import load_invoice_lists
from dockflow.plans.mart.audits import (
    invoice_coverage,
    multi_invoice_rows,
    row_count_audit,
)
from dockflow.plans.mart.backfill import add_invoices_to_csv, backfill_saved_mart
from dockflow.plans.mart.build import unload_time_mart
from dockflow.plans.mart.deliveries import delivery_unload_mart
from dockflow.plans.mart.exploration import first_rows, sampled_unload_mart
from dockflow.plans.mart.facts import unload_fact_table
from dockflow.plans.mart.legacy import import_legacy_mart
from dockflow.plans.performance.clients import (
    client_month_unload_rollup,
    daily_unload_trend,
    slowest_products_per_client,
)
from dockflow.plans.performance.docks import (
    delivery_punctuality,
    dock_occupancy,
    dock_unload_performance,
)
from dockflow.plans.performance.loads import load_summary, peak_open_loads
from dockflow.plans.performance.products import (
    duration_outliers,
    family_unload_profile,
    product_time_pareto,
    supplier_unload_scorecard,
)
from dockflow.plans.performance.track_record import delivery_track_record
from dockflow.plans.publishing import publish_all_outputs
from dockflow.plans.quality.keys import invoice_key_validation, reference_integrity
from dockflow.plans.quality.repair import invoice_key_repair
from dockflow.plans.quality.scans import scan_validation
from dockflow.plans.scans.durations import (
    late_scans,
    scan_durations,
    scan_gap_table,
    scan_sequence,
)
from dockflow.plans.scans.profiles import (
    distinct_loads,
    duration_band_counts,
    duration_summary,
    scan_frequency_histogram,
    scans_per_load,
)
from dockflow.plans.scans.selections import (
    listed_load_scans,
    repeated_load_scans,
    whole_load_sample,
)
from dockflow.plans.scans.sketches import (
    approx_distinct_counts,
    approx_duration_quantiles,
    approx_frequent_products,
)
from dockflow.streaming.boards import (
    stream_family_receipts,
    stream_hourly_throughput,
    stream_load_progress,
)
from dockflow.streaming.ingest import stream_export_upsert, stream_scan_dedup
from dockflow.streaming.invoices import (
    stream_delivery_receipts,
    stream_invoice_backfill,
)
from dockflow.streaming.timelines import stream_unload_times, stream_work_sessions

JOBS_BY_CATEGORY = {
    "Publishing": (publish_all_outputs,),
    "Deliveries": (
        delivery_manifest,
        republish_manifest,
        delivery_manifest_nested,
        manifest_fanout,
        dock_compatibility,
        dock_daily_schedule,
        booking_conflicts,
        delivery_goods_value,
        purchase_order_progress,
        delivery_groups,
        dock_vehicle_lists,
        dock_cargo_lists,
    ),
    "The mart": (
        unload_time_mart,
        sampled_unload_mart,
        invoice_coverage,
        multi_invoice_rows,
        row_count_audit,
        unload_fact_table,
        first_rows,
        backfill_saved_mart,
        add_invoices_to_csv,
        delivery_unload_mart,
        import_legacy_mart,
    ),
    "Scans": (
        scan_durations,
        scan_gap_table,
        scan_sequence,
        repeated_load_scans,
        listed_load_scans,
        scans_per_load,
        scan_frequency_histogram,
        duration_summary,
        duration_band_counts,
        late_scans,
        approx_duration_quantiles,
        approx_distinct_counts,
        approx_frequent_products,
        whole_load_sample,
        distinct_loads,
    ),
    "Ingest": (
        unload_times_in_batches,
        relational_snapshot,
        ranged_table_extract,
        period_load_extract,
        document_snapshot,
        whole_document_import,
        import_booking_layout,
        import_scan_feed,
        scan_export_ingest,
        scan_upsert,
        unload_times_incremental,
        parse_scan_times,
        scan_export_fields,
    ),
    "Master data": (
        supplier_directory,
        product_supplier_names,
        master_data_conflicts,
        supplier_name_duplicates,
    ),
    "Invoices": (
        invoice_item_csv_round_trip,
        load_invoice_lists,
        invoice_item_summary,
        delivery_load_links,
        invoice_reconciliation,
        quantity_reconciliation,
        item_price_outliers,
    ),
    "Performance": (
        load_summary,
        client_month_unload_rollup,
        family_unload_profile,
        supplier_unload_scorecard,
        slowest_products_per_client,
        daily_unload_trend,
        duration_outliers,
        peak_open_loads,
        product_time_pareto,
        delivery_punctuality,
        delivery_track_record,
        dock_unload_performance,
        dock_occupancy,
    ),
    "Quality": (
        scan_validation,
        reference_integrity,
        invoice_key_validation,
        invoice_key_repair,
    ),
    "Streaming": (
        stream_unload_times,
        stream_export_upsert,
        stream_scan_dedup,
        stream_hourly_throughput,
        stream_load_progress,
        stream_work_sessions,
        stream_family_receipts,
        stream_invoice_backfill,
        stream_delivery_receipts,
    ),
    "Models": (
        unload_time_factors,
        co_received_families,
        dock_slot_planning,
        dock_waiting_forecast,
        family_handling_fit,
        unload_time_model,
        duration_band_model,
        delivery_duration_model,
        no_show_model,
        booking_outlook,
        client_load_forecast,
        load_profile_clusters,
        load_anomaly_scores,
        item_product_matching,
        product_quantity_reconciliation,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
