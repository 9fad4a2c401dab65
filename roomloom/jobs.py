"""Registry of jobs that read a directory of input tables, grouped by domain."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from roomloom.plans.catalog import current, history, properties
from roomloom.plans.composition import rollups, structure
from roomloom.plans.content import embedding, parsing, semantic, workflow
from roomloom.plans.export import (
    changes,
    curated,
    from_inbox,
    outbox,
    publishing,
    staging,
    sweep,
)
from roomloom.plans.feeds import overrides, parameters, rooms
from roomloom.plans.planning import availability, capacity
from roomloom.plans.previews import file_steps, shape_steps, value_steps
from roomloom.plans.quality import matching, records, values
from roomloom.plans.statistics import segments, setup_models, sketches
from roomloom.streaming import content_index, feed_streams, inbox_streams

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "feeds": (
        rooms.cleanse_rooms,
        rooms.type_rooms,
        rooms.type_setups,
        rooms.unavailable_periods,
        rooms.nest_rooms,
        rooms.room_documents,
        parameters.run_parameters,
        overrides.apply_override_rules,
        overrides.override_rule_audit,
    ),
    "export": (
        publishing.room_export,
        publishing.room_export_id_only,
        publishing.export_folders,
        from_inbox.read_feed_files,
        from_inbox.validate_deliveries,
        from_inbox.room_export_from_files,
        sweep.inbox_sweep,
        curated.curated_export,
        changes.changed_documents_export,
        outbox.hourly_sync_outbox,
        staging.staging_load,
        staging.staging_upsert,
        staging.staging_drift,
        staging.staging_unpack,
    ),
    "quality": (
        records.quarantine_rooms,
        records.measurement_conflicts,
        records.duplicate_room_keys,
        records.masked_id_collisions,
        values.feed_profile,
        values.cast_loss_report,
        matching.run_reconciliation,
        matching.run_parameter_audit,
        matching.orphan_children,
        matching.cross_property_leaks,
        matching.component_link_audit,
    ),
    "catalog": (
        current.current_rooms,
        current.catalog_sync,
        history.room_history,
        history.room_field_changes,
        history.catalog_month_ends,
        history.rekeyed_rooms,
        properties.property_documents,
        properties.property_document_pages,
        properties.document_sizes,
        properties.property_space_summary,
        properties.property_delivery_health,
    ),
    "planning": (
        availability.merged_unavailability,
        availability.availability_calendar,
        availability.free_room_search,
        capacity.capacity_chart,
        capacity.capacity_outliers,
        capacity.standardize_setup_names,
    ),
    "composition": (
        structure.component_closure,
        structure.composition_cycles,
        structure.room_groups,
        structure.conflicting_rooms,
        rollups.inherited_unavailability,
        rollups.combined_area_check,
    ),
    "content": (
        parsing.parse_files,
        parsing.parse_pages,
        embedding.embed_documents,
        embedding.embed_rooms,
        embedding.ingest_pages,
        workflow.ingest_files,
        semantic.embed_files_with_model,
    ),
    "statistics": (
        sketches.approx_distinct_rooms,
        sketches.approx_capacity_quantiles,
        sketches.approx_frequent_values,
        setup_models.estimate_setup_capacity,
        setup_models.classify_setup_type,
        segments.room_segments,
    ),
    "streaming": (
        inbox_streams.room_export_consume_once,
        inbox_streams.stream_delivery_readiness,
        feed_streams.stream_room_documents,
        feed_streams.stream_room_status,
        feed_streams.stream_hourly_feed_quality,
        feed_streams.stream_distinct_setups,
        content_index.ingest_files_stream,
    ),
    "previews": (
        value_steps.value_override,
        value_steps.strip_newlines,
        value_steps.remove_reserved,
        value_steps.mask_reserved,
        value_steps.trim_spaces,
        value_steps.null_tokens,
        value_steps.name_fallback,
        value_steps.float_or_zero,
        value_steps.float_or_null,
        value_steps.lenient_int,
        value_steps.lenient_bool,
        value_steps.open_start,
        value_steps.open_end,
        value_steps.shift_day,
        value_steps.format_bounds,
        shape_steps.project_rooms,
        shape_steps.project_parts,
        shape_steps.project_setups,
        shape_steps.drop_columns,
        shape_steps.pack_part,
        shape_steps.pack_setup,
        shape_steps.collect_parts,
        shape_steps.collect_setups,
        shape_steps.join_parts,
        shape_steps.join_setups,
        shape_steps.join_periods,
        shape_steps.json_document,
        shape_steps.lookup_enrich,
        shape_steps.envelope,
        shape_steps.staging_layout,
        file_steps.csv_sink,
        file_steps.run_export,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
