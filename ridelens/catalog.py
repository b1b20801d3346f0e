"""Registry of all jobs by category, used by the CLI and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridelens.models import (
    delays,
    demand,
    faults,
    flows,
    sampling,
    schedule_changes,
    seasonality,
    sketches,
)
from ridelens.plans.network import connectivity, sequences, transfers
from ridelens.plans.operations import crowding, fleet, reliability, running_times
from ridelens.plans.quality import audits, equipment
from ridelens.plans.reports import fares, passengers, profiles, punctuality, service
from ridelens.plans.ridership import loads, productivity, stops, trends
from ridelens.streaming import completed_work, farebox, monitoring, stop_events
from ridelens.warehouse import incremental, labelled, loading, profiling, publishing

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Standard reports": (
        passengers.route_apc,
        passengers.trip_apc,
        passengers.stop_apc,
        fares.trip_apc_vs_fare,
        fares.stop_apc_vs_fare,
        fares.trip_fare_types,
        fares.stop_fare_types,
        fares.ridership_trends,
        fares.year_end_ridership_trends,
        fares.bike_wheelchair_counts,
        punctuality.trip_otp,
        punctuality.stop_otp,
        punctuality.service_day_otp,
        service.trip_runtime,
        service.revenue_hours,
        service.revenue_hours_preview,
        service.revenue_miles,
        service.revenue_miles_preview,
        profiles.monthly_route_profile,
        profiles.seasonal_route_profile,
    ),
    "Ridership": (
        trends.daily_boardings,
        trends.ridership_year_over_year,
        trends.rolling_ridership,
        trends.ridership_cube,
        trends.fare_mix_by_season,
        stops.accessibility_summary,
        stops.stop_load_profile,
        stops.stop_ranking,
        stops.frequent_stop_fare_pairs,
        loads.balanced_passenger_loads,
        productivity.route_productivity,
        productivity.passenger_miles,
        productivity.hourly_service_supply,
    ),
    "Operations": (
        reliability.timepoint_otp_by_hour,
        reliability.worst_trips,
        reliability.timepoint_retiming,
        reliability.headway_regularity,
        running_times.runtime_by_service_day,
        running_times.segment_travel_times,
        running_times.stop_dwell_times,
        crowding.crowding_episodes,
        fleet.service_delivery,
        fleet.service_span,
        fleet.peak_vehicles,
        fleet.block_deadhead_share,
        fleet.block_layovers,
        fleet.knock_on_delay_chains,
        fleet.match_events_to_work,
    ),
    "Network": (
        transfers.transfer_waits,
        connectivity.hub_travel_times,
        connectivity.route_transfer_counts,
        connectivity.stop_identity_groups,
        sequences.pattern_stop_sequences,
    ),
    "Data quality": (
        audits.key_integrity_audit,
        audits.otp_exclusion_audit,
        audits.fare_count_rule_gap,
        audits.route_source_conflicts,
        equipment.daily_apc_fare_reconciliation,
        equipment.silent_farebox_runs,
        equipment.unpaid_boardings_by_stop,
        equipment.apc_run_balance,
        equipment.apc_coverage,
        equipment.clock_offset_runs,
        equipment.odometer_continuity,
    ),
    "Estimates and models": (
        sketches.approx_delay_percentiles,
        sketches.approx_observed_trip_days,
        sampling.ride_check_sample,
        sampling.otp_confidence_intervals,
        flows.origin_destination_flows,
        seasonality.ridership_seasonal_factors,
        demand.ridership_forecast,
        demand.impute_missing_boards,
        demand.stop_demand_clusters,
        delays.runtime_prediction,
        delays.late_arrival_prediction,
        delays.dwell_time_model,
        faults.counter_fault_detection,
        schedule_changes.schedule_change_effects,
    ),
    "Warehouse": (
        profiling.profile_sources,
        loading.load_operational_tables,
        loading.ingest_extracts,
        incremental.merge_stop_event_deliveries,
        incremental.maintain_monthly_loads,
        labelled.enrich_stop_events,
        labelled.enrich_fare_events,
        labelled.revenue_trip_validation,
        labelled.stop_name_history,
        publishing.publish_all_reports,
        publishing.publish_year_end_reports,
        publishing.publish_report_archive,
    ),
    "Streaming": (
        monitoring.stream_otp_windows,
        monitoring.stream_late_alerts,
        stop_events.stream_distinct_stop_events,
        stop_events.stream_trip_sessions,
        farebox.stream_ridership_trends,
        farebox.stream_apc_fare_match,
        completed_work.stream_revenue_service,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
