"""Registry of the queries, batch jobs and streams that can be run by name."""

from eventlake.plans import backfill, census
from eventlake.plans.fleet import (
    alarm_job,
    audits,
    car_reports,
    compaction,
    erasure,
    estimates,
    fuel_reports,
    hindsight,
    replay,
    training,
)
from eventlake.plans.fleet import loads as fleet_loads
from eventlake.plans.images import classify_job, evaluation, folder_job
from eventlake.plans.images import loads as image_loads
from eventlake.plans.images import reports as image_reports
from eventlake.plans.storage import loads as storage_loads
from eventlake.plans.storage import reports as storage_reports
from eventlake.plans.storage import watch_job
from eventlake.streaming import arrivals, enrichment, image_catalog
from eventlake.streaming import cars as car_streams
from eventlake.streaming import fleet as fleet_streams
from eventlake.streaming import fuel as fuel_streams
from eventlake.streaming import images as image_streams
from eventlake.streaming import storage as storage_streams
from eventlake.streaming import weather as weather_streams

# Signature: (spark, data_dir).
QUERIES = {
    query.__name__: query
    for query in (
        alarm_job.telemetry_decode,
        alarm_job.low_pressure_alarms,
        alarm_job.weather_enrichment,
        alarm_job.weather_service_calls,
        alarm_job.driver_enrichment,
        alarm_job.alarm_feed,
        alarm_job.fleet_alarm_job,
        audits.publisher_quality_report,
        audits.watermark_delay_audit,
        audits.weather_coverage_gaps,
        audits.rate_cap_backlog,
        audits.resent_messages,
        hindsight.late_weather_impact,
        hindsight.misattributed_readings,
        car_reports.low_pressure_episodes,
        car_reports.car_trips,
        car_reports.tire_leak_trends,
        car_reports.stuck_sensor_runs,
        car_reports.position_jumps,
        car_reports.pressure_threshold_sweep,
        car_reports.driver_scorecard,
        car_reports.alarm_rate_by_weather,
        car_reports.alarm_zones,
        estimates.active_cars_approx,
        estimates.fuel_quantiles_approx,
        estimates.frequent_alarm_cars_approx,
        fuel_reports.readings_table_load,
        fuel_reports.fuel_window_stats,
        fuel_reports.fuel_window_outliers,
        fuel_reports.fuel_deviation_outliers,
        fuel_reports.fuel_means_beaten,
        fuel_reports.fuel_stats_rollup,
        fuel_reports.worst_fuel_cars,
        fleet_loads.telemetry_archive_load,
        fleet_loads.car_state_upsert,
        fleet_loads.driver_history_merge,
        fleet_loads.fuel_stats_late_merge,
        training.car_weather_effects,
        training.car_behaviour_clusters,
        training.fuel_efficiency_model,
        training.low_pressure_forecast,
        classify_job.image_classification_job,
        classify_job.label_lookup_build,
        classify_job.label_phrases,
        classify_job.cloud_event_urls,
        classify_job.object_fetch,
        classify_job.object_scoring,
        classify_job.top_classes,
        classify_job.labelled_predictions,
        classify_job.prediction_captions,
        evaluation.confidence_threshold_sweep,
        evaluation.model_accuracy_report,
        evaluation.score_calibration,
        evaluation.image_classifier_training,
        image_loads.incremental_scoring_merge,
        image_reports.classification_outcome_rates,
        image_reports.daily_top_labels,
        image_reports.label_coverage_audit,
        storage_loads.object_inventory_merge,
        storage_reports.object_version_history,
        storage_reports.bucket_size_timeline,
        storage_reports.object_lifetimes,
        storage_reports.prefix_usage,
        storage_reports.duplicate_objects,
        storage_reports.bucket_profile_approx,
        storage_reports.topic_delivery_report,
        storage_reports.upload_reconciliation,
        watch_job.storage_watch_job,
        watch_job.pending_subscriptions,
        watch_job.object_records_all,
        backfill.daily_run_ledger,
        census.payload_field_census,
        replay.quarantine_replay_job,
        erasure.driver_erasure_job,
        car_streams.silent_car_stream,
        car_streams.cell_alarm_rate_stream,
        car_streams.rapid_pressure_loss_stream,
        car_streams.alarm_suppression_stream,
        fleet_streams.sensor_routing_stream,
        fleet_streams.fleet_alarm_stream,
        fuel_streams.fuel_stats_stream,
        fuel_streams.fuel_outlier_stream,
        fuel_streams.fuel_above_means_stream,
        arrivals.fuel_batch_alarms_stream,
        enrichment.live_enrichment_stream,
        image_catalog.image_catalog_stream,
        image_streams.caption_outbox_stream,
        storage_streams.storage_action_stream,
        storage_streams.bucket_traffic_stream,
        storage_streams.upload_event_match_stream,
        weather_streams.weather_join_stream,
    )
}

# Signature: (spark, input directory, output_dir).
JOBS = {
    "fleet": alarm_job.run_fleet_job,
    "readings": fuel_reports.run_readings_load,
    "archive": fleet_loads.run_archive_load,
    "car-states": fleet_loads.run_car_state_load,
    "driver-history": fleet_loads.run_driver_history_load,
    "fuel-stats": fleet_loads.run_fuel_stats_load,
    "replay-quarantine": replay.run_quarantine_replay,
    "erase-drivers": erasure.run_driver_erasure,
    "compact-outliers": compaction.run_outlier_compaction,
    "train-segments": training.run_segmentation,
    "train-fuel-model": training.run_fuel_model_training,
    "train-forecast": training.run_forecast_training,
    "storage": watch_job.run_storage_job,
    "envelopes": watch_job.run_envelope_load,
    "inventory": storage_loads.run_inventory_load,
    "labels": classify_job.run_label_build,
    "fetch": classify_job.run_object_fetch,
    "score": classify_job.run_object_scoring,
    "score-new-contents": image_loads.run_score_load,
    "classify": classify_job.run_classification_job,
    "classify-folder": folder_job.run_image_folder_job,
    "train-classifier": evaluation.run_classifier_training,
}

# Signature: (spark, data_dir, run).
STREAMS = {
    "sensor-routing": fleet_streams.start_sensor_routing,
    "fleet-alarms": fleet_streams.start_fleet_alarms,
    "live-enrichment": enrichment.start_live_enrichment,
    "forward": fleet_streams.start_forwarding,
    "weather-join": weather_streams.start_weather_join,
    "fuel-stats": fuel_streams.start_fuel_stats,
    "fuel-outliers": fuel_streams.start_fuel_outliers,
    "fuel-above-means": fuel_streams.start_fuel_above_means,
    "fuel-batch-alarms": arrivals.start_fuel_batch_alarms,
    "alarm-suppression": car_streams.start_alarm_suppression,
    "silent-cars": car_streams.start_silent_cars,
    "pressure-losses": car_streams.start_pressure_losses,
    "cell-alarm-rates": car_streams.start_cell_alarm_rates,
    "storage-actions": storage_streams.start_storage_actions,
    "bucket-traffic": storage_streams.start_bucket_traffic,
    "upload-matches": storage_streams.start_upload_matches,
    "image-catalog": image_catalog.start_image_catalog,
    "caption-outbox": image_streams.start_caption_outbox,
}
