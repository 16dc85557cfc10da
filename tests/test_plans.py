"""Tests for the physical plan properties that the library's performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from eventlake.catalog import QUERIES
from eventlake.operators.fleet import alarms, drivers, telemetry
from eventlake.operators.images import classify, predictions
from eventlake.plans.daily import plan_daily_loads
from eventlake.plans.fleet.alarm_job import load_weather_history
from eventlake.plans.images.classify_job import load_label_lookup, read_stored_objects
from eventlake.sources.tables import scan_table
from eventlake.streaming.enrichment import enriched_messages
from tests.builders import (
    make_assignment,
    make_dataframe,
    make_class_image,
    make_message,
    make_stored_object,
    values,
)

SHUFFLE_PATTERN = re.compile(r"Exchange (hash|range|RoundRobin|Single)")
# The JVM interprets longer methods instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(configure, capsys):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_routing_and_small_assignment_lookup_do_not_shuffle_readings(
    spark, small_dir, plan_of
):
    messages = scan_table(spark, small_dir, "fleet_messages")
    assert not SHUFFLE_PATTERN.search(
        plan_of(
            alarms.route_telemetry(messages, load_weather_history(spark, small_dir))
        )
    )
    assignments = scan_table(spark, small_dir, "driver_assignments")
    plan = plan_of(
        drivers.enrich_driver(telemetry.well_formed(messages), assignments).where(
            "driver_id = 5"
        )
    )
    readings_plan, _ = plan.split("BroadcastExchange")
    assert "Scan parquet" in readings_plan and not SHUFFLE_PATTERN.search(readings_plan)
    assert len(plan) < 20_000


def test_weather_udf_input_excludes_assignment_history(spark, plan_of):
    readings = telemetry.decode_telemetry(
        make_dataframe(spark, "fleet_messages", [make_message(1)])
    )
    assignments = make_dataframe(
        spark, "driver_assignments", [make_assignment(i, -i, 100 + i) for i in range(3)]
    )
    plan = plan_of(
        enriched_messages(readings, lambda: lambda request: (404, None), assignments),
        "formatted",
    )
    (udf_input,) = re.findall(r"\) ArrowEvalPython\nInput (.*)", plan)
    assert (
        "message_id" in udf_input
        and "_history" not in udf_input
        and "_times" not in udf_input
    )


def test_notification_decoding_and_prediction_labeling_do_not_shuffle(
    spark, small_dir, plan_of
):
    assert not SHUFFLE_PATTERN.search(
        plan_of(QUERIES["object_records_all"](spark, small_dir))
    )
    top_k_df = predictions.select_top_k_predictions(
        scan_table(spark, small_dir, "score_vectors")
    )
    labeled_df = classify.label_and_filter_predictions(
        top_k_df, classify.build_class_labels(load_label_lookup(spark, small_dir))
    )
    assert not SHUFFLE_PATTERN.search(plan_of(labeled_df))


@pytest.mark.parametrize(
    ("name", "json_layers"),
    [
        ("telemetry_decode", 1),
        ("weather_enrichment", 1),
        ("publisher_quality_report", 1),
        ("fuel_stats_rollup", 1),
        ("prefix_usage", 2),
    ],
)
def test_body_is_parsed_once_in_jvm_within_jit_method_limit(
    spark, small_dir, plan_of, name, json_layers
):
    df = QUERIES[name](spark, small_dir)
    plan = plan_of(df)
    assert plan.count("from_json(") == json_layers and "Python" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_daily_load_pushes_down_date_filter_and_prunes_columns(
    spark, small_dir, plan_of
):
    messages = plan_daily_loads(
        scan_table(spark, small_dir, "fleet_messages"), "landed_at"
    )[0].rows
    plan = plan_of(telemetry.well_formed(messages).select("car_id"))
    assert "GreaterThanOrEqual(landed_at" in plan and "LessThan(landed_at" in plan
    assert "ReadSchema: struct<landed_at:timestamp,body:binary>" in plan


@pytest.fixture
def stored_plans(spark, plan_of, monkeypatch) -> dict[str, list]:
    """Capture every DataFrame that is checkpointed or written as Parquet during the test."""
    captured = {"checkpoint": [], "parquet": []}

    def spy_on(cls: type, method_name: str) -> None:
        original = getattr(cls, method_name)

        def wrapper(self, *args):
            captured[method_name].append(self._df if cls is DataFrameWriter else self)
            return original(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on(type(spark.range(0)), "checkpoint")
    spy_on(DataFrameWriter, "parquet")
    return captured


@pytest.mark.parametrize(
    "name", ["image_classification_job", "object_fetch", "incremental_scoring_merge"]
)
def test_exchanges_exclude_image_bytes(
    spark, small_dir, as_if_huge, plan_of, stored_plans, name
):
    QUERIES[name](spark, small_dir)
    plans = "".join(
        plan_of(df, "formatted") for dfs in stored_plans.values() for df in dfs
    )
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plans)
    assert (
        "content#" in plans
        and exchange_inputs
        and not any("content#" in columns for columns in exchange_inputs)
    )


def test_small_batch_reads_contents_only_from_matching_files(spark, tables):
    for url in "abc":
        tables.add(
            "stored_objects",
            [
                make_stored_object(url, make_class_image(1)),
                make_stored_object(url * 2, make_class_image(2)),
            ],
        )
    contents = read_stored_objects(
        spark.createDataFrame([("b",), ("missing",)], "url string"), tables.path
    )
    assert (
        values(contents, "url", "content") == [("b", make_class_image(1))]
        and len(contents.inputFiles()) == 1
    )


def test_fleet_job_checkpoints_readings_once_without_broadcasts(
    spark, sample_dir, as_if_huge, stored_plans
):
    QUERIES["fleet_alarm_job"](spark, sample_dir)
    message_count = scan_table(spark, sample_dir, "fleet_messages").count()
    checkpointed_count = sum(
        df.count() for df in stored_plans["checkpoint"] if "message_id" in df.columns
    )
    # The extra rows come from the sample used to detect hot keys.
    assert message_count <= checkpointed_count < 1.1 * message_count
