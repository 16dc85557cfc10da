"""Tests for notification decoding and the storage job's outputs. The malformed bodies are synthetic."""

import json

import pytest

from eventlake.operators.storage import inventory, notifications
from eventlake.plans.storage.watch_job import (
    pending_subscriptions,
    run_envelope_load,
    run_storage_job,
)
from eventlake.sources.snapshots import SnapshotTable
from tests.builders import ABSENT, make_dataframe, record, make_request, values


def build_notifications_df(spark, *rows):
    return make_dataframe(spark, "storage_notifications", list(rows))


def test_each_request_gets_first_matching_outcome(spark):
    cases = [
        (make_request(0, body="ping"), "bad_envelope"),
        (make_request(1, record(), Message={}), "bad_envelope"),
        (
            make_request(2, Type="SubscriptionConfirmation", Message="Please confirm"),
            "subscription",
        ),
        (
            make_request(3, Type="subscriptionconfirmation", Message="Please confirm"),
            "bad_message",
        ),
        (make_request(4, record(), record(size="10")), "bad_message"),
        (make_request(5, record(size=2**63)), "bad_message"),
        (make_request(6, record() | {"responseElements": {"id": 1}}), "bad_message"),
        (make_request(7), "no_records"),
        (make_request(8, Message='{"records":[{}]}'), "no_records"),
        (make_request(9, record(), Type=ABSENT), "change"),
        (make_request(10, {}), "change"),
    ]
    decoded_df = notifications.decode_requests(
        build_notifications_df(spark, *(row for row, _ in cases))
    )
    assert values(decoded_df, "request_id", "outcome") == list(
        enumerate(outcome for _, outcome in cases)
    )


def test_extracts_first_or_all_records_without_url_decoding_keys(spark):
    decoded_df = notifications.decode_requests(
        build_notifications_df(spark, make_request(1, record("a+b%3Ac", size=1024), {}))
    )
    columns = ["bucket", "object_key", "size_bytes"]
    assert values(notifications.extract_object_changes(decoded_df), *columns) == [
        ("photos", "a+b%3Ac", 1024)
    ]
    all_changes = notifications.extract_object_changes(decoded_df, "all")
    assert values(all_changes, *columns) == [("", "", 0), ("photos", "a+b%3Ac", 1024)]
    with pytest.raises(ValueError, match="which"):
        notifications.extract_object_changes(decoded_df, "last")


def test_sequencers_compare_numerically_and_ties_keep_first_delivery(spark):
    long_sequencer = "1" + "0" * 20
    df = build_notifications_df(
        spark,
        make_request(1, record(sequencer="F" * 20, size=1)),
        make_request(
            2,
            record(sequencer=f"00{long_sequencer}", size=2),
            record(sequencer=long_sequencer, size=3),
        ),
        make_request(3, record(sequencer=long_sequencer, size=4)),
    )
    assert values(
        inventory.get_latest_changes(inventory.complete_records(df)),
        "sequencer",
        "size_bytes",
    ) == [(long_sequencer, 2)]


def test_outputs_reconcile_with_input_and_are_overwritten_on_rerun(
    spark, tables, output_dir
):
    subscription = make_request(
        2,
        Type="SubscriptionConfirmation",
        Message="Hi",
        SubscribeURL="https://confirm.example/",
    )
    tables.add(
        "storage_notifications",
        [make_request(1, record()), subscription, make_request(3, body="ping")],
    )
    run_storage_job(spark, tables.path, output_dir)
    assert values(run_storage_job(spark, tables.path, output_dir), "request_id") == [
        1,
        2,
        3,
    ]
    subscriptions = SnapshotTable(spark, f"{output_dir}/subscriptions").read()
    rejects = SnapshotTable(spark, f"{output_dir}/rejects").read()
    assert values(subscriptions, "topic_arn", "message", "subscribe_url") == [
        ("topic-a", "Hi", "https://confirm.example/")
    ]
    assert values(rejects, "reason", "body") == [("bad_envelope", "ping")]


def test_malformed_envelopes_are_quarantined_with_source_file(
    spark, tmp_path, output_dir
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "good.json").write_text(
        json.dumps({"request_id": 1, "body": '{\n"Subject":"é"}'})
    )
    (landing_dir / "bad.json").write_text(json.dumps({"request_id": 2, "body": ""}))
    envelopes = run_envelope_load(spark, str(landing_dir), output_dir)
    assert values(envelopes, "request_id", "body_bytes", "subject") == [
        (1, 17, "é"),
        (2, 0, None),
    ]
    (source_file,) = values(
        SnapshotTable(spark, f"{output_dir}/quarantine").read(), "source_file"
    )
    assert source_file.endswith("/bad.json")


def test_subscription_is_detected_by_type_even_with_unicode_escapes(spark, tables):
    escaped_request = make_request(
        1, body=r'{"Type":"\u0053ubscriptionConfirmation","TopicArn":"escaped"}'
    )
    tables.add(
        "storage_notifications",
        [escaped_request, make_request(2, Subject="SubscriptionConfirmation")],
    )
    assert values(pending_subscriptions(spark, tables.path), "topic_arn") == ["escaped"]


def test_duplicate_json_key_uses_last_value(spark):
    duplicate_key_request = make_request(
        1, body='{"Note":1,"Note":2,"TopicArn":"first","TopicArn":"last"}'
    )
    assert values(
        notifications.decode_notifications(
            build_notifications_df(spark, duplicate_key_request)
        ),
        "topic_arn",
    ) == ["last"]


def test_envelope_and_message_must_each_be_single_json_object(spark):
    envelope = make_request(0, record())["body"]
    message = json.dumps({"Records": [record()]})
    suffixes = [
        " junk",
        "}}x",
        envelope,
        f",{envelope}",
        "]}",
        '],"items":[{},{}',
        " \r\n\t",
    ]
    rows = [
        make_request(i, body=envelope + suffix) for i, suffix in enumerate(suffixes)
    ]
    rows += [
        make_request(10 + i, Message=message + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    outcomes = [
        outcome
        for _, outcome in values(
            notifications.decode_requests(build_notifications_df(spark, *rows)),
            "request_id",
            "outcome",
        )
    ]
    assert outcomes == ["bad_envelope"] * 6 + ["change"] + ["bad_message"] * 6 + [
        "change"
    ]


def test_extracts_fields_from_fully_populated_record(spark):
    # All names, addresses and IDs are synthetic.
    full_record = {
        "eventVersion": "2.1",
        "eventSource": "example:store",
        "awsRegion": "xx-north-9",
        "eventTime": "2025-03-10T00:00:42.000Z",
        "eventName": "ObjectCreated:Copy",
        "userIdentity": {"principalId": "uploader-17"},
        "requestParameters": {"sourceIPAddress": "192.0.2.44"},
        "responseElements": {"request-id": "r-1", "host-id": "h/2+3="},
        "s3": {
            "s3SchemaVersion": "1.0",
            "configurationId": "watch-all",
            "bucket": {
                "name": "albums",
                "ownerIdentity": {"principalId": "owner-3"},
                "arn": "arn:example:::albums",
            },
            "object": {
                "key": "2025/an+otter.pgm",
                "size": 2**33,
                "eTag": "e7",
                "versionId": "v.2",
                "sequencer": "0A",
            },
        },
    }
    expected = {
        "envelope_type": "Notification",
        "notification_id": "m4",
        "topic_arn": "topic-a",
        "subject": "New object",
        "sent_at": 49,
        "event_name": "ObjectCreated:Copy",
        "event_time": 42,
        "region_name": "xx-north-9",
        "principal_id": "uploader-17",
        "source_ip": "192.0.2.44",
        "bucket": "albums",
        "object_key": "2025/an+otter.pgm",
        "size_bytes": 2**33,
        "etag": "e7",
        "version_id": "v.2",
        "sequencer": "0A",
    }
    decoded_df = notifications.decode_requests(
        build_notifications_df(
            spark, make_request(8, full_record, second=50, Subject="New object")
        )
    )
    assert values(notifications.extract_object_changes(decoded_df), *expected) == [
        tuple(expected.values())
    ]


def test_loads_one_envelope_per_raw_file(spark, tmp_path, output_dir):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "good").write_text('{\n"Subject":"é"}\n')
    (tmp_path / "landing" / "bad").write_text("ping")
    envelopes = run_envelope_load(
        spark, f"{tmp_path}/landing", output_dir, body_per_file=True
    )
    assert values(envelopes, "well_formed", "subject") == [(False, None), (True, "é")]
