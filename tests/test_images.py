"""Tests for label parsing, scoring, ranking and the classification job. The corrupt files are synthetic."""

import math

import numpy as np
import pytest

from eventlake.models.image import FunctionModel, LinearImageModel, block_features
from eventlake.operators.images import events, labels, predictions
from eventlake.operators.images.scoring import best_class_and_score, score_objects
from eventlake.plans.images.classify_job import (
    run_classification_job,
    run_label_build,
    run_object_fetch,
    score_uploads_with_network,
)
from eventlake.plans.images.folder_job import run_image_folder_job
from eventlake.sources.snapshots import SnapshotTable
from tests.builders import (
    add_model,
    timestamp_at,
    make_class_entries,
    make_event,
    make_dataframe,
    make_class_image,
    make_lines,
    encode_pgm,
    make_stored_object,
    values,
)


def test_label_build_reads_text_files_and_keeps_last_entry_per_key(
    spark, tmp_path, output_dir
):
    (tmp_path / "names-1.txt").write_text(
        "n1\tfirst\n\nn2   otter, river otter\tchecked\r\nn1 second\n"
    )
    (tmp_path / "names-2.txt").write_text("n1\tthird\nn3\tunused\n")
    (tmp_path / "classes.txt").write_text(
        "\n".join(
            line["line_text"]
            for line in make_class_entries((4, "n9"), (5, "n2"), (4, "n1"))
        )
    )
    lookup_df = run_label_build(
        spark,
        "no tables",
        output_dir,
        f"{tmp_path}/names-*.txt",
        f"{tmp_path}/classes.txt",
    )
    assert values(lookup_df, "class_id", "uid", "label") == [
        (4, "n1", "third"),
        (5, "n2", "otter, river otter"),
    ]


@pytest.mark.parametrize(
    ("names", "classes", "complaint"),
    [
        (
            make_lines("n1 otter", "no uid here"),
            make_class_entries((1, "n1")),
            "line 2 of the label file: 'no uid here'",
        ),
        (
            make_lines("n1 otter"),
            make_class_entries((1, "n1"), (2, "n2")),
            "no label for uid 'n2'",
        ),
        (
            make_lines("n1 otter"),
            make_class_entries(("one", "n1")),
            "line 2 of the class file",
        ),
        (
            make_lines("n1 otter"),
            make_lines("  target_class: 1"),
            "line 1 of the class file",
        ),
    ],
)
def test_invalid_label_files_raise_descriptive_error_without_publishing(
    spark, tables, output_dir, names, classes, complaint
):
    tables.add("label_name_lines", names).add("class_map_lines", classes)
    with pytest.raises(labels.LabelFileError, match=complaint):
        run_label_build(spark, tables.path, output_dir)
    assert not SnapshotTable(spark, f"{output_dir}/label_lookup").exists()


def test_label_phrase_articles_follow_spelling_rules_and_overrides(spark):
    expected_phrases = {
        "Otter, river otter": "an otter",
        "hourglass": "a hourglass",
        "DRUMS": "drums",
        "ibis": "an ibis",
        "Éclair,puff": "a éclair,puff",
        "geese": "geese",
        "Lens": "a lens",
    }
    lookup_df = spark.createDataFrame(
        [(label,) for label in expected_phrases], "label string"
    )
    assert (
        dict(
            values(
                labels.add_label_phrases(lookup_df, {"geese": True, "lens": False}),
                "label",
                "phrase",
            )
        )
        == expected_phrases
    )


def test_top_k_ranks_nan_first_and_breaks_ties_by_higher_class_id(spark):
    score_row = {
        "event_id": "a",
        "scored_at": timestamp_at(0),
        "scores": [0.2, 0.5, 0.5, None, 0.0, math.nan],
    }
    scores_df = make_dataframe(spark, "score_vectors", [score_row, score_row])
    ranked_df = predictions.explode_top_k_classes(scores_df, k=9, once_per="event_id")
    assert values(ranked_df, "rank_no", "class_id") == [
        (1, 5),
        (2, 2),
        (3, 1),
        (4, 0),
        (5, 4),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        predictions.explode_top_k_classes(scores_df, k=0)


def test_captions_truncate_upcast_score_and_use_all_templates(spark):
    rows = [(str(i), "an otter", 0.29) for i in range(50)]
    predictions_df = spark.createDataFrame(
        rows, "event_id string, phrase string, score float"
    )
    captions = set(values(predictions.caption_predictions(predictions_df), "caption"))
    assert len(captions) == 5
    assert all("an otter" in caption and "28%" in caption for caption in captions)


def test_features_are_block_means_in_row_major_order():
    pixels = np.random.default_rng(1).integers(0, 256, (16, 24))
    block_means = [
        pixels[y : y + 2, x : x + 3].mean() / 255
        for y in range(0, 16, 2)
        for x in range(0, 24, 3)
    ]
    assert block_features(encode_pgm(pixels)) == pytest.approx(block_means)


@pytest.mark.parametrize("weights", [[1.0] * 63, [math.inf] * 64, [None] * 64])
def test_model_requires_64_finite_weights_per_class(spark, weights):
    with pytest.raises(ValueError, match="Class 3"):
        LinearImageModel.from_table(
            make_dataframe(
                spark,
                "model_weights",
                [{"class_index": 3, "bias": 0.0, "weights": weights}],
            )
        )


def test_scoring_and_ranking_support_large_sparse_class_ids(spark):
    rows = [
        {"class_index": index, "bias": 0.0, "weights": [0.0] * 64}
        for index in (2_000_000_000, 1)
    ]
    model = LinearImageModel.from_table(make_dataframe(spark, "model_weights", rows))
    scored_df = score_objects(
        make_dataframe(
            spark, "stored_objects", [make_stored_object("a", make_class_image(1))]
        ),
        lambda: model,
    )
    assert values(scored_df, "scores", "class_ids") == [
        ([0.5, 0.5], [1, 2_000_000_000])
    ]
    assert tuple(scored_df.select(*best_class_and_score()).first()) == (
        2_000_000_000,
        0.5,
    )
    assert values(
        predictions.explode_top_k_classes(scored_df), "rank_no", "class_id"
    ) == [(1, 2_000_000_000), (2, 1)]


def test_decode_error_fails_row_but_missing_dependency_fails_job(spark):
    def score_with_decode_error(error_type: type[Exception]):
        def decode(content: bytes):
            if content == b"bad":
                raise error_type("can't decode")
            return np.ones(1)

        objects_df = make_dataframe(
            spark,
            "stored_objects",
            [make_stored_object("a", b"bad"), make_stored_object("b", b"good")],
        )
        return values(
            score_objects(
                objects_df, lambda: FunctionModel(decode, lambda inputs: inputs)
            ),
            "url",
            "status",
        )

    assert score_with_decode_error(OSError) == [("a", "bad_image"), ("b", "scored")]
    with pytest.raises(Exception, match="ModuleNotFoundError"):
        score_with_decode_error(ModuleNotFoundError)


def test_cloud_event_parsing_requires_single_json_object_and_allows_duplicate_keys(
    spark,
):
    blob_type_field = f'"eventType":"{events.BLOB_UPLOAD}"'
    cases = [
        (events.BLOB_UPLOAD, '{"url":"u"} junk', "malformed", None),
        (events.BLOB_UPLOAD, '{"url":"first","url":"last"}\n', "resolved", "last"),
        (None, '{"eventType":"x","data":{"n":1,"n":2}}', "unsupported", None),
        (None, '{"eventType":"x","data":""}', "unsupported", None),
        (
            None,
            f'{{{blob_type_field},"data":{{"url":"u","n":1,"n":2}}}}',
            "resolved",
            "u",
        ),
        (None, f'{{{blob_type_field},"data":{{"url":"u"}}}} junk', "malformed", None),
        (
            None,
            f'{{{blob_type_field},"data":"{{\\"url\\":\\"u\\"}}"}}',
            "malformed",
            None,
        ),
    ]
    rows = [
        make_event(str(i), "") | {"event_type": event_type, "body": body}
        for i, (event_type, body, *_) in enumerate(cases)
    ]
    resolved_rows = values(
        events.extract_event_urls(make_dataframe(spark, "cloud_events", rows)),
        "event_id",
        "outcome",
        "url",
    )
    assert [row[1:] for row in resolved_rows] == [case[2:] for case in cases]


def test_custom_model_loads_once_per_task_and_scores_in_batches(spark):
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return FunctionModel(
            lambda content: np.array([float(content)]),
            lambda inputs: inputs * 0 + len(inputs),
        )

    rows = [
        make_stored_object(str(i), content)
        for i, content in enumerate([b"1", b"2", b"bad", b"4", None])
    ]
    scored_rows = score_objects(
        make_dataframe(spark, "stored_objects", rows).coalesce(1),
        load_model,
        batch_size=2,
    ).collect()
    assert [(row.status, row.scores) for row in scored_rows] == [
        ("scored", [2]),
        ("scored", [2]),
        ("bad_image", None),
        ("scored", [1]),
        ("no_content", None),
    ]
    assert load_count.value == 1


def test_downloads_are_deduplicated_by_url_and_failures_are_isolated(spark):
    download_count = spark.sparkContext.accumulator(0)

    def fetch(url):
        download_count.add(1)
        return {"here": b"abc"}[url]

    upload_events = [
        make_event("a", "here"),
        make_event("b", "\there "),
        make_event("c", "gone"),
    ]
    resolved_df = events.extract_event_urls(
        make_dataframe(spark, "cloud_events", upload_events)
    )
    fetched_df = events.fetch_objects(
        resolved_df, events.download_objects(resolved_df, lambda: fetch)
    )
    assert values(fetched_df, "event_id", "fetched", "size_bytes") == [
        ("a", True, 3),
        ("b", True, 3),
        ("c", False, None),
    ]
    assert download_count.value == 2


@pytest.fixture
def uploads(tables):
    object_rows = [
        make_stored_object("otter", make_class_image(1)),
        make_stored_object("faint", make_class_image(2, 90)),
        make_stored_object("unlabelled", make_class_image(0)),
    ]
    object_rows += [
        make_stored_object("text", b"text"),
        make_stored_object("unreadable", None),
        make_stored_object("unannounced", make_class_image(1)),
    ]
    event_rows = [
        make_event(url, url)
        for url in (
            "otter",
            "otter",
            "faint",
            "unlabelled",
            "text",
            "unreadable",
            "missing",
        )
    ]
    event_rows += [
        make_event("other", "otter") | {"event_type": ""},
        make_event("cut", "otter") | {"body": '{"url":'},
    ]
    return (
        add_model(tables)
        .add("stored_objects", object_rows)
        .add("cloud_events", event_rows)
        .path
    )


def test_classification_writes_one_outcome_per_event_and_only_captions_to_outbox(
    spark, uploads, output_dir
):
    run_classification_job(spark, uploads, output_dir)
    outcomes_df = run_classification_job(spark, uploads, output_dir, threshold=0.5)
    assert values(outcomes_df, "event_id", "outcome", "status") == [
        ("cut", "malformed", 500),
        ("faint", "not_confident", 503),
        ("missing", "fetch_failed", 503),
        ("other", "unsupported", None),
        ("otter", "ok", 200),
        ("text", "bad_image", 500),
        ("unlabelled", "unknown_class", 500),
        ("unreadable", "fetch_failed", 503),
    ]
    assert values(
        SnapshotTable(spark, f"{output_dir}/outbox").read(), "media_url", "phrase"
    ) == [("otter", "an otter")]


def test_download_hosts_bypasses_stored_objects_and_rejects_unlisted_hosts(
    spark, uploads, output_dir
):
    outcomes_df = run_classification_job(
        spark, uploads, output_dir, download_hosts=["objects.example"]
    )
    assert set(values(outcomes_df, "outcome")) == {
        "fetch_failed",
        "malformed",
        "unsupported",
    }


def test_model_load_failure_aborts_job_before_writing_output(
    spark, uploads, output_dir
):
    def load_model():
        raise OSError("no such model")

    with pytest.raises(OSError, match="no such model"):
        run_classification_job(spark, uploads, output_dir, load_model=load_model)
    assert not SnapshotTable(spark, f"{output_dir}/outcomes").exists()


def test_object_fetch_stores_referenced_objects_and_records_failures(
    spark, uploads, output_dir
):
    run_object_fetch(spark, uploads, output_dir)
    fetched_df, failed_df = (
        SnapshotTable(spark, f"{output_dir}/{name}").read()
        for name in ("fetched", "failed_downloads")
    )
    assert values(fetched_df, "url") == ["faint", "otter", "text", "unlabelled"]
    assert values(failed_df, "url") == ["missing", "unreadable"]


def test_onnx_model_scores_objects_from_upload_events(spark, uploads):
    # Serialized ONNX model whose graph is a single Softmax node.
    onnx_model = bytes.fromhex(
        "08083a2a0a0f0a01781201792207536f66746d61781201675a"
        "090a017812040a02080162090a017912040a0208014202100d"
    )
    scored_df = score_uploads_with_network(spark, uploads, onnx_model, block_features)
    assert values(
        scored_df.where("event_id IN ('missing', 'otter', 'text')"),
        "status",
        "best_class",
        "best_score",
    ) == [
        ("bad_image", None, None),
        ("fetch_failed", None, None),
        ("scored", 1, pytest.approx(math.e / (math.e + 63))),
    ]


def test_folder_job_classifies_image_files_using_text_label_files(
    spark, tables, tmp_path, output_dir
):
    image_dir = tmp_path / "my images" / "100% wild"
    image_dir.mkdir(parents=True)
    for name, content in {
        "otter.pgm": make_class_image(1),
        "unlabelled.pgm": make_class_image(0),
        "empty+": b"",
    }.items():
        (image_dir / name).write_bytes(content)
    (tmp_path / "names.txt").write_text(
        "".join(f"n{class_id} class {class_id}\n" for class_id in range(1, 7))
    )
    class_entries = make_class_entries(
        *((class_id, f"n{class_id}") for class_id in range(1, 7))
    )
    (tmp_path / "classes.txt").write_text(
        "\n".join(line["line_text"] for line in class_entries)
    )
    label_paths = f"{tmp_path}/names.txt", f"{tmp_path}/classes.txt"
    result_df = run_image_folder_job(
        spark,
        str(image_dir.parent),
        output_dir,
        *label_paths,
        model_dir=add_model(tables).path,
    )
    assert values(result_df, "path", "rank_no", "outcome", "label") == [
        ("100% wild/empty+", 0, "bad_image", None),
        *(
            ("100% wild/otter.pgm", rank, "ok", f"class {class_id}")
            for rank, class_id in enumerate([1, 6, 5, 4, 3], 1)
        ),
        ("100% wild/unlabelled.pgm", 0, "unknown_class", None),
    ]
