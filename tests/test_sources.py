"""Reading and writing CSV sheets, match files, topics and text files."""

import json

import pytest

from tests.support import KICK_OFF, create_df, records, collect_sorted
from touchline import schemas
from touchline.errors import InputError
from touchline.jobs.publish import publish_path
from touchline.operators.match_files import audit_files
from touchline.plans.ingest import publish_match_files
from touchline.sources.sheets import read_aliases, read_sheet, read_sheets, write_sheet
from touchline.sources.text_files import read_notes, write_text_files
from touchline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from touchline.sources.warehouse import Warehouse


def test_sheet_columns_are_resolved_by_name_and_row_order_is_preserved(spark, tmp_path):
    (tmp_path / "teams.csv").write_text(
        'coach,a.b,team\r\n007,x,"Norte, ""N"""\r\n,y, Sur\r\n', encoding="utf-8-sig"
    )
    sheets = read_sheets(spark, str(tmp_path))
    assert collect_sorted(sheets.teams) == [
        (1, 'Norte, "N"', "007", None, None),
        (2, " Sur", None, None, None),
    ]
    assert sheets.players.isEmpty() and "player_profile" in sheets.players.columns


def test_aliases_are_normalized_and_deduplicated(spark, tmp_path):
    lines = [
        "canonical,alias",
        "Peña Norte,Los Rojos",
        "Peña Norte,los-rojos!",
        "Peña Norte,",
    ]
    (tmp_path / "team_aliases.csv").write_text("\n".join(lines), encoding="utf-8")
    assert collect_sorted(read_aliases(spark, str(tmp_path))) == [
        ("peña norte", "los rojos")
    ]


def test_sheet_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a ",
        'say "no"',
        "a,b",
        "two\nlines\r\nand\rmore",
        "\\",
        "#1",
        "null",
        "ñ",
        None,
    ]
    sheet_df = create_df(spark, zip(values, values), schemas.TEAM_ALIASES_SCHEMA)
    write_sheet(sheet_df, str(tmp_path / "sheet.csv"))
    assert collect_sorted(
        read_sheet(
            spark, str(tmp_path / "sheet.csv"), schemas.TEAM_ALIASES_SCHEMA
        ).drop("line_no")
    ) == collect_sorted(sheet_df)


@pytest.fixture
def publish(spark, tmp_path):
    """Provide a helper that writes match files to an inbox, publishes a path in it and returns (result, topic, quarantine)."""
    topic = FolderTopic(str(tmp_path / "topic"))
    quarantine = Warehouse(spark, str(tmp_path))["unreadable_files"]

    def write_and_publish(files, path="", **options):
        for file_name, body in files.items():
            (tmp_path / "inbox" / file_name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / file_name).write_text(body)
        return (
            publish_path(str(tmp_path / "inbox" / path), topic, quarantine, **options),
            topic,
            quarantine,
        )

    return write_and_publish


def test_nested_directories_are_published_in_event_order(spark, publish):
    # The malformed file is synthetic test data.
    files = {
        "a/0 7+.json": '[{"index": 3}, {"index": 1}]',
        "b/c/0 7+.json": '{"index": 2}\n{"match_id": null}',
        "broken.json": "{}\n\n{",
        "ignored.txt": "{}",
    }
    result, topic, quarantine = publish(files)
    assert (result.events, result.matches, result.unreadable_files) == (4, 2, 1)
    messages = [
        (row.message_key, json.loads(row.payload))
        for row in topic.read(spark).orderBy("message_id").collect()
    ]
    assert messages == [
        *(("0 7+", {"match_id": "0 7+", "index": index}) for index in (1, 2, 3)),
        ("unknown_match", {"match_id": None}),
    ]
    quarantined = collect_sorted(
        quarantine.read(),
        "endswith(file_path, 'broken.json')",
        "first_bad_line",
        "body",
    )
    assert quarantined == [(True, 3, "{}\n\n{")]


def test_single_file_accepts_match_id_and_can_be_republished(spark, publish):
    for _ in range(2):
        _, topic, _ = publish({"file.json": "[{}, {}]"}, "file.json", match_id="it's 9")
    messages = collect_sorted(topic.read(spark), "message_id", "message_key")
    assert len(set(messages)) == 4 and {key for _, key in messages} == {"it's 9"}


@pytest.mark.parametrize(
    ("files", "options", "complaint"),
    [
        ({}, {}, "No match file or folder"),
        ({"a.txt": "{}"}, {}, "No '.json' match file"),
        ({"a.json": "[]", "b.json": "["}, {}, "No events were found; 1 unreadable"),
        ({"a.json": "{}"}, {"match_id": "m1"}, "single file only"),
        (
            {"a.json": "{}", "b.json": "{}\n{"},
            {"strict": True},
            "Nothing was sent.*b.json, line 2",
        ),
    ],
)
def test_invalid_input_raises_and_publishes_nothing(
    publish, tmp_path, files, options, complaint
):
    with pytest.raises(InputError, match=complaint):
        publish(files, **options)
    assert not (tmp_path / "topic").exists()


def test_published_payloads_preserve_all_fields_and_types(spark, tables):
    def normalize_payloads(rows):
        events = {
            (row["file_path"], row["event_no"]): json.loads(row["payload"])
            for row in rows
        }
        return {
            key: json.dumps(fields, sort_keys=True) for key, fields in events.items()
        }

    published = records(publish_match_files(spark, tables.folder))
    assert normalize_payloads(published) == normalize_payloads(
        tables.records("SELECT * FROM file_messages")
    )


def test_kafka_records_and_options(spark):
    topic = KafkaTopic("events", "broker:9092")
    assert topic.source_options("latest", 1000) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }
    assert topic.sink_options()["kafka.acks"] == "all"

    outgoing_df = create_df(
        spark,
        [("m1", 2, "b"), ("m1", 1, "a")],
        "message_key string, send_order bigint, payload string",
    )
    assert to_kafka_records(outgoing_df).collect() == [("m1", "a"), ("m1", "b")]

    schema = (
        "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    )
    incoming_df = create_df(
        spark,
        [(0, 5, KICK_OFF, None, "ñ".encode()), (1, 5, KICK_OFF, b"m1", None)],
        schema,
    )
    assert collect_sorted(from_kafka_records(incoming_df)) == [
        (5, KICK_OFF, None, "ñ"),
        (2**48 + 5, KICK_OFF, "m1", None),
    ]


def test_write_text_files_overwrites_existing_files_and_prevents_path_traversal(
    spark, tmp_path
):
    output_dir = tmp_path / "out 1"
    schema = "file_name string, text string"
    write_text_files(
        create_df(spark, [("peña +1.md", "an older, longer text")], schema),
        str(output_dir),
    )
    files = [
        ("peña +1.md", "ñ\r\n"),
        ("../escape.md", "a"),
        ("..%2Fescape.md", "b"),
        ("x" * 300 + ".md", "c"),
    ]
    assert write_text_files(create_df(spark, files, schema), str(output_dir)) == 4
    assert [path.name for path in tmp_path.iterdir()] == ["out 1"] and len(
        list(output_dir.iterdir())
    ) == 4
    assert ("peña +1.md", "ñ\r\n") in collect_sorted(read_notes(spark, str(output_dir)))


def test_underscore_and_dot_prefixed_paths_are_read_once(spark, publish, tmp_path):
    names = ["1", "_2", "_old/3", "a/.b/_c/.4", "a/_5 %[x]", "_day=1/6", "_k=7"]
    result, _, _ = publish({f"{name}.json": "{}" for name in names} | {"_SUCCESS": ""})
    assert collect_sorted(result.messages, "message_key") == sorted(
        (name.rpartition("/")[2],) for name in names
    )
    assert collect_sorted(publish({}, "_2.json")[0].messages, "message_key") == [
        ("_2",)
    ]
    for file_name in ("_index.md", "plain.md"):
        (tmp_path / file_name).write_text("ñ", encoding="utf-8")
    assert collect_sorted(read_notes(spark, str(tmp_path))) == [
        ("_index.md", "ñ"),
        ("plain.md", "ñ"),
    ]


def test_json_files_with_trailing_content_are_quarantined(spark, publish):
    # The malformed files are synthetic test data.
    malformed_bodies = [
        '{"id":"a"},"x":1',
        '[{"id":"a"}],"x":1',
        '[{"id":"a"}],"_is_whole":true}',
    ]
    result, _, quarantine = publish(
        {f"{i}.json": body for i, body in enumerate(["{}", *malformed_bodies])}
    )
    assert result.events == 1 and collect_sorted(quarantine.read(), "body") == sorted(
        (body,) for body in malformed_bodies
    )
    files_df = create_df(
        spark,
        [(f"{i}.json", body) for i, body in enumerate(malformed_bodies)],
        "match_files",
    )
    assert collect_sorted(audit_files(files_df), "valid", "first_bad_line") == [
        (False, 1),
        (False, None),
        (False, None),
    ]


def test_json_array_events_preserve_numeric_precision(publish):
    events = [
        '{"match_id":"m","v":0.12345678901234567890123}',
        '{"match_id":"m","v":[1e400,{"t":"}\\"{"}]}',
    ]
    nested_event = '{"match_id":"m","v":' + '{"a":' * 50 + "1" + "}" * 51
    result, _, _ = publish(
        {"a.json": f"[ {events[0]} ,\n{events[1]}]", "b.json": f"[{nested_event}]"}
    )
    assert [
        row[-1] for row in collect_sorted(result.messages, "send_order", "payload")
    ] == [*events, nested_event]
