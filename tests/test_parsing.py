"""Parsing saved answers and staging their segments."""

from bisect import bisect_right
from collections import Counter
from pathlib import Path

import pytest

from legwork.operators import parsing as steps
from legwork.plans import parsing
from legwork.sinks.staging import StagingTables
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

FLIGHT = '<flight carrier="LH" number="007"/>'
LEG = '<leg origin="FRA" destination="ADD" departure="2026-03-27T14:55+01:00" arrival="2026-03-27T23:55+03:00"/>'
AIRCRAFT = '<aircraft name="Jet &amp; Co" width="W"/>'
SOLUTION = f"<solution>{FLIGHT}{LEG}{AIRCRAFT}</solution>"


def answer(detail: str, before: str = "", after: str = "") -> str:
    return f"<r>{before}<itineraryFullDetail>{detail}</itineraryFullDetail>{after}</r>"


@pytest.fixture
def documents(any_dir):
    return read_table_rows(any_dir, "result_documents")


def test_document_elements(spark, any_dir, documents):
    expected = []
    for document in documents:
        solution_starts = by_hand.find_solution_starts(document)
        seen_tags = set()
        for index, element in enumerate(by_hand.elements(document)):
            seen_tags.add(element.tag)
            expected.append(
                {
                    "doc_id": document["doc_id"],
                    "position": index + 1,
                    "tag": element.tag,
                    "attributes": [
                        {"name": name, "value": element.get(name)}
                        for name in sorted(element.attrib)
                    ],
                    "in_detail": "itineraryFullDetail" in seen_tags,
                    "solution_id": bisect_right(solution_starts, index),
                }
            )
    assert_same_rows(parsing.document_elements(spark, any_dir), expected)


def test_dictionary_rows(spark, any_dir, documents):
    assert_same_rows(
        parsing.dictionary_rows(spark, any_dir), by_hand.entries(documents)
    )


def test_aircraft_dimension(spark, any_dir, documents):
    aircraft_entries = [
        entry for entry in by_hand.entries(documents) if entry["kind"] == "aircraft"
    ]
    actual = collect_sorted_values(
        parsing.aircraft_dimension(spark, any_dir), "code", "name", "width", "mentions"
    )
    expected = Counter(
        (entry["code"], entry["name"], entry["width"]) for entry in aircraft_entries
    )
    assert Counter(actual) == Counter(
        (*attributes, count) for attributes, count in expected.items()
    )


def test_staged_segments(spark, any_dir, documents):
    assert_same_rows(
        parsing.parse_and_stage_segments(spark, any_dir),
        by_hand.parse_valid_segments(documents),
    )


def test_quarantined_segments(spark, any_dir, documents):
    quarantined_df = parsing.quarantined_segments(spark, any_dir)
    rejected = [
        segment
        for document in documents
        for segment in by_hand.segments(document)
        if segment["reason"]
    ]
    assert_same_rows(
        quarantined_df,
        [
            {name: segment[name] for name in quarantined_df.columns}
            for segment in rejected
        ],
    )


def test_parse_counts(spark, any_dir, documents):
    def expected_counts(document):
        status = by_hand.status(document)
        reasons = [segment["reason"] for segment in by_hand.segments(document)]
        return {
            "doc_id": document["doc_id"],
            "workbook_id": document["workbook_id"],
            "status": status,
            "solutions": (
                len(by_hand.find_solution_starts(document)) if status == "ok" else 0
            ),
            "segments": reasons.count(None),
            "rejected": len(reasons) - reasons.count(None),
        }

    assert_same_rows(
        parsing.document_parse_counts(spark, any_dir), map(expected_counts, documents)
    )


def test_reference_table_sizes(spark, any_dir, documents):
    entries = by_hand.entries(documents)

    def select_entries(kind, *columns):
        return [
            tuple(entry[column] for column in columns)
            for entry in entries
            if entry["kind"] == kind
        ]

    cities = {code for (code,) in select_entries("city", "code")} - {None}
    airports = {
        row
        for row in select_entries(
            "airport", "city", "code", "name", "latitude", "longitude"
        )
        if row[0] in cities
    }
    assert collect_sorted_values(
        parsing.reference_table_sizes(spark, any_dir), "*"
    ) == [
        ("aircraft", len(select_entries("aircraft")), 3),
        ("airport", len(airports), 6),
        (
            "carrier",
            len(set(select_entries("carrier", "code", "name", "short_name"))),
            3,
        ),
        ("city", len(cities), 3),
        ("countries", len(read_table_rows(any_dir, "country_sheet")), 2),
    ]


@pytest.mark.parametrize(
    ("body", "valid", "rejected"),
    [
        pytest.param(
            answer(SOLUTION, before=SOLUTION),
            [1],
            [],
            id="solutions before the detail don't count",
        ),
        pytest.param(
            answer(SOLUTION, after=AIRCRAFT),
            [1, 1],
            [],
            id="the last solution never ends",
        ),
        pytest.param(
            answer(f"{FLIGHT}{LEG}{AIRCRAFT}<solution/>{SOLUTION}"),
            [2],
            [],
            id="empty solutions count",
        ),
        pytest.param(
            answer(f"{SOLUTION}<solution>{LEG}{AIRCRAFT}</solution>"),
            [1],
            [(2, "flight")],
            id="no carry-over",
        ),
        pytest.param(
            answer(f"{SOLUTION}<leg origin='AMS'/>{AIRCRAFT}"),
            [1],
            [(1, "leg")],
            id="a bad leg hides a good one",
        ),
        pytest.param(
            answer(SOLUTION.replace(' width="W"', "")),
            [],
            [(1, "aircraft")],
            id="aircraft without width",
        ),
        pytest.param(
            answer(SOLUTION.replace("2026-03-27T14:55+01:00", "")),
            [1],
            [],
            id="an empty time is kept",
        ),
        pytest.param(
            answer(f"<!--{SOLUTION}--><![CDATA[{SOLUTION}]]>"),
            [],
            [],
            id="comments and CDATA are no markup",
        ),
        pytest.param(answer(SOLUTION)[:-1], [], [], id="a cut-off body gives nothing"),
        pytest.param(
            '<?xml version="1.0" encoding="UTF-16"?>' + answer(SOLUTION),
            [1],
            [],
            id="text has no encoding",
        ),
    ],
)
def test_segment_parsing_rules(spark, body, valid, rejected):
    scanned_df = steps.scan_documents(
        make_dataframe(spark, "result_documents", [{"body": body}]), "sightings"
    )
    actual = collect_sorted_values(
        steps.valid_segments(scanned_df), "solution_id", "flight_no", "aircraft"
    )
    assert actual == [(solution_id, "LH007", "Jet & Co") for solution_id in valid]
    assert (
        collect_sorted_values(
            steps.rejected_segments(scanned_df), "solution_id", "reason"
        )
        == rejected
    )


def test_restaging_replaces_only_reprocessed_documents(spark, tmp_path):
    def stage(name, *documents):
        data_dir = write_tables(tmp_path / name, result_documents=documents)
        return collect_sorted_values(
            parsing.parse_and_stage_segments(spark, data_dir, str(tmp_path / "out")),
            "doc_id",
            "solution_id",
        )

    initial = [
        {"body": answer(SOLUTION * 2)},
        {"body": answer(SOLUTION)},
        {"body": answer(SOLUTION)},
        {"body": "<cut"},
    ]
    assert (
        stage("first", *initial)
        == stage("same", *initial)
        == [(1, 1), (1, 2), (2, 1), (3, 1)]
    )
    updates = [
        {"body": answer(SOLUTION)},
        {"body": None},
        {"doc_id": 4, "body": answer(SOLUTION)},
    ]
    assert stage("later", *updates) == [(1, 1), (3, 1), (4, 1)]

    staging = StagingTables(spark, str(tmp_path / "out"))
    assert collect_sorted_values(
        staging.unusable_documents.read(), "doc_id", "status"
    ) == [(2, "malformed")]
    assert list(
        tmp_path.glob(
            "out/segments/*/flight_type=J/query_type=ORIGIN/batch_number=1/part=0/*.parquet"
        )
    )


def test_stages_directory_of_xml_files(spark, tmp_path):
    files = {
        "workbook_id=7/resultsORIGIN-F-batch2.xml": answer(
            "\n".join([SOLUTION] * 2)
        ).encode(),
        "resultsDESTINATION-J-batch10.xml": answer(SOLUTION).encode(),
        # Synthetic case: invalid UTF-8 bytes.
        "workbook_id=7/resultsORIGIN-F-batch3.xml": b"<r>\xff</r>",
        "workbook_id=7/notes (1).xml": answer(SOLUTION).encode(),
    }
    for name, content in files.items():
        path = Path(tmp_path, "saved answers", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    for _ in range(2):
        staged_df = parsing.parse_and_stage_segments(
            spark, "", str(tmp_path / "out"), xml_dir=str(tmp_path / "saved answers")
        )
    assert collect_sorted_values(
        staged_df,
        "workbook_id",
        "flight_type",
        "query_type",
        "batch_number",
        "solution_id",
    ) == [
        (0, "J", "DESTINATION", 10, 1),
        (7, "F", "ORIGIN", 2, 1),
        (7, "F", "ORIGIN", 2, 2),
    ]
    quarantined_df = StagingTables(
        spark, str(tmp_path / "out")
    ).unusable_documents.read()
    assert collect_sorted_values(quarantined_df, "file_name", "status") == [
        ("notes (1).xml", "bad_name"),
        ("resultsORIGIN-F-batch3.xml", "malformed"),
    ]


def test_honours_declared_encoding_and_quarantines_emptied_file(spark, tmp_path):
    xml = '<?xml version="1.0" encoding="ISO-8859-1"?>' + answer(
        SOLUTION.replace("Jet", "Jét")
    )
    path = tmp_path / "xml" / "resultsORIGIN-F-batch1.xml"
    output_dir = str(tmp_path / "out")
    path.parent.mkdir()
    for content, expected in [(xml.encode("latin-1"), [("Jét & Co",)]), (b"", [])]:
        path.write_bytes(content)
        assert (
            collect_sorted_values(
                parsing.parse_and_stage_segments(
                    spark, "", output_dir, str(path.parent)
                ),
                "aircraft",
            )
            == expected
        )
    assert collect_sorted_values(
        StagingTables(spark, output_dir).unusable_documents.read(),
        "file_name",
        "status",
    ) == [(path.name, "malformed")]

    scanned_text_df = steps.scan_documents(
        make_dataframe(spark, "result_documents", [{"body": xml}]), "sightings"
    )
    assert collect_sorted_values(steps.valid_segments(scanned_text_df), "aircraft") == [
        ("Jét & Co",)
    ]
