"""Test planning search requests, writing request files and resuming a stopped run."""

from collections import Counter, defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest

from legwork.plans import planning
from legwork.plans.planning_sql import PARAMETER_MAPS_SQL, PARAMETER_VALUE_CHECK_SQL
from legwork.sinks.versions import DataSet
from legwork.sources.control_sheets import MissingColumnsError, load_sheet
from tests import by_hand
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_table_rows,
    collect_sorted_values,
    write_tables,
)

SINGLE_VALUE_PARAMS = [
    {"element_name": name, "param_value": "1"}
    for name in ("minConnectionTime", "maxStopCount", "daysAfter", "summarizer")
]


def request_path(request: dict) -> str:
    return "workbook_id={workbook_id}/query{query_type}-{flight_type}-batch{batch_number}.xml".format(
        **request
    )


def read_files(folder: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_plans_requests_and_writes_xml_files(spark, any_dir, tmp_path):
    requests_df = planning.plan_search_requests(spark, any_dir, str(tmp_path))
    assert_same_rows(requests_df.drop("request_xml"), by_hand.requests(any_dir))

    requests = collect_rows(requests_df)
    assert read_files(tmp_path / "requests") == {
        request_path(request): request["request_xml"].encode() for request in requests
    }

    attributes = collect_rows(run_sql(any_dir, PARAMETER_MAPS_SQL))
    single_value_params = collect_rows(run_sql(any_dir, PARAMETER_VALUE_CHECK_SQL))
    for request in requests:
        workbook_attributes = [
            row for row in attributes if row["workbook_id"] == request["workbook_id"]
        ]
        param_values = {
            row["element_name"]: row["param_value"] or ""
            for row in single_value_params
            if row["workbook_id"] == request["workbook_id"]
        }
        search = ElementTree.fromstring(request["request_xml"].encode())
        [control], summarizer = search
        service_type, slice_element = control
        nested_tags = [
            element.tag for element in (search, search[0], control, slice_element)
        ]
        assert nested_tags == ["search", "inputs", "searchControl", "slice"]
        for element in (search, control):
            element_attributes = [
                row for row in workbook_attributes if row["element_name"] == element.tag
            ]
            assert element.attrib == {
                row["attribute_name"]: row["param_value"] or ""
                for row in element_attributes
            }
        roles = (
            ["origin", "destination"]
            if request["query_type"] == "ORIGIN"
            else ["destination", "origin"]
        )
        assert [
            (element.tag, element.text or "")
            for element in (summarizer, service_type, *slice_element)
        ] == [
            ("summarizer", param_values["summarizer"]),
            ("permittedServiceType", request["flight_type"]),
            ("date", "2026-03-16"),
            *[
                (name, param_values[name])
                for name in ("minConnectionTime", "maxStopCount", "daysAfter")
            ],
            *[(role, code) for role in roles for code in request[f"{role}s"]],
        ]


@pytest.mark.parametrize(
    ("codes", "sizes"),
    [
        (0, []),
        (1, [1]),
        (15, [15]),
        (16, [15, 1]),
        (30, [15, 15]),
        (481, [15] * 32 + [1]),
    ],
)
def test_batch_boundaries(spark, tmp_path, codes, sizes):
    roles = [{"iata_code": f"C{n}", "origin_mark": "X"} for n in range(codes)]
    data_dir = write_tables(
        tmp_path,
        role_sheet=roles,
        parameter_sheet=SINGLE_VALUE_PARAMS,
        type_sheet=[{"code": "J", "selected": "X"}],
    )
    batches = collect_sorted_values(
        planning.plan_search_requests(spark, data_dir), "batch_number", "origins"
    )
    assert [len(origins) for _, origins in batches] == sizes
    assert [code for _, origins in batches for code in origins] == [
        role["iata_code"] for role in roles
    ]
    assert [batch_number for batch_number, _ in batches] == list(
        range(1, len(sizes) + 1)
    )


def test_sheet_problems_are_reported_and_xml_stays_well_formed(spark, tmp_path):
    # Synthetic cases: an attribute name and a control character that are invalid in XML.
    invalid_params = [
        {"element_name": "search", "attribute_name": 'a="1" b', "param_value": "x"},
        {"element_name": "search", "attribute_name": "note", "param_value": "bell\a"},
    ]
    data_dir = write_tables(
        tmp_path / "in",
        role_sheet=[{"iata_code": "FRA", "origin_mark": "X"}],
        type_sheet=[{"code": "J", "selected": "X"}, {"code": "I", "selected": "X"}],
        parameter_sheet=[
            *SINGLE_VALUE_PARAMS,
            *invalid_params,
            *[
                row | {"workbook_id": 2}
                for row in (SINGLE_VALUE_PARAMS[0], *SINGLE_VALUE_PARAMS[:3])
            ],
        ],
    )
    [request] = collect_rows(
        planning.plan_search_requests(spark, data_dir, str(tmp_path / "out"))
    )
    assert ElementTree.fromstring(request["request_xml"]).attrib == {
        "note": "bell\ufffd"
    }
    assert collect_sorted_values(
        DataSet(spark, f"{tmp_path}/out/reports/sheet_problems").read(), "*"
    ) == [
        (1, "attribute_left_out", 'a="1" b', 1),
        (1, "unknown_flight_type", "I", 1),
        (2, "workbook_rejected", "minConnectionTime", 2),
        (2, "workbook_rejected", "summarizer", 0),
    ]


def test_resume_stopped_run(spark, any_dir, tmp_path):
    versions_by_file = by_hand.group_versions_by_file(
        read_table_rows(any_dir, "result_documents")
    )
    expected = []
    for request in by_hand.requests(any_dir):
        versions = versions_by_file.get(by_hand.answer_file(request), [])
        del request["origins"], request["destinations"]
        status = (
            by_hand.status(versions[-1]).replace("ok", "done") if versions else "absent"
        )
        expected.append(
            request
            | {
                "attempts": len(versions),
                "doc_id": versions[-1]["doc_id"] if versions else None,
                "status": status,
            }
        )
    assert_same_rows(
        planning.resume_stopped_run(spark, any_dir, str(tmp_path)), expected
    )
    assert set(read_files(tmp_path / "requests")) == {
        request_path(row) for row in expected if row["status"] != "done"
    }


def test_search_yield_report(spark, any_dir):
    versions_by_file = by_hand.group_versions_by_file(
        read_table_rows(any_dir, "result_documents")
    )
    totals = defaultdict(Counter)
    for request in by_hand.requests(any_dir):
        counts = totals[request["flight_type"], request["query_type"]]
        counts["requests"] += 1
        for response in versions_by_file.get(by_hand.answer_file(request), [])[-1:]:
            if by_hand.status(response) != "ok":
                counts["unusable"] += 1
                continue
            num_solutions = len(by_hand.find_solution_starts(response))
            counts.update(
                answered=1,
                answered_empty=int(not num_solutions),
                solutions=num_solutions,
            )
            counts.update(
                "rejected" if segment["reason"] else "segments"
                for segment in by_hand.segments(response)
            )
    report_df = planning.search_yield_report(spark, any_dir)
    expected = [
        (*key, *(counts[name] for name in report_df.columns[2:]))
        for key, counts in totals.items()
    ]
    assert collect_sorted_values(report_df, "*") == sorted(expected)


def test_spreadsheet_export_loads_by_column_name(spark, tmp_path):
    (tmp_path / "countries.csv").write_bytes(
        '\ufeffname,region,code,row_id\r\n"Two\nlines",x,NA,1\r\n,y,02,2\r\n'.encode()
    )
    sheet_df = load_sheet(spark, str(tmp_path / "countries.csv"), "country_sheet")
    assert collect_sorted_values(sheet_df, "*") == [
        (1, "NA", "Two\nlines"),
        (2, "02", None),
    ]


def test_plans_requests_from_spreadsheet_exports(spark, tmp_path):
    parameters = "Element,Attribute,Value\n" + "".join(
        f"{row['element_name']},,1\n" for row in SINGLE_VALUE_PARAMS
    )
    files = {"country_sheet.csv": "code,name\nNA,Namibia\n"}
    for workbook_id, codes in {7: "ZRH AMS NA", 8: "NBO"}.items():
        roles = "Notes,IATA Code,Origin,Destination\n" + "".join(
            f",{code},X,\n" for code in codes.split()
        )
        sheets = {
            "role_sheet": roles,
            "type_sheet": "Code,Selected\nJ,X\n",
            "parameter_sheet": parameters,
        }
        files |= {
            f"workbook_id={workbook_id}/{name}.csv": text
            for name, text in sheets.items()
        }
    for name, text in files.items():
        (tmp_path / "exports" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "exports" / name).write_text(text)

    assert ("country_sheet", "NA") in collect_sorted_values(
        planning.import_control_sheets(spark, str(tmp_path)), "sheet", "cell"
    )
    requests_df = planning.plan_search_requests(spark, str(tmp_path))
    assert collect_sorted_values(requests_df, "workbook_id", "origins") == [
        (7, ["ZRH", "AMS", "NA"]),
        (8, ["NBO"]),
    ]


def test_load_sheet_raises_on_missing_required_column(spark, tmp_path):
    (tmp_path / "countries.csv").write_text("row_id,name\n1,Kenya\n")
    with pytest.raises(
        MissingColumnsError, match="country_sheet .* lacks the columns code"
    ):
        load_sheet(spark, str(tmp_path / "countries.csv"), "country_sheet")


def test_requests_include_only_valid_xml_attribute_names(spark, tmp_path):
    names = [
        "xml:lang",
        "xmlns",
        "xmlns:a",
        "a:declared",
        "größe",
        "a·b",
        "nº",
        "b:undeclared",
        "1st",
        "a:b:c",
    ]
    data_dir = write_tables(
        tmp_path,
        role_sheet=[{"iata_code": "FRA", "origin_mark": "X"}],
        parameter_sheet=SINGLE_VALUE_PARAMS
        + [
            {"element_name": "search", "attribute_name": n, "param_value": "u"}
            for n in names
        ],
    )
    search = ElementTree.fromstring(
        planning.plan_search_requests(spark, data_dir).first()["request_xml"]
    )
    assert search.tag == "{u}search"
    assert set(search.attrib) == {
        "{http://www.w3.org/XML/1998/namespace}lang",
        "{u}declared",
        "größe",
        "a·b",
    }


def test_sheet_export_overwrites_previous_export(spark, small_dir, empty_dir, tmp_path):
    assert planning.load_control_sheets(spark, small_dir, str(tmp_path)).count() > 0
    assert planning.load_control_sheets(spark, empty_dir, str(tmp_path)).count() == 0
