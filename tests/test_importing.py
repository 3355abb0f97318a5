"""Test importing files with headers. All test files, including the malformed ones, are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from legwork.plans import importing, serving
from legwork.session import settings
from legwork.sinks.versions import DataSet
from legwork.sources.headed_files import read_files_with_headers
from legwork.storage import WorkFolder
from tests.support import NO_BROADCAST, collect_sorted_values

FIRST, SECOND, THIRD = (f"2026-03-0{day} 00:00:00" for day in (1, 2, 3))
FILES = {
    "first.csv": f',UPDATED,mode,Origin Latitude,Flights\n0,{FIRST},air,1.50," a,""b""\\\n"\n1,{FIRST},nan,,NA\n',
    "second.csv": f",Flights,Updated\n0,also in Parquet,{SECOND}\n",
    "empty run.csv": '""\n',
    "no bytes.csv": "",
    "ragged.csv": f",Flights,Updated\n0,a,{THIRD},b\n",
    "undated.csv": f",Flights,Updated\n0,a,{THIRD}\n1,b,yesterday\n",
    "cut off.parquet": "PAR1",
}


def test_each_run_is_imported_once_and_is_searchable(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    for name, text in FILES.items():
        (input_dir / name).write_text(text)
    pq.write_table(
        pa.table({"Flights": ["P1"], "Mode": ["None"], "Updated": [SECOND]}),
        input_dir / "latest.parquet",
    )
    importing.import_published_files(spark, str(input_dir), output_dir, workbook_id=7)
    (input_dir / "third.csv").write_text(f"Mode,Updated\nair,{THIRD}\n")
    imported_df = importing.import_published_files(
        spark, str(input_dir), output_dir, workbook_id=7
    )

    assert collect_sorted_values(
        imported_df,
        "workbook_id",
        "updated",
        "source",
        "flights",
        "origin_latitude",
        "transport_mode",
    ) == [
        (7, FIRST, "csv", ' a,"b"\\\n', "1.50", "air"),
        (7, FIRST, "csv", "NA", None, None),
        (7, SECOND, "parquet", "P1", None, None),
        (7, THIRD, "csv", None, None, "air"),
    ]
    unreadable_files = collect_sorted_values(
        DataSet(spark, f"{output_dir}/reports/unreadable_files").read(), "path"
    )
    assert unreadable_files == [
        ("cut off.parquet",),
        ("no bytes.csv",),
        ("ragged.csv",),
        ("undated.csv",),
    ]
    assert (
        len(
            set(
                collect_sorted_values(
                    serving.search_flights(spark, output_dir, {"Mode": "air"}), "row_id"
                )
            )
        )
        == 2
    )


def test_files_with_different_headers_are_listed_and_decoded_on_executors(
    spark, tmp_path
):
    expected = []
    for n in range(300):
        flights = [f"0{n}.{row}0" for row in range(n % 4)]
        header, row_template = [
            ("Flights,Updated", "{0},{1}"),
            ("UPDATED,Note,flights", "{1},7,{0}"),
        ][n % 3 == 0]
        lines = [
            header,
            *(row_template.format(flight, FIRST) for flight in flights),
            "",
        ]
        (tmp_path / f"{n}.csv").write_text("\n".join(lines))
        expected += [(f"{n}.csv", flight, FIRST, None) for flight in flights]
    (tmp_path / "150 latin.csv").write_bytes(b"Flights,Updated\n\xe9,x\n")
    expected.append(("150 latin.csv", None, None, "the text is not UTF-8"))

    df = read_files_with_headers(spark, str(tmp_path), workbook_id=7)
    assert collect_sorted_values(df, "path", "flights", "updated", "error") == sorted(
        expected
    )
    assert df.inputFiles() == []


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def test_import_materialises_wide_rows_once(spark, tmp_path, monkeypatch, joins):
    input_dir = tmp_path / "files"
    stored_columns = []
    original_store = WorkFolder.store
    monkeypatch.setattr(
        WorkFolder,
        "store",
        lambda self, df: stored_columns.extend(df.columns) or original_store(self, df),
    )
    input_dir.mkdir()
    for name, updated in {"a": FIRST, "again": FIRST, "b": SECOND, "c": THIRD}.items():
        (input_dir / f"{name}.csv").write_text(
            "Flights,Updated\n" + f"X1,{updated}\n" * 2
        )
    (input_dir / "cut off.parquet").write_text("PAR1")
    with settings(spark, joins):
        imported_df = importing.import_published_files(
            spark, str(input_dir), f"{tmp_path}/out", workbook_id=7
        )

    assert collect_sorted_values(imported_df, "updated") == sorted(
        [(FIRST,), (SECOND,), (THIRD,)] * 2
    )
    lake_df = spark.read.parquet(f"{tmp_path}/out/lake_itineraries.parquet")
    assert (
        len(set(collect_sorted_values(lake_df, "row_id"))) == 6
        and "path" not in lake_df.columns
    )
    assert stored_columns.count("flights") == 1
