"""Compare queries with their reference SQL, using the sample tables plus edge-case and duplicate texts."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from legwork.llm import queries, queries_sql
from legwork.llm.__main__ import main
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.near_duplicate_link_counts: queries_sql.NEAR_DUPLICATE_LINK_COUNTS_SQL,
    queries.recurring_passage_removal: queries_sql.RECURRING_PASSAGE_REMOVAL_SQL,
}


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = EDGE_CASE_TEXTS * 2
    ids = range(10**9, 10**9 + len(texts))
    extra_data = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {"page_id": ids, "html": texts},
        "labels": {},
    }
    for name, columns in extra_data.items():
        tables = [pq.read_table(f"{small_dir}/{name}.parquet"), pa.table(columns)]
        pq.write_table(
            pa.concat_tables(tables, promote_options="permissive"),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_reference_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(sql))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    assert_same_rows(
        query(spark, corpus_dir), run_reference_sql(corpus_dir, SQL_BY_QUERY[query])
    )


def test_quality_metrics_match_reference_sql(spark, corpus_dir):
    metrics = queries.quality_verdicts(spark, corpus_dir).drop("kept", "quality_score")
    assert_same_rows(
        metrics, run_reference_sql(corpus_dir, queries_sql.QUALITY_MEASURES_SQL)
    )


def test_archived_pages_cli_matches_reference_sql(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("legwork.cli.build_session", lambda: spark)
    main(
        [
            "archived_pages",
            corpus_dir,
            "--output-dir",
            f"{tmp_path}/archives",
            "--save",
            f"{tmp_path}/records",
        ]
    )
    assert any((tmp_path / "archives").rglob("*.warc.gz"))
    assert_same_rows(
        pq.read_table(tmp_path / "records"),
        run_reference_sql(corpus_dir, queries_sql.ARCHIVED_PAGES_SQL),
    )
