"""Test the jobs against their reference SQL and verify each pipeline stage."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.builders import assert_rows
from tests.conftest import stored_folder
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    collect_checked_ids,
    prose,
    table,
    with_clashing_columns,
)
from tests.llm.test_toxicity import generate_text, labels
from trackloom.llm import jobs
from trackloom.llm.token_store import TokenStore

STATEMENTS = {
    path.stem: path.read_text()
    for path in sorted(Path(jobs.__file__).parent.glob("*.sql"))
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, name):
    data_dir = stored_folder("sf0.01")
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(STATEMENTS[name])
        result_df = getattr(jobs, name)(spark, data_dir)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


def write_corpus(
    spark,
    data_dir: Path,
    rows: list[tuple],
    label_rows: list[tuple],
    items: list[tuple],
) -> str:
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    item = prose(9, 20)
    clean = {n: generate_text(n, 80) for n in range(100, 250)}
    toxic = {n: generate_text(n, 80, "zorgle", "zorgly") for n in range(300, 350)}
    injected = {
        400: clean[100],
        401: apply_random_edits(clean[101], 1, 1),
        402: generate_text(402, 500, item),
    }
    rows = [(n, text, "ab"[n % 2]) for n, text in (clean | toxic | injected).items()]
    label_rows = [(n, int(n in toxic)) for n in (*clean, *toxic) if n % 10]
    data_dir = write_corpus(
        spark, tmp_path / "in", [*rows, *EDGE_CASE_ROWS], label_rows, [(1, item)]
    )
    result = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()

    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = [
        collect_checked_ids(spark.read.parquet(f"{tmp_path}/out/{name}"), input_df)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    removed_ids = [
        Counter(before) - Counter(after)
        for before, after in zip(
            [collect_checked_ids(input_df, input_df), *ids_by_stage], ids_by_stage[:3]
        )
    ]
    assert removed_ids == [
        Counter(list(toxic)),
        Counter([400, 401, None, 5, 6, 7, 8, 2**63 - 1]),
        Counter([402]),
    ]
    assert (
        set(ids_by_stage[3]) <= set(ids_by_stage[2])
        and max(Counter(ids_by_stage[3]).values()) == 3
    )
    assert sorted(row.doc_id for row in result) == ids_by_stage[3]
    store = TokenStore.open(result[0].file.rpartition("/")[0])
    assert all(
        len(store.get(row.doc_id, row["copy"])) == row.n_tokens for row in result
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert sorted(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out").collect()
    ) == sorted(result)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
