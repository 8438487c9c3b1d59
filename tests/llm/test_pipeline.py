"""Test the corpus pipeline on a small corpus with injected edge cases. All texts are synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import corpus_pipeline
from shelfcast.llm.frames import stage, run_staged_steps
from shelfcast.llm.tables import SCHEMAS, load
from shelfcast.session import get_shared_folder
from tests.llm.support import (
    replace_random_words,
    generate_text,
    collect_records,
    with_conflicting_columns,
)

RESULT_COLUMN_NAMES = (
    "toxicity",
    "is_toxic",
    "kept",
    "component_id",
    "matches",
    "contaminated",
    "copy",
    "rate",
)


def write_tables(folder, **tables) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def list_stored_tables(spark) -> set[str]:
    return {path.name for path in Path(get_shared_folder(spark)).iterdir()}


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    texts = {
        seed: generate_text(seed, 120) + " blockhead" * (3 if seed < 20 else 0)
        for seed in range(100)
    }
    texts |= {
        100: texts[50],
        101: replace_random_words(texts[50], 1, 0),
        102: f"{generate_text(102, 90)} {benchmark_text}",
        103: None,
        104: "",
    }
    texts |= {105: generate_text(105, 100_000), None: generate_text(106, 50)}
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2] if doc_id else None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, None, int(doc_id < 20)) for doc_id in range(5, 90)]
    data_dir = write_tables(
        tmp_path,
        documents=rows + rows[60:61],
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )
    docs = with_conflicting_columns(load(spark, data_dir, "documents"))
    docs = docs.selectExpr("*", *[f"'own' AS {name}" for name in RESULT_COLUMN_NAMES])
    input_rows = collect_records(docs)
    rows_by_stage = {}

    for name, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        docs = stage(stage_fn(spark, docs, data_dir), name)
        rows_by_stage[name] = collect_records(docs)

    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["toxicity"] == Counter([*range(20, 106), None, 60])
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [60, 100, 101]
    )
    assert id_counts["near_duplicates"] - id_counts["decontamination"] == Counter([102])
    assert set() < set(id_counts["mixing"]) <= set(id_counts["decontamination"])
    assert id_counts["sharding"] == id_counts["mixing"]
    assert all(
        row in input_rows
        for name in list(rows_by_stage)[:-1]
        for row in rows_by_stage[name]
    )
    assert len(
        {(row["shard"], row["slot"]) for row in rows_by_stage["sharding"]}
    ) == len(rows_by_stage["sharding"])


def test_empty_tables_produce_no_shards(spark, tmp_path):
    tables_before = list_stored_tables(spark)
    shards = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert [
        name.partition("-")[0] for name in list_stored_tables(spark) - tables_before
    ] == ["sharding"]
    assert shards.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    assert shards.collect() == []


def test_staged_steps_clean_up_intermediate_tables_and_preserve_input(spark):
    input_df = stage(spark.range(3), "input")
    staged_table_counts = []
    tables_before = list_stored_tables(spark)

    def double_ids(df):
        staged_table_counts.append(len(list_stored_tables(spark) - tables_before))
        return stage(df.selectExpr("2 * id AS id"), "working")

    def fail_after_staging(df):
        double_ids(df)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        run_staged_steps(
            input_df, [("first", double_ids), ("second", fail_after_staging)]
        )
    assert list_stored_tables(spark) == tables_before
    result = run_staged_steps(
        input_df, [("first", double_ids), ("second", double_ids), ("last", double_ids)]
    )
    assert [
        name.partition("-")[0] for name in list_stored_tables(spark) ^ tables_before
    ] == ["last"]
    assert sorted(row.id for row in result.collect()) == [
        0,
        8,
        16,
    ] and staged_table_counts == [0, 1, 0, 1, 1]
