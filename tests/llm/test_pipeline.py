"""End-to-end tests for the pipeline from documents to packed sequences. Toxic and low-quality samples are synthetic."""

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import document_table, write_tables, generate_text
from tests.llm.test_packing import assert_packed_without_gaps
from tests.llm.test_toxicity import TOXIC_PHRASE
from tests.support.compare import collect_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_packs_only_clean_deduplicated_documents(spark, tmp_path):
    clean = [(n, generate_text(n)) for n in range(100)] + [
        (100, generate_text(100, 9_000)),
        (None, generate_text(101)),
    ]
    toxic = [(200 + n, f"{generate_text(200 + n)} {TOXIC_PHRASE}") for n in range(40)]
    low_quality = [(300, None), (301, ""), (302, "buy it now " * 50)]
    duplicates = [(400, clean[0][1]), (401, clean[100][1] + " The end."), clean[1]]
    table = document_table(duplicates + low_quality + toxic + clean, lang=None)
    for name in ("score", "kept", "fingerprint", "length"):
        table = table.append_column(name, pa.repeat("mine", len(table)))
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id >= 200)}
        for doc_id in (*range(70), *range(200, 230))
    ]
    data_dir = write_tables(
        tmp_path, documents=table, labels=pa.Table.from_pylist(labels, LABEL_SCHEMA)
    )

    packed_rows = collect_rows(corpus_pipeline.run(spark, data_dir))
    assert sorted(
        (row["doc_id"] for row in packed_rows if row["piece"] == 0), key=str
    ) == sorted(dict(clean), key=str)
    assert_packed_without_gaps(packed_rows, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_empty_input(spark, tmp_path, name, stage):
    data_dir = write_tables(
        tmp_path, documents=document_table([]), labels=LABEL_SCHEMA.empty_table()
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.collect() == []
    assert (result_df.dtypes == docs_df.dtypes) == (name != "best_fit_packing")


def test_cli_writes_complete_sequences(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        documents=document_table([generate_text(1), generate_text(2)]),
        labels=LABEL_SCHEMA.empty_table(),
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, str(tmp_path / "sequences")]
    )
    corpus_pipeline.main()
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    assert (
        sorted(sequence.doc_ids) == [0, 1] and len(sequence.ids) == 4 * sequence.length
    )
