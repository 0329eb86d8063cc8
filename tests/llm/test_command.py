"""Tests for the CLI that runs a single corpus query."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import document_table, write_tables
from touchline.llm.__main__ import main


def test_writes_result_and_fails_if_output_exists(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=document_table([(1, "one text"), (2, "one text"), (3, "another")]),
    )
    args = [data_dir, "document_fingerprints", str(tmp_path / "result")]
    main(args)
    fingerprints = dict(spark.read.parquet(args[-1]).collect())
    assert fingerprints[1] == fingerprints[2] != fingerprints[3]
    with pytest.raises(AnalysisException, match="already exists"):
        main(args)
