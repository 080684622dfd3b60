"""Test running the corpus queries from the command line."""

import pytest

from plugmart.llm.__main__ import main
from tests.llm.texts import create_documents
from tests.support import assert_rows


def test_writes_query_result_to_output_path(spark, tmp_path):
    create_documents(spark, ["two words"]).write.parquet(f"{tmp_path}/documents")
    main(
        [
            "document_token_counts",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/counts",
        ]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), [(0, 9, 2, False, 2)])
