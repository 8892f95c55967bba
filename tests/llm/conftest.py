import os

import pytest

from docfold.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="docfold-llm-tests")


@pytest.fixture()
def stored_docs(spark, tmp_path):
    """Writes made-up rows as a stored table with one more column, and reads it back."""
    def write(rows, name="docs", schema="doc_id long, text string, _row string"):
        path = os.path.join(tmp_path, name)
        spark.createDataFrame([(*r, "own column") for r in rows], schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)
    return write
