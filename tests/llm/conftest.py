import duckdb
import pyarrow.parquet as pq
import pytest

from laborlake.snapshot import table_path
from tests.builders import write_table
from tests.llm.corpus import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_snapshot(sample_snapshot, tmp_path_factory) -> str:
    """Write copies of the sample documents and benchmark tables with edge-case texts and null labels added."""
    folder = tmp_path_factory.mktemp("corpus")
    for name, schema, texts in [
        ("documents", DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS * 2),
        ("benchmark", BENCHMARK_SCHEMA, [None, "", "x"]),
    ]:
        rows = pq.read_table(table_path(sample_snapshot, name)).to_pylist()
        rows += [
            {next(iter(schema)): -1 - index, "text": text}
            for index, text in enumerate(texts)
        ]
        write_table(folder / f"{name}.parquet", rows, schema)
    return str(folder)


@pytest.fixture(scope="session")
def corpus_rows(corpus_snapshot) -> list[dict]:
    return pq.read_table(table_path(corpus_snapshot, "documents")).to_pylist()


@pytest.fixture(scope="session")
def corpus_db(corpus_snapshot):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)",
            [table_path(corpus_snapshot, name)],
        )
    return connection


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code paths for lookup tables that are too large to broadcast."""
    monkeypatch.setattr("laborlake.scaling.reuse.MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
