import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    PAGE_SCHEMA,
    edge_case_documents,
    generate_text,
    documents_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import make_df, write_parquet_file
from tillstream.sources.datasets import table_path

# These URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "HTTPS://WWW.Example.COM/en/a?to=http://b.net/es/#c",
    "http://example.com/EN/",
    "http://badexample.com/en/",
    "http://example.com:80/en/",
    "http://.net/fr/\nx",
    "ftp://É.NET/es/é",
    "http://net?/es/",
    "http://" + "a." * 5000 + "net/es/" + "b/" * 5000,
]


@pytest.fixture(scope="session")
def corpus_dirs(data_dirs, tmp_path_factory):
    """Return corpus directories by name: sample data, edge-case rows and empty tables."""
    tables = {
        "documents": (edge_case_documents(), DOCUMENT_SCHEMA),
        "benchmark": (
            [(1, generate_text(3, 20, "south")), (2, None), (None, "")],
            BENCHMARK_SCHEMA,
        ),
        "pages": (list(enumerate(EDGE_CASE_URLS)), PAGE_SCHEMA),
    }
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, (rows, schema) in tables.items():
        write_parquet_file(table_path(edge_case_dir, table), rows, schema)
        write_parquet_file(table_path(empty_dir, table), [], schema)
    return {
        "sample": data_dirs["sample"],
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture
def unruly(spark):
    return with_conflicting_columns(
        make_df(spark, documents_with_invalid_ids(), DOCUMENT_SCHEMA).repartition(3)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
