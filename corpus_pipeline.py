"""Build training shards from a raw corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the output of the previous one, and all but the last preserve the schema of
the ``documents`` table. Each result is materialized to limit recomputation after executor loss.

Every stage handles empty input, nulls in any column and texts of any length, and passes extra
columns through.

    python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.mixing import plan_mix
from tillstream.llm.near_dedup import drop_near_duplicates
from tillstream.llm.quality import drop_repetitive
from tillstream.llm.queries import NUM_SHARDS, cyclic_weights, read_table
from tillstream.llm.sharding import assign_shards, write_shards
from tillstream.scratch import materialize, temporary_workspaces
from tillstream.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, shorter than ten words or null.

    Rows are evaluated independently, so duplicate rows are either all kept or all dropped.
    """
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (80% five-word shingle similarity).

    Rows with a null ID or no words are not clustered and are kept. Rows with the same ID are
    treated as one document and are either all kept or all dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table, even if reparameterised.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source so that its share of the words matches its weight.

    A row appears up to three times with its original ID. If only some blocks of a text are
    sampled, the text is reduced to those blocks and ``n_chars`` is updated. Texts with no words
    are dropped, null is treated as a regular source, and duplicate rows are separate documents.
    """
    mixed_df = plan_mix(docs, cyclic_weights(docs)).documents(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to eight shards balanced by bytes, adding ``size``, ``shard`` and ``slot``.

    Existing columns with these names are overwritten. No rows are dropped, and duplicate rows
    get separate slots.
    """
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline, write a folder for each shard, and remove the intermediate results."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(arguments)
    with temporary_workspaces():
        write_shards(run(build_session("corpus-pipeline"), args.data_dir), args.output)


if __name__ == "__main__":
    main()
