"""Queries that apply the corpus operators to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.decontamination import detect_contamination
from tillstream.llm.language_id import fit_language_tagger, identify_languages
from tillstream.llm.line_dedup import remove_repeated_chunks
from tillstream.llm.lm_scoring import score_texts, train_language_model
from tillstream.llm.mixing import plan_mix
from tillstream.llm.near_dedup import cluster_near_duplicates
from tillstream.llm.personal_data import PII_TYPES, detect_pii
from tillstream.llm.quality import evaluate_repetition
from tillstream.llm.sharding import assign_shards
from tillstream.llm.tiles import SimilarityConfig
from tillstream.llm.url_filter import apply_url_rules
from tillstream.sources.datasets import table_path
from tillstream.storage import Storage

NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)

# Host, path and verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_REPARTITION_THRESHOLD_BYTES = 64 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table, repartitioning a single small file to avoid running as one task."""
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    storage = Storage(spark, path)
    if storage.is_file(path) and storage.usage(path)[1] <= _REPARTITION_THRESHOLD_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to sources, ordered by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return documents.select("source").distinct().withColumn("weight", weight)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out one of seven folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.words.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines from each document if they occur earlier in the corpus."""
    return remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, and include a text checksum."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", checksum
    )
    return assign_shards(documents, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions = identify_languages(
        documents, fit_language_tagger(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity on word bigrams."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(documents, SimilarityConfig(shingle_words=2))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the unobfuscated spans."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(pii_type: str) -> Column:
        return F.size(
            F.filter(plain_spans["kind"], lambda span_type: span_type == pii_type)
        ).cast("bigint")

    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pii_type).alias(f"n_{pii_type}") for pii_type in PII_TYPES),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("bigint").alias("n_disguised"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a corpus-sized data mixture."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents)).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark items in each document, either verbatim or with different parameters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return detect_contamination(read_table(spark, data_dir, "documents"), benchmark)


def _in_fold(fold: int, of: int) -> Column:
    """Check if the id string's CRC-32 modulo ``of`` equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
