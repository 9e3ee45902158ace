"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs_df, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Each stage's output is materialized to shared
storage, so losing an executor recomputes at most part of one stage.

Handling of nulls, empty or very long texts, duplicate rows and empty tables follows the underlying
operators. Every stage except the last preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cropweave.llm import queries
from cropweave.llm.decontamination import drop_contaminated
from cropweave.llm.jaccard import drop_near_duplicates
from cropweave.llm.quality import with_quality
from cropweave.llm.secret_scan import starter_forest, with_secrets
from cropweave.operators.materialize import materialize_parquet


def keep_good_quality(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the quality classifier on labelled documents and filter out low-quality documents."""
    model = queries.quality_model(spark, docs_df, sf_dir)
    scored_df = with_quality(docs_df.selectExpr("struct(*) AS row", "text"), model)
    return scored_df.filter("predicted = 1").select("row.*")


def keep_one_of_each(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of near-duplicates."""
    return drop_near_duplicates(docs_df)


def keep_uncontaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(
        docs_df, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted documents."""
    wrapped_df = docs_df.selectExpr("struct(*) AS row", "text", "source")
    n_chars = expr("if(size(secrets) > 0, length(redacted), row.n_chars)")
    redacted_row = (
        col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    )
    return (
        with_secrets(wrapped_df, starter_forest(spark))
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into sequences, grouped into balanced training steps."""
    return queries.packed_sequences(docs_df)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents and return the packed sequences."""
    docs_df = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs_df = materialize_parquet(stage(spark, docs_df, sf_dir), name)
    return docs_df
