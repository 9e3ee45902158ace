"""The text operators applied to the standard tables, as functions of ``(spark, data_dir)``."""

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropweave.functions import arrays
from cropweave.llm import chat, pii
from cropweave.llm.decontamination import with_contamination
from cropweave.llm.jaccard import cluster_near_duplicates
from cropweave.llm.packing import pack_documents
from cropweave.llm.pii_patterns import KINDS
from cropweave.llm.quality import QualityModel, train_quality_model, with_quality
from cropweave.llm.repeats import remove_repeats
from cropweave.llm.secret_scan import starter_forest, with_secrets
from cropweave.llm.sharding import interleave_shards
from cropweave.operators.materialize import prepare_join_side

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
N_SHARDS = 24
# Hold out a third of the labels as the quality model's test set.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``conversations`` or ``benchmark``."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, rebalancing single-file input because it often has only one row group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    if len(docs.inputFiles()) > 1:
        return docs
    return docs.hint("rebalance", "doc_id").sortWithinPartitions("doc_id")


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the documents whose labels are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(f"NOT {IS_HELD_OUT}")
    labels = prepare_join_side(
        labels.selectExpr("doc_id", "quality AS label").distinct()
    )
    return train_quality_model(docs.select("doc_id", "text").join(labels, "doc_id"))


def packed_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the standard tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(
        docs, os.path.join(directory, TOKENIZER_FILE), END_OF_DOCUMENT
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets and redacted text."""
    scanned = with_secrets(read_documents(spark, data_dir), starter_forest(spark))
    return scanned.selectExpr(
        "doc_id", "n_candidates", "size(secrets) AS n_secrets", "secrets", "redacted"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier text, and a digest of the remainder."""
    return remove_repeats(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def pii_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts by kind, the matches' digest, and all PII spans."""

    def format_spans_sql(condition: str) -> str:
        by_kind = ", ".join(
            f"filter(spans, s -> s.kind = '{k}' AND {condition})" for k in KINDS
        )
        items = f"transform(concat({by_kind}), s -> concat_ws(':', s.kind, s.start, s.stop))"
        return f"array_join({items}, ',')"

    counts = [
        f"bigint(size(filter(spans, s -> s.kind = '{kind}' AND s.by_pattern))) AS n_{kind}"
        for kind in KINDS
    ]
    return pii.with_pii_spans(
        read_documents(spark, data_dir), pii.starter_tagger()
    ).selectExpr(
        "doc_id",
        *counts,
        f"sha2({format_spans_sql('s.by_pattern')}, 256) AS base_sha256",
        f"{format_spans_sql('true')} AS spans",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many words of each document overlap the benchmark, and with which items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return with_contamination(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = with_quality(docs, quality_model(spark, docs, data_dir))
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed sequences."""
    sequences = packed_sequences(read_documents(spark, data_dir))
    return sequences.selectExpr("* EXCEPT (pieces)", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(token_ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards with equal row counts, stratified by source.

    A document's ``size`` is the combined size of its text and ID in bytes.
    """
    manifest = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return interleave_shards(manifest, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse each back and hash its turns and the text used for the loss.

    Hashing requires a conversation's samples in order, but holds only one in memory at a time.
    """
    schema = StructType.fromDDL(
        """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
        loss_sha256 string, formatted_chars bigint, is_rewritten boolean"""
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(arrays.iter_records(batches), itemgetter("conv_id"))
        digests = (
            {"conv_id": key} | _chat_digest(samples) for key, samples in conversations
        )
        for chunk in batched(digests, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    samples = chat.format_conversations(turns).repartition("conv_id")
    ordered = samples.sortWithinPartitions("conv_id", "part", "sample_no")
    return ordered.mapInArrow(compute_digests, schema)


def _chat_digest(samples: Iterator[dict]) -> dict:
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "is_rewritten": False,
    }
    turns_hash, loss_hash = sha256(), sha256()
    for sample in samples:
        formatted = sample["formatted"]
        totals["formatted_chars"] += len(formatted)
        totals["is_rewritten"] |= sample["is_rewritten"]
        for role, text in chat.parse_chatml(formatted):
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in filter(itemgetter("has_loss"), sample["turns"]):
            text = chat.unescape_chatml(
                formatted[span["text_start"] : span["text_stop"]]
            )
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
