"""An exact Jaccard similarity join on word-shingle sets, using set relations to skip work.

Based on Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

1. Identical sets are deduplicated. :mod:`prefix_index` finds the few that could have a match.
2. Each of those is assigned a *leader*, the head of its longest posting list, and is delta-encoded
   against it. The followers that are similar to a leader form one *family*, and its remaining
   followers form a second.
3. Index-level skipping: families probe the posting lists block by block for candidate families.
4. Answer-level skipping: the overlap of two leaders is computed once, and the overlaps of their
   followers are derived from it using only the deltas.

A family of similar followers is already connected through its leader, so clustering never needs to
enumerate its pairs, however many near-duplicates it contains. Large families are split into
partitions (*parts*) of bounded size for comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropweave.functions import arrays
from cropweave.llm import prefix_index, texts
from cropweave.llm.families import Part, all_links, is_similar, spanning_links
from cropweave.llm.shingles import SHINGLE_WORDS, ShingleSets
from cropweave.operators.components import connected_components
from cropweave.operators.deliveries import greatest_per_key
from cropweave.operators.materialize import (
    checkpoint_frame,
    prepare_join_side,
    materialize_parquet,
)

THRESHOLD = 0.75
# Approximate upper bounds on the member count and delta bytes in each part of a family.
MEMBERS_PER_PART, BYTES_PER_PART = 512, 2**20
_LINKS_PER_BATCH = 2**16


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_copies`` for each document.

    Texts are ASCII-lowercased and split on ASCII whitespace. Two documents match if their sets of
    ``n_words``-word shingles have a Jaccard similarity greater than or equal to ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_copies`` counts the rows
    with an identical set. Shingles and sets are compared by 64-bit hashes.

    A text with too few words is a single shingle. Null or blank texts and rows with a null id never
    match. Texts are never truncated. Duplicate rows count as copies and each gets an output row.
    Other columns are ignored, and empty input returns no rows.
    """
    corpus = _Corpus.of(docs, threshold, n_words)
    leader_edges = corpus.members.filter("is_similar").selectExpr(
        "set_id AS a", "leader AS b"
    )
    other_edges = corpus.compare(
        spanning_links, "a bigint, b bigint", within="NOT is_similar"
    )
    clusters = _assign_components(
        corpus.sets, leader_edges.union(materialize_parquet(other_edges, "links"))
    )
    return corpus.documents.join(clusters, "set_id", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n, 1) AS n_copies",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the rows with the smallest ``doc_id`` in each cluster, leaving them unchanged.

    Exact duplicate rows, including the id, are deduplicated if their text contains any words.
    """
    clusters = cluster_near_duplicates(docs, threshold, n_words).filter(
        "n_shingles > 0"
    )
    id_stats = clusters.groupBy("doc_id").agg(
        expr("max(component_id) first"), expr("count(*) n")
    )
    duplicates = prepare_join_side(id_stats.filter("first < doc_id OR n > 1"))
    deduped = docs.join(duplicates, "doc_id", "anti")
    repeated_ids = duplicates.filter("first = doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(repeated_ids, "doc_id", "semi")
        deduped = deduped.union(
            greatest_per_key(repeated_rows, ["doc_id", "text"], ["doc_id"])
        )
    return deduped.select(*texts.columns_except(docs, []))


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return all similar pairs of distinct sets as ``doc_id < other_id`` and exact ``similarity``.

    Documents with identical sets are represented by their smallest id. The output has one row per
    pair, so prefer :func:`cluster_near_duplicates` when clusters are very large.
    """
    corpus = _Corpus.of(docs, threshold, n_words)
    edges = corpus.compare(
        all_links, "a bigint, b bigint, similarity double", within="true"
    )
    for side in "ab":
        edges = edges.join(
            corpus.sets.select("set_id", "first_id").toDF(side, f"{side}_id"), side
        )
    return edges.selectExpr(
        "least(a_id, b_id) AS doc_id", "greatest(a_id, b_id) AS other_id", "similarity"
    )


@dataclass(frozen=True)
class _Corpus:
    """Materialized tables that describe a corpus's shingle sets and their relations."""

    threshold: Fraction
    # Each document's set_id and size.
    documents: DataFrame
    # Each distinct set's smallest document id (first_id) and document count (n).
    sets: DataFrame
    index: DataFrame
    # The shingles of the candidate sets, and the family membership of those sets.
    shingles: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, threshold: float, n_words: int) -> "_Corpus":
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        min_similarity = Fraction(threshold).limit_denominator(10_000)
        docs = docs.selectExpr(
            "bigint(doc_id) AS doc_id", "if(doc_id IS NULL, NULL, text) AS text"
        )

        def compute_set_columns(column: pa.Array) -> dict:
            shingles = ShingleSets.of_texts(column, n_words)
            return {"set_id": shingles.ids(), "size": shingles.sizes}

        docs_with_sets = texts.with_kernel_columns(
            docs, compute_set_columns, "set_id bigint, size bigint"
        )
        documents = materialize_parquet(docs_with_sets.drop("text"), "document-sets")
        sets = documents.filter("size > 0").groupBy("set_id")
        sets = materialize_parquet(
            sets.agg(expr("min(doc_id) AS first_id"), expr("count(*) AS n")), "sets"
        )
        (n_shingles,) = documents.selectExpr("coalesce(sum(size), 0)").first()
        index = materialize_parquet(
            prefix_index.build(docs, n_shingles, n_words, min_similarity),
            "prefix-index",
        )

        leaders = materialize_parquet(_assign_leaders(index, min_similarity), "leaders")
        candidate_ids = leaders.selectExpr(
            "explode(array(set_id, leader)) AS set_id"
        ).distinct()
        shingles = _load_set_shingles(
            sets.join(candidate_ids, "set_id", "semi"), docs, n_words
        )
        members = materialize_parquet(
            _delta_encode_sets(leaders, shingles, min_similarity), "differences"
        )
        return cls(min_similarity, documents, sets, index, shingles, members)

    def compare(
        self,
        find_edges: Callable[[Part, Part, Fraction], dict],
        output_schema: str,
        within: str,
    ) -> DataFrame:
        """Find edges between candidate families and inside those whose members match ``within``."""
        threshold = self.threshold

        def compare_parts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    Part.each(batch[f"{side}_base"], batch[f"{side}_members"])
                    for side in "ab"
                )
                edges = (
                    pa.record_batch(find_edges(*pair, threshold))
                    for pair in zip(*sides)
                )
                yield from map(
                    pa.concat_batches,
                    arrays.chunk_by_size(edges, len, _LINKS_PER_BATCH),
                )

        return self._part_pairs(within).mapInArrow(compare_parts, output_schema)

    def _part_pairs(self, within: str) -> DataFrame:
        size_ratios = (
            f"count(*) / {MEMBERS_PER_PART}, sum(length(changes)) / {BYTES_PER_PART}"
        )
        families = self.members.groupBy("family").agg(
            expr(f"int(ceil(greatest({size_ratios}))) AS n_parts"),
            expr(f"count_if({within}) > 1 AS meets_itself"),
        )
        families = materialize_parquet(families, "families")
        self_pairs = families.filter("meets_itself").selectExpr(
            "family AS a", "family AS b"
        )
        pairs = materialize_parquet(
            self._candidate_families().union(self_pairs), "family-pairs"
        )

        paired_families = pairs.selectExpr("explode(array(a, b)) AS family").distinct()
        parts = (
            self.members.join(
                prepare_join_side(families.join(paired_families, "family")), "family"
            )
            .selectExpr("*", "pmod(set_id, n_parts) AS part")
            .repartition("family", "part")
            .groupBy("family", "part", "leader")
            .agg(expr("collect_list(struct(set_id, changes)) AS members"))
            .join(self.shingles.toDF("leader", "base"), "leader")
        )
        parts = materialize_parquet(
            parts.select("family", "part", "base", "members"), "family-parts"
        )
        for side in "ab":
            pairs = pairs.join(
                parts.toDF(side, *(f"{side}_{c}" for c in parts.columns[1:])), side
            )
        return pairs.filter("a != b OR a_part <= b_part")

    def _candidate_families(self) -> DataFrame:
        entries = self.index.join(
            self.members.selectExpr("set_id", "family AS owner"), "set_id"
        )
        entries = entries.groupBy("shingle", "owner").agg(
            expr("min(size) AS size"), expr("max(reach) AS reach")
        )
        return prefix_index.candidate_pairs(
            materialize_parquet(entries, "family-index"), self.threshold
        )


def _assign_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``component_id`` and document count ``n`` for each set with duplicates or edges."""
    labelled = sets.join(
        connected_components(edges).toDF("set_id", "component"), "set_id", "left"
    )
    duplicate_sets = checkpoint_frame(labelled.filter("n > 1 OR component IS NOT NULL"))
    component_ids = duplicate_sets.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    clusters = duplicate_sets.join(
        prepare_join_side(component_ids), "component", "left"
    )
    return prepare_join_side(
        clusters.selectExpr("set_id", "n", "nvl(component_id, first_id) component_id")
    )


def _assign_leaders(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``leader`` to each set in enough posting lists: the head of its longest list."""
    heads = index.groupBy("shingle").agg(
        expr("count(*) AS length"),
        expr("max_by(set_id, struct(reach / size, set_id)) AS head"),
    )
    postings = index.join(materialize_parquet(heads, "list-heads"), "shingle")
    min_match_size = f"min(size) * {threshold.numerator} DIV {threshold.denominator}"
    sets = postings.groupBy("set_id").agg(
        expr("max_by(head, struct(length, shingle)) AS leader"),
        expr(
            f"count(*) >= {prefix_index.min_prefix_overlap(min_match_size, threshold)} AS may_link"
        ),
    )
    return sets.filter("may_link").drop("may_link")


def _load_set_shingles(sets: DataFrame, docs: DataFrame, n_words: int) -> DataFrame:
    """Return ``set_id`` and ``shingles`` for each set, computed from its first document."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.steps(batches):
            shingle_sets = ShingleSets.of_texts(batch["text"], n_words)
            yield pa.record_batch(
                {"set_id": shingle_sets.ids(), "shingles": shingle_sets.to_binary()}
            )

    first_docs = docs.join(
        prepare_join_side(sets.selectExpr("first_id AS doc_id")), "doc_id", "semi"
    )
    shingles = first_docs.select("text").mapInArrow(
        compute_shingles, "set_id bigint, shingles binary"
    )
    return materialize_parquet(shingles.dropDuplicates(["set_id"]), "shingles")


def _delta_encode_sets(
    leaders: DataFrame, shingles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Encode each set as its ``changes`` relative to its leader, and assign its ``family``."""

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, bases = (
                ShingleSets.from_binary(batch[name]) for name in ("shingles", "base")
            )
            pairs = zip(sets.split(), bases.split(), strict=True)
            changes = [
                np.setxor1d(hashes, base, assume_unique=True) for hashes, base in pairs
            ]
            changes = ShingleSets(
                np.concatenate(changes), np.array(list(map(len, changes)))
            )
            overlaps = (sets.sizes + bases.sizes - changes.sizes) // 2
            yield pa.record_batch(
                {
                    "set_id": batch["set_id"],
                    "leader": batch["leader"],
                    "is_similar": is_similar(
                        overlaps, sets.sizes + bases.sizes, threshold
                    ),
                    "changes": changes.to_binary(),
                }
            )

    followers = leaders.filter("set_id != leader").join(shingles, "set_id")
    followers = followers.join(shingles.toDF("leader", "base"), "leader").mapInArrow(
        compute_deltas,
        "set_id bigint, leader bigint, is_similar boolean, changes binary",
    )
    leader_rows = leaders.filter("set_id = leader").selectExpr(
        "set_id", "leader", "true", "X''"
    )
    return followers.union(leader_rows).selectExpr(
        "*", "xxhash64(leader, is_similar) AS family"
    )
