"""Pack tokenized documents into training sequences of several context lengths.

Each document is assigned to the shortest *tier* (context length) that fits it. Tiers are packed
from longest to shortest, and any space left by a tier's own documents is filled from shorter tiers.
Short documents therefore only incur long-context attention cost when used as filler. A tier's
sequences are then grouped into training *steps* of similar attention cost to balance the load
across devices. Based on Yao et al., "Hierarchical Balance Packing" (2025).

Each task packs its own partition, one *pool* of a few million tokens at a time. Tokens are never
shuffled, and only the last sequence of a pool needs padding.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import batched, count
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cropweave.functions import arrays
from cropweave.llm import texts
from cropweave.llm.tokenizing import Encoder
from cropweave.session import broadcast, set_default_arrow_batch_size

TIERS = (512, 1024, 2048, 4096)
SEQUENCES_PER_STEP = 8
BYTES_PER_POOL = 2**23
_BYTES_PER_ENCODING = 2**21
_SEQUENCE_SCHEMA = """
    sequence_id bigint, step_id bigint, tier int, token_ids binary,
    pieces array<struct<doc_id: bigint, start: bigint, length: bigint, offset: bigint,
                        doc_tokens: bigint>>"""
_LENGTH = attrgetter("length")


class Piece(NamedTuple):
    """A slice of ``length`` tokens from ``start`` in the document at pool index ``document``."""

    length: int
    document: int
    start: int


class Step(NamedTuple):
    """Sequences of the same context length that make up one training step."""

    tier: int
    sequences: tuple[list[Piece], ...]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    sequences_per_step: int = SEQUENCES_PER_STEP,
) -> DataFrame:
    """Return ``sequence_id``, ``step_id``, ``tier``, ``token_ids`` and ``pieces`` per sequence.

    Each document is tokenized in full and terminated with ``eos_id``, and each token belongs to
    exactly one piece. ``token_ids`` are little-endian 32-bit integers, without padding. A piece
    records its ``doc_id``, its ``start`` within that document's ``doc_tokens``, its ``length`` and
    its ``offset`` in the sequence. Sequence and step ids are unique but not consecutive.

    A null or empty text produces only ``eos_id``. Every row is packed, including duplicates and
    rows with a null id. Length ties are broken by input order, so packing is deterministic for a
    task that rereads the same rows. Other columns are ignored, and empty input returns no rows.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or sequences_per_step < 1:
        raise ValueError("Tiers and steps must have positive sizes.")
    set_default_arrow_batch_size(docs.sparkSession)
    # Broadcast the encoder so that its word cache is reused across tasks.
    broadcast_encoder = broadcast(
        docs.sparkSession, Encoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        first_id = TaskContext.get().partitionId() << 32
        sequence_ids = count(first_id)
        step_ids = count(first_id)
        chunks = texts.steps(batches, _BYTES_PER_ENCODING)
        for pool in arrays.chunk_by_size(chunks, attrgetter("nbytes"), BYTES_PER_POOL):
            token_ids, lengths = map(
                np.concatenate, zip(*(encoder.encode(chunk["text"]) for chunk in pool))
            )
            texts.release_memory()
            token_ids = np.insert(token_ids, np.cumsum(lengths), eos_id)
            lengths = lengths + 1
            doc_ids = pa.concat_arrays([chunk["doc_id"] for chunk in pool])
            for steps in batched(
                plan_steps(lengths.tolist(), tiers, sequences_per_step), 32
            ):
                yield _build_sequence_batch(
                    steps, token_ids, lengths, doc_ids, sequence_ids, step_ids
                )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )


def plan_steps(
    lengths: list[int], tiers: Sequence[int], sequences_per_step: int
) -> list[Step]:
    """Pack documents by length into ascending ``tiers``. At most one sequence is not full."""
    pending, steps = _PendingPieces(tiers), []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            pending.route(Piece(min(length - start, tiers[-1]), doc_index, start))
    for level, tier in reversed(list(enumerate(tiers))):
        sequences = []
        # Once the tier's own queue is empty, use shorter documents to complete its last step.
        while pending.n_tokens and (
            pending.queues[level] or len(sequences) % sequences_per_step
        ):
            if level and pending.n_tokens < tier:
                pending.hand_down(level)
                break
            sequences.append(pending.fill(level))
        sequences.sort(key=attention_cost, reverse=True)
        steps += [Step(tier, group) for group in batched(sequences, sequences_per_step)]
    return steps


def attention_cost(sequence: list[Piece]) -> int:
    """Return the cost of attention within each piece, as the sum of squared piece lengths."""
    return sum(piece.length**2 for piece in sequence)


class _PendingPieces:
    """Pieces waiting to be packed, with one queue per tier, sorted by length."""

    def __init__(self, tiers: Sequence[int]):
        self.tiers, self.n_tokens = tiers, 0
        self.queues: list[list[Piece]] = [[] for _ in tiers]

    def route(self, piece: Piece) -> None:
        insort(self.queues[bisect_left(self.tiers, piece.length)], piece)
        self.n_tokens += piece.length

    def fill(self, level: int) -> list[Piece]:
        """Build one sequence for a tier, splitting a piece only if no whole piece fits."""
        sequence, remaining = [], self.tiers[level]
        while remaining and self.n_tokens:
            lowest_queue = next(filter(None, self.queues))
            sequence.append(
                self._longest_within(remaining, level)
                or self._cut(lowest_queue, remaining)
            )
            remaining -= sequence[-1].length
        return sequence

    def hand_down(self, level: int) -> None:
        """Split the pieces of an underfilled tier so that they fit the next shorter tier."""
        while self.queues[level]:
            self.route(self._cut(self.queues[level], self.tiers[level - 1]))

    def _longest_within(self, max_length: int, level: int) -> Piece | None:
        for queue in self.queues[level::-1]:
            if n_fitting := bisect_right(queue, max_length, key=_LENGTH):
                return self._take(queue, n_fitting - 1)
        return None

    def _take(self, queue: list[Piece], index: int) -> Piece:
        self.n_tokens -= queue[index].length
        return queue.pop(index)

    def _cut(self, queue: list[Piece], length: int) -> Piece:
        """Take the first ``length`` tokens of the queue's shortest piece and requeue the rest."""
        piece = self._take(queue, 0)
        self.route(Piece(piece.length - length, piece.document, piece.start + length))
        return piece._replace(length=length)


def _build_sequence_batch(
    steps: Sequence[Step],
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
    doc_ids: pa.Array,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    sequences = [sequence for step in steps for sequence in step.sequences]
    sequence_counts = [len(step.sequences) for step in steps]
    piece_counts = list(map(len, sequences))
    lengths, doc_indices, starts = np.array(
        [piece for pieces in sequences for piece in pieces]
    ).T
    pool_offsets = arrays.offsets(doc_lengths)[doc_indices] + starts
    packed = np.concatenate(
        [token_ids[offset : offset + n] for offset, n in zip(pool_offsets, lengths)]
    )
    piece_bounds = arrays.offsets(piece_counts)
    token_bounds = arrays.offsets(lengths)
    sequence_starts = token_bounds[piece_bounds[:-1]]
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "offset": token_bounds[:-1] - np.repeat(sequence_starts, piece_counts),
            "doc_tokens": doc_lengths[doc_indices].astype(np.int64),
        }
    )
    return pa.record_batch(
        {
            "sequence_id": [next(sequence_ids) for _ in sequences],
            "step_id": np.repeat([next(step_ids) for _ in steps], sequence_counts),
            "tier": np.repeat(np.int32([step.tier for step in steps]), sequence_counts),
            "token_ids": [
                t.tobytes() for t in np.split(packed.astype("<u4"), sequence_starts[1:])
            ],
            "pieces": pa.ListArray.from_arrays(
                np.int32(piece_bounds), pieces.to_struct_array()
            ),
        }
    )
