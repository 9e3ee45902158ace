"""Test sequence packing by unpacking sequences and comparing them with the tokenizer's output."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cropweave.llm import packing, queries, tokenizing
from cropweave.llm.packing import TIERS, attention_cost, pack_documents, plan_steps
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.tables import read_rows


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_token_ids(texts, path):
    encodings = Tokenizer.from_file(path).encode_batch(
        [t or "" for t in texts], False, False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 500)
    rng = Random(1)
    fragments = [*"aB1.' \n\t\x1c\x85\xa0\u0301\u2003Σİ😀", "'s", "<|endoftext|>"]
    encoder = tokenizing.Encoder(Path(get_tokenizer_path(name)).read_text())
    for _ in range(6):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=25)) for _ in range(60)),
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == expected_token_ids(texts, get_tokenizer_path(name))


@given(
    st.lists(st.integers(1, 90), max_size=60),
    st.sampled_from([(4, 8, 32), (5, 30), (16,)]),
)
def test_packs_each_token_once_with_minimal_padding(lengths, tiers):
    steps = plan_steps(lengths, tiers, sequences_per_step=3)
    pieces = [
        piece for step in steps for sequence in step.sequences for piece in sequence
    ]
    packed_tokens = [
        (p.document, token)
        for p in pieces
        for token in range(p.start, p.start + p.length)
    ]
    assert sorted(packed_tokens) == [
        (d, token) for d, n in enumerate(lengths) for token in range(n)
    ]
    padding = [
        step.tier - sum(p.length for p in seq)
        for step in steps
        for seq in step.sequences
    ]
    assert (
        min(padding, default=0) >= 0
        and sum(padding) < tiers[0]
        and all(p.length for p in pieces)
    )


def test_steps_use_all_tiers_and_are_full_and_balanced():
    rng = Random(2)
    lengths = [int(rng.lognormvariate(6.2, 1)) + 1 for _ in range(3000)]
    steps = plan_steps(lengths, TIERS, sequences_per_step=8)
    assert {step.tier for step in steps} == set(TIERS)
    assert {len(step.sequences) for step in steps[:-1]} == {8}
    costs = [list(map(attention_cost, step.sequences)) for step in steps]
    assert sum(8 * max(step) for step in costs) <= 1.05 * sum(map(sum, costs))
    n_pieces = Counter(
        p.document for step in steps for seq in step.sequences for p in seq
    )
    assert sum(
        n > 1 for d, n in n_pieces.items() if lengths[d] <= TIERS[-1]
    ) < 0.2 * len(lengths)


def test_edge_case_documents_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BYTES_PER_POOL", 1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    docs = documents(spark, rows, ["tier", "pieces"])
    sequences = pack_documents(docs, get_tokenizer_path(), 2, (16, 64)).collect()
    actual = Counter()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        assert (
            sum(piece.length for piece in sequence.pieces) == len(ids) <= sequence.tier
        )
        for doc_id, start, length, offset, _ in sequence.pieces:
            actual.update(
                (doc_id, *pair) for pair in enumerate(ids[offset:][:length], start)
            )
    expected = zip(
        rows, expected_token_ids([text for _, text in rows], get_tokenizer_path())
    )
    assert actual == Counter(
        (row[0], *pair) for row, ids in expected for pair in enumerate([*ids, 2])
    )
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 2).isEmpty()


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    rows = read_rows(sample_dir, "documents")
    encoded = expected_token_ids([row["text"] for row in rows], get_tokenizer_path())
    token_ids_by_doc = {
        row["doc_id"]: np.array([*token_ids, 2], "<u4")
        for row, token_ids in zip(rows, encoded)
    }
    sequence_lengths = defaultdict(int)
    for piece in queries.packed_pieces(spark, sample_dir).orderBy("offset").collect():
        token_ids = token_ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(token_ids),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert sum(sequence_lengths.values()) == sum(map(len, token_ids_by_doc.values()))
    assert sum(length not in TIERS for length in sequence_lengths.values()) <= 3
