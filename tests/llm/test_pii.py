"""Tests for PII detection by regex, LSTM-CRF and both. All addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cropweave.llm import queries, tagger
from cropweave.llm.lstm_runtime import compile_network
from cropweave.llm.pii import starter_tagger, train_pii_tagger, with_pii_spans
from cropweave.llm.pii_examples import generate_synthetic_examples
from cropweave.llm.pii_patterns import KINDS, passes_luhn, find_pattern_spans
from cropweave.llm.tagger import CORE, Span, Weights
from cropweave.llm.tagger_training import initial_weights, loss_and_gradients
from cropweave.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support.tables import read_rows


def plain_matches(text):
    def digits(match):
        return re.sub(r"[^0-9]", "", match)

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda match: max(map(int, match.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda m: 13 <= len(digits(m)) <= 19
        and passes_luhn(digits(m)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda match: 9 <= len(digits(match)) <= 15,
    }
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]


PII_FRAGMENTS = [*"aé@. -+_", "a@b.c", "1.2", "256", "007", "+1 (555) 010", "4242"]
pii_like_text = st.lists(st.sampled_from(PII_FRAGMENTS), max_size=30).map("".join)


@given(st.lists(pii_like_text, min_size=1, max_size=4))
def test_pattern_spans_match_reference_regexes(texts):
    assert find_pattern_spans(pa.array(texts)) == list(map(plain_matches, texts))


def test_rejects_invalid_luhn_checksum_and_overlong_candidates():
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    long_texts = ["a" * 10**6 + " @", "1" * 10**6, "1." * 3 + "9" * 10**4]
    assert find_pattern_spans(pa.array(long_texts)) == [[], [], []]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(w + rng.normal(0, 0.3, w.shape) for w in initial_weights(3, rng))
    )
    symbols = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    grads = loss_and_gradients(weights, symbols, tags)[1]
    for name, values in weights._asdict().items():
        step = rng.normal(0, 1e-6, values.shape)
        perturbed = (
            weights._replace(**{name: values + sign * step}) for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            loss_and_gradients(w, symbols, tags)[0] for w in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(grads, name) * step).sum(), rel=1e-4
        )


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    starts = [0, 1, 7, 9]

    def find_best_path(emissions):
        def score_path(path):
            return (
                emissions[range(len(emissions)), path].sum()
                + transitions[[0, *path], [*path, 0]].sum()
            )

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    expected = [
        tag
        for emissions in np.split(scores, starts[1:])
        for tag in find_best_path(emissions)
    ]
    assert (
        tagger.viterbi_decode(scores, np.array(starts), transitions).tolist()
        == expected
    )


@pytest.mark.parametrize("n_windows", [1, 50])
def test_compiled_network_matches_trained_network(n_windows):
    weights = starter_tagger().weights
    symbols = np.random.default_rng(0).integers(0, 256, (CORE, n_windows), np.uint8)
    network = compile_network(
        weights.embedding, weights.gates, weights.emission, weights.tag_bias
    )
    expected = tagger.tag_scores(weights, tagger.read(weights, symbols))
    np.testing.assert_allclose(network(symbols), expected, atol=1e-3)


def test_skipping_high_confidence_regions_preserves_viterbi_path():
    model = starter_tagger()
    text = " ".join(text for text, _ in generate_synthetic_examples(20, seed=3))
    windows, _ = tagger.training_windows([(text, [])], KINDS)
    scores = tagger.tag_scores(model.weights, tagger.read(model.weights, windows.T))
    core_scores = (
        scores[tagger.MARGIN : -tagger.MARGIN]
        .transpose(2, 0, 1)
        .reshape(-1, scores.shape[1])
    )
    path = tagger.viterbi_decode(
        core_scores[: len(text)], np.array([0]), model.weights.transitions
    )
    _, tags = tagger.training_windows([(text, model.spans(pa.array([text]))[0])], KINDS)
    actual = tags[:, tagger.MARGIN : -tagger.MARGIN].ravel()[: len(text)]
    assert ((actual + 1) // 2).tolist() == ((path + 1) // 2).tolist()


def test_precision_and_recall_on_held_out_spans():
    texts, labels = zip(*generate_synthetic_examples(400, seed=7))
    predicted, expected = (
        {(row, span) for row, spans in enumerate(spans_by_row) for span in spans}
        for spans_by_row in (starter_tagger().spans(pa.array(texts)), labels)
    )
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_spans_are_not_split_at_window_boundaries():
    phone = "(555) 010-2368"
    offsets = range(CORE - 20, CORE + 5)
    texts = [
        f"{random_text(5, 80)[:offset]}x {phone} {random_text(6, 40)}"
        for offset in offsets
    ]
    expected = [[("phone", offset + 2, offset + 2 + len(phone))] for offset in offsets]
    assert starter_tagger().spans(pa.array(texts)) == expected


def test_combines_tagger_and_pattern_spans_across_long_text(spark):
    text = f"😀 ann@mail.example.com {random_text(1, 30_000)} bob [at] site [dot] org and 10.1.2.3"
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, text), (None, text)]
    result_df = with_pii_spans(
        documents(spark, rows, ["spans", "kind"]), starter_tagger()
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "kind",
        "spans",
    ] and result_df.count() == len(rows)
    spans = [span for row in result_df.collect() for span in row.spans]
    assert [
        (span.kind, text[span.start : span.stop], span.by_pattern) for span in spans
    ] == 2 * [
        ("email", "ann@mail.example.com", True),
        ("email", "bob [at] site [dot] org", False),
        ("ip", "10.1.2.3", True),
    ]
    assert with_pii_spans(documents(spark, []), starter_tagger()).isEmpty()


def test_learns_new_pii_kind_from_labelled_spans(spark):
    def make_example(n):
        prefix = random_text(n, n % 9 + 1)
        span = {"kind": "badge", "start": len(prefix) + 1, "stop": len(prefix) + 6}
        return f"{prefix} #{n * 37 % 10_000:04d} {random_text(-n, 5)}", [span]

    schema = "text string, spans array<struct<kind: string, start: int, stop: int>>"
    examples_df = create_small_df(
        spark, [*map(make_example, range(300)), (None, None)], schema
    )
    model = train_pii_tagger(examples_df, max_training_rows=200, n_updates=80)
    text, (span,) = make_example(999)
    assert model.spans(pa.array([text])) == [[Span(**span)]]


def test_pii_summary_on_sample_corpus(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    for row in queries.pii_summary(spark, sample_dir).collect():
        text = texts.pop(row.doc_id)
        matches = plain_matches(text)
        serialized_spans = [":".join(map(str, span)) for span in matches]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in matches) for kind in KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9]{2}", text)
    assert not texts
