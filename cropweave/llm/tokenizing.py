"""Turning many texts into token ids with a vocabulary file of the ``tokenizers`` library."""

import os
from collections.abc import Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cropweave.functions import arrays

MAX_REMEMBERED_WORDS = 2_000_000
_TEXTS_PER_CALL = 128
# Stands between words that are encoded in one go.
_SEPARATOR = "\x01"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_PROBE_TEXT = " It's  one test,\tof 12 words!\r\n\nÉh (so) "


class Encoder:
    """Gives exactly the tokenizer's ids, without special tokens added.

    If the tokenizer drops white space, a word has the same ids wherever it stands. Each distinct
    word is then encoded only once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._divider, whole, *words = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split())
        )
        self._goes_by_word = len(self._divider) == 1 and whole == list(chain(*words))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts end to end, and how many each has. Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self._goes_by_word:
            ids = pa.array(self._encode(texts.to_pylist()), _TOKEN_IDS_TYPE)
            return ids.flatten().to_numpy(), arrays.lengths(ids)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = self._look_up(coded.dictionary).take(coded.indices)
        bounds = arrays.offsets(arrays.lengths(ids))[
            arrays.offsets(arrays.lengths(words))
        ]
        return ids.flatten().to_numpy(), np.diff(bounds)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._forget()
        matches = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        known = np.flatnonzero(matches >= 0)
        places = np.full(len(words), -1)
        places[matches[known]] = known
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))
        learnt = map(self._encode_words, batched(new.to_pylist(), _TEXTS_PER_CALL))
        self._ids = pa.concat_arrays([self._ids, *learnt])
        self._words = pa.concat_arrays([self._words, new])
        return self._ids.take(places)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """One long text costs less than many short ones, unless a word holds the divider."""
        (ids,) = np.array(
            list(self._encode([f" {_SEPARATOR} ".join(["", *words, ""])])), np.uint32
        )
        dividers = np.flatnonzero(ids == self._divider[0])
        if len(dividers) != len(words) + 1:
            return pa.array(self._encode(words), _TOKEN_IDS_TYPE)
        bounds = (dividers - np.arange(len(dividers))).astype(np.int32)
        return pa.ListArray.from_arrays(bounds, ids[ids != self._divider[0]])

    def _encode(self, texts: Sequence[str]) -> Iterator[list[int]]:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for some in batched(texts, _TEXTS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield encoding.ids
