"""Format conversations with any chat template, and locate each turn's span in the result.

The template is treated as a black box. It renders the first turn, the first two, and so on; the
text added by each rendering is attributed to the latest turn. Some templates *rewrite history*, for
example by dropping the reasoning from all answers but the last. This is detected as a change in
previously rendered text. The rendering before the change is then emitted as a separate sample, so
every turn is trained on exactly once, as it was rendered when it was the latest turn.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropweave.functions import arrays

TURNS_PER_PART = 512
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Sentinel of Unicode non-characters, used to find where the template inserts a turn's text.
_PLACEHOLDER = "\ufdd0\ufdd1"
_CHARS_PER_BATCH = 2**21
_SAMPLE_SCHEMA = """
    conv_id bigint, part bigint, sample_no int, formatted string, is_rewritten boolean,
    turns array<struct<role: string, start: int, stop: int, text_start: int, text_stop: int,
                       has_loss: boolean>>"""


class Turn(NamedTuple):
    role: str
    text: str


class Template(NamedTuple):
    """Functions to ``render`` turns as one string and ``escape`` them against marker injection."""

    render: Callable[[Sequence[Turn]], str]
    escape: Callable[[Turn], Turn]


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the rendered string, with and without its markers."""

    turn_no: int
    start: int
    stop: int
    text_start: int
    text_stop: int


class Sample(NamedTuple):
    """A rendered string, the spans of its new turns, and whether the next turn rewrites it."""

    formatted: str
    spans: list[TurnSpan]
    is_rewritten: bool


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render each turn as its role, a newline and its text between ChatML start and end markers."""
    return "".join([f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns])


def escape_chatml(turn: Turn) -> Turn:
    """Percent-encode the role and add a backslash inside every ``<|``, even if already escaped."""
    return Turn(quote(turn.role), re.sub(r"<(\\*+\|)", r"<\\\1", turn.text))


def unescape_chatml(text: str) -> str:
    """Reverse the text escaping applied by :func:`escape_chatml`."""
    return re.sub(r"<\\(\\*+\|)", r"<\1", text)


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse a ChatML string back into its original turns."""
    bodies = (
        turn.removesuffix(f"{TURN_END}\n") for turn in formatted.split(TURN_START)[1:]
    )
    parts = (body.partition("\n") for body in bodies)
    return [Turn(unquote(role), unescape_chatml(text)) for role, _, text in parts]


CHATML = Template(render_chatml, escape_chatml)


def format_conversations(
    turns: DataFrame,
    template: Template = CHATML,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build training samples from rows of ``conv_id``, ``turn`` (0-based), ``role`` and ``text``.

    A sample has the ``formatted`` text and the spans of its ``turns``. The loss mask covers the
    text of turns with ``has_loss``. A conversation normally yields one sample. Additional samples,
    ordered by ``part`` and ``sample_no``, start after a sample marked ``is_rewritten``, and after
    every ``turns_per_part`` turns, which distributes very long conversations across tasks.

    Null roles and texts become empty strings, and texts are never truncated. Null turn numbers sort
    first, and ties are broken by role and text. Duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    yields an empty result.
    """
    schema = StructType.fromDDL(_SAMPLE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def build_sample_rows(
        conv_id: int, part: int, rows: Iterator[dict]
    ) -> Iterator[dict]:
        groups = batched(
            (Turn(row["role"], row["text"]) for row in rows), turns_per_part
        )
        samples = (
            (group, sample)
            for group in groups
            for sample in locate_turns(group, template)
        )
        for sample_no, (group, sample) in enumerate(samples):
            roles = [group[span.turn_no].role for span in sample.spans]
            spans = [
                span._asdict() | {"role": role, "has_loss": role in loss_roles}
                for span, role in zip(sample.spans, roles, strict=True)
            ]
            keys = {"conv_id": conv_id, "part": part, "sample_no": sample_no}
            yield keys | sample._asdict() | {"turns": spans}

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = groupby(arrays.iter_records(batches), itemgetter("conv_id", "part"))
        samples = (
            sample for key, rows in parts for sample in build_sample_rows(*key, rows)
        )
        for chunk in arrays.chunk_by_size(
            samples, lambda row: len(row["formatted"]), _CHARS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    rows = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(greatest(turn, 0) DIV {turns_per_part}, 0) AS part",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sorted_rows = rows.repartition("conv_id", "part").sortWithinPartitions(
        *rows.columns
    )
    return sorted_rows.mapInArrow(render_partition, schema)


def locate_turns(turns: Sequence[Turn], template: Template) -> Iterator[Sample]:
    """Yield samples with turn spans, found by diffing renderings of successive turn prefixes."""
    turns = [template.escape(turn) for turn in turns]
    previous, spans = "", []
    for turn_no, turn in enumerate(turns):
        current = template.render(turns[: turn_no + 1])
        probe = template.render([*turns[:turn_no], turn._replace(text=_PLACEHOLDER)])
        prefix, found, suffix = probe.rpartition(_PLACEHOLDER)
        text_stop = len(current) - len(suffix) if found else len(current)
        text_start = len(prefix) if found else text_stop
        if found and not (
            current.startswith(prefix) and current[len(prefix) :].endswith(suffix)
        ):
            raise ValueError(
                "The template's markers depend on the text, which hides its span."
            )
        start = min(_common_prefix_length(previous, current), text_start)
        if spans and start < spans[-1].text_stop:
            yield Sample(previous, spans, is_rewritten=True)
            # Everything before the text is now context; the turn's markers cannot be located in it.
            spans, start = [], text_start
        elif spans:
            # Only a trailing suffix, such as an end-of-text token, has moved.
            spans[-1] = spans[-1]._replace(stop=start)
        spans.append(TurnSpan(turn_no, start, len(current), text_start, text_stop))
        previous = current
    if spans:
        yield Sample(previous, spans, is_rewritten=False)


def _common_prefix_length(first: str, second: str) -> int:
    return len(first if second.startswith(first) else commonprefix([first, second]))
