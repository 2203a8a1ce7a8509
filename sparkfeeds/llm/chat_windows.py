"""Conversations as training windows of a bounded token budget.

A conversation longer than the budget becomes several windows. Each starts with the system
turn, repeats a limited stretch of the turns before it as context, and then has new turns;
windows begin and end at turns. The loss mask covers the text of new assistant turns only,
so every one is learnt from exactly once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfeeds.llm.piece_encoding import PieceEncoder

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates give a meaning; inside a text they are escaped.
CONTROL_STRINGS = (OPEN, CLOSE, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

#: Tokens a window may have, and how many of them may repeat earlier turns.
BUDGET, HISTORY = 2048, 512
#: Tokens around a window: its begin and end ids and a space that a model may put in front.
FRAME_TOKENS = 3

_CONTROL = re.compile("|".join(map(re.escape, ("\\", *CONTROL_STRINGS))))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(re.escape(OPEN) + r"((?:\\.|[^\\\n])*)\n(.*?)" + re.escape(CLOSE) + r"\n", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash into every control string (after its first character) and double backslashes."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    r"""Undo ``escape``: a backslash and a character stand for that character."""
    return _ESCAPED.sub(r"\1", text)


@dataclass
class Turn:
    role: str
    text: str

    def parts(self) -> tuple[str, str, str]:
        """The turn as a window writes it: head, escaped text and close. A role's line feeds are escaped too."""
        role = escape(self.role).replace("\n", "\\\n")
        return f"{OPEN}{role}\n", escape(self.text), f"{CLOSE}\n"


def turn_lengths(encoder: PieceEncoder) -> Callable[[Turn], int]:
    """A function that counts the tokens of a turn inside a window.

    Turns end with a line feed, so each is counted behind one, as it stands in the window.
    """
    (before,) = encoder.encode(["\n"], begin=False, end=False)

    def tokens(turn: Turn) -> int:
        (ids,) = encoder.encode(["\n" + "".join(turn.parts())], begin=False, end=False)
        return len(ids) - len(before)

    return tokens


def windows(
    turns: Iterable[Turn], tokens: Callable[[Turn], int], budget: int = BUDGET, history: int = HISTORY
) -> Iterator[tuple[list[Turn], int]]:
    """(turns, number of leading repeated turns) of each window, in order.

    ``tokens`` counts a turn. A leading system turn opens every window. Prefix sums of the tokens of the turns at
    hand say when the budget is spent and how far back the next window may repeat. A turn
    larger than the budget has a window of its own, whole. Memory is bounded by a window,
    however long the conversation.
    """
    turns = iter(turns)
    first = next(turns, None)
    if first is None:
        return
    lead = [first] if first.role == "system" else []
    room = budget - FRAME_TOKENS - sum(map(tokens, lead))
    held: list[Turn] = []
    upto = [0]  # upto[k]: tokens of the first k turns held
    repeated = lead_repeated = 0
    for turn in turns if lead else chain([first], turns):
        length = tokens(turn)
        if len(held) > repeated and upto[-1] + length > room:
            yield lead + held, lead_repeated + repeated
            lead_repeated = len(lead)
            back = max(0, min(history, room - length))
            start = bisect_left(upto, upto[-1] - back)
            held, upto = held[start:], [total - upto[start] for total in upto[start:]]
            repeated = len(held)
        held.append(turn)
        upto.append(upto[-1] + length)
    yield lead + held, lead_repeated + repeated


def format_window(turns: list[Turn], repeated: int) -> tuple[str, list[tuple[int, int]]]:
    """The window's text and the code point spans of the loss mask."""
    parts, spans, at = [], [], 0
    for k, turn in enumerate(turns):
        head, body, close = turn.parts()
        if k >= repeated and turn.role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, close]
        at += len(head) + len(body) + len(close)
    return "".join(parts), spans


def read_window(text: str) -> list[Turn]:
    """The turns that a formatted window holds."""
    return [Turn(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def _grouped(rows: Iterator[tuple]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """(first field, its rows) of sorted rows, one at a time."""
    return groupby(rows, key=lambda r: r[0])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_FORMATTED = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int64()), ("loss", pa.list_(_SPAN))]
)
_READ = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
        ("n_windows", pa.int64()),
    ]
)


def format_conversations(
    conversations: DataFrame, encoder: PieceEncoder, budget: int = BUDGET, history: int = HISTORY
) -> DataFrame:
    """Windows (conv_id, window, text, repeated, loss) of every conversation.

    A window of several new turns has at most ``budget`` tokens as ``encoder`` counts its text.
    ``conversations`` has conv_id, turn, role and text. Turns are taken in the order of
    ``turn`` (NULL first; ties by role, then text); repeated rows are turns of their own. A
    NULL role or text is read as empty. ``repeated`` counts the leading turns that an
    earlier window had already; ``loss`` holds the spans to learn from. The windows of a
    conversation follow one another in one partition.

    Turns are shuffled and sorted by conversation and then stream through, so that no
    conversation has to fit into memory.
    """

    def run(batches):
        tokens = turn_lengths(encoder)

        def found():
            for conv_id, rows in _grouped(_rows(batches)):
                turns = (Turn(role or "", text or "") for _, role, text in rows)
                for number, (held, repeated) in enumerate(windows(turns, tokens, budget, history)):
                    text, spans = format_window(held, repeated)
                    yield conv_id, number, text, repeated, [{"start": s, "end": e} for s, e in spans]

        return _batches(found(), _FORMATTED)

    text, role = F.col("text").cast("string"), F.col("role").cast("string")
    return (
        conversations.select(F.col("conv_id").cast("bigint"), "turn", role.alias("role"), text.alias("text"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
        .mapInArrow(
            run,
            "conv_id bigint, window bigint, text string, repeated bigint, loss array<struct<start: bigint, end: bigint>>",
        )
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation hold, parsed from their text: counts and digests.

    turns_sha256 covers role, line feed, text and line feed of every turn once; loss_sha256
    all text under the loss masks, unescaped. ``formatted`` is what ``format_conversations``
    returns, with its rows still in order.
    """

    def run(batches):
        def found():
            for conv_id, rows in _grouped(_rows(batches)):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = n_windows = 0
                for _, _, text, repeated, spans in rows:
                    for turn in read_window(text)[repeated:]:
                        turns.update(f"{turn.role}\n{turn.text}\n".encode())
                        n_turns += 1
                    for span in spans:
                        learnt = unescape(text[span["start"] : span["end"]])
                        loss.update(learnt.encode())
                        loss_chars += len(learnt)
                    chars += len(text)
                    n_windows += 1
                yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, n_windows

        return _batches(found(), _READ)

    return formatted.select("conv_id", "window", "text", "repeated", "loss").mapInArrow(
        run,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint, n_windows bigint",
    )
