"""Chat formatting at token level: segments encoded apart, reserved ids spliced in, loss masks.

A turn becomes ``[start] role [middle] text [end]``, where the three marks are ids that no text
can produce. Control strings that occur inside a text are escaped before encoding, and the
escape can be undone, so a text never opens or closes a turn and is read back unchanged.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.llm.common import map_batches
from tablekit.llm.encoding import text_encoder

#: The reserved ids, above the vocabulary, and how they read in formatted text.
START, MIDDLE, END = 50257, 50258, 50259
MARKS = {START: "<|im_start|>", MIDDLE: "<|im_sep|>", END: "<|im_end|>"}
#: The role whose texts carry the loss.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    r"""Put a backslash into every ``<|``; ones that already have some get one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(conversations: DataFrame, rank_file: str) -> DataFrame:
    """Token ids and loss boundaries of every turn, placed in its conversation.

    ``conversations`` has one row per turn: ``conv_id, turn, role, text``. Returns ``conv_id,
    position, token_start, ids, loss_from, loss_to``: a conversation's sequence is its ``ids``
    in order of ``position``; ``token_start`` is the number of tokens before the turn; the
    loss counts for the ids from ``loss_from`` up to ``loss_to`` of the turn. Turns come in
    order of ``turn``, NULL first, equal ones in order of their ids. NULL roles and texts are
    empty. Rows without a ``conv_id`` form one conversation, and repeated rows are turns too.
    Conversations may be of any length, since each turn keeps its own row.
    """

    def work(rows: dict[str, list]) -> dict[str, list]:
        encoder = text_encoder(rank_file)
        out: dict[str, list] = {"conv_id": rows["conv_id"], "turn": rows["turn"], "ids": [], "loss_from": [], "loss_to": []}
        for role, text in zip(rows["role"], rows["text"]):
            head = array("I", [START]).tobytes() + encoder.pack(escape(role or ""), special=False)
            head += array("I", [MIDDLE]).tobytes()
            body = encoder.pack(escape(text or ""), special=False)
            begin = len(head) // 4
            out["ids"].append(head + body + array("I", [END]).tobytes())
            out["loss_from"].append(begin)
            out["loss_to"].append(begin + (len(body) // 4 if role == LEARNED_ROLE else 0))
        return out

    encoded = map_batches(
        conversations.select("conv_id", "turn", "role", "text"),
        "conv_id long, turn long, ids binary, loss_from int, loss_to int",
        work,
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "ids")
    before = F.sum(F.length("ids") / 4).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return encoded.select(
        "conv_id",
        F.row_number().over(in_order).alias("position"),
        F.coalesce(before, F.lit(0)).cast("long").alias("token_start"),
        "ids", "loss_from", "loss_to",
    )


def loss_mask(tokens: np.ndarray, loss_from: np.ndarray, loss_to: np.ndarray) -> np.ndarray:
    """For each token of some turns end to end, whether the loss counts for it.

    ``tokens`` has the length of each turn, and the bounds count from the turn's begin. Each span adds
    1 where it begins and takes 1 away where it ends; the running sum is the mask.
    """
    begins = np.cumsum(tokens) - tokens
    steps = np.zeros(int(tokens.sum()) + 1, np.int64)
    np.add.at(steps, begins + loss_from, 1)
    np.subtract.at(steps, begins + loss_to, 1)
    return np.cumsum(steps[:-1]) > 0


def learned_ids(ids: list[bytes], loss_from: list[int], loss_to: list[int]) -> Iterator[bytes]:
    """The ids of each turn that are under the loss mask."""
    sizes = np.array([len(own) // 4 for own in ids], np.int64)
    tokens = np.frombuffer(b"".join(ids), np.uint32)
    mask = loss_mask(sizes, np.array(loss_from, np.int64), np.array(loss_to, np.int64))
    for end, size in zip(np.cumsum(sizes).tolist(), sizes.tolist()):
        yield tokens[end - size : end][mask[end - size : end]].tobytes()


def read_turn(ids: bytes, rank_file: str) -> tuple[str, str, str]:
    """The role, the text and the formatted text of one turn's ids."""
    encoder, tokens = text_encoder(rank_file), array("I", ids)
    middle = tokens.index(MIDDLE)
    role, text = encoder.text(tokens[1:middle].tobytes()), encoder.text(tokens[middle + 1 : -1].tobytes())
    return unescape(role), unescape(text), MARKS[START] + role + MARKS[MIDDLE] + text + MARKS[END]


def conversation_digests(turns: DataFrame, rank_file: str) -> DataFrame:
    """Read formatted conversations back and digest what they say.

    ``turns`` comes from :func:`format_turns`. Returns per conversation ``conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256, formatted_chars``: the digest of role and text lines
    of all turns, the length and digest of the text under the loss mask, and the length of the
    formatted text. Turns stream past in order, so a conversation of any length takes little
    memory.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        arrow = pa.schema(
            [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string())]
            + [("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
        )
        current: list | None = None

        def finished(rows: list[list]) -> pa.RecordBatch:
            rows = [[c, n, every.hexdigest(), k, loss.hexdigest(), f] for c, n, every, k, loss, f in rows]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), arrow)], schema=arrow)

        for batch in batches:
            done, rows = [], batch.to_pydict()
            learned_turns = learned_ids(rows["ids"], rows["loss_from"], rows["loss_to"])
            for conv_id, ids, own_learned in zip(rows["conv_id"], rows["ids"], learned_turns):
                if current is None or current[0] != conv_id:
                    done += [current] if current else []
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, formatted = read_turn(ids, rank_file)
                learned = unescape(encoder.text(own_learned))
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(formatted)
            if done:
                yield finished(done)
        if current:
            yield finished([current])

    by_conversation = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return by_conversation.mapInArrow(run, schema)
