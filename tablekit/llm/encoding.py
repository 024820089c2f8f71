"""Token ids of texts under the byte-level BPE vocabulary of 50,257 entries."""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

#: How the vocabulary splits a text before merging: contractions, words, numbers, signs, spaces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
#: Words whose ids one worker process keeps.
REMEMBERED = 1_000_000
#: White space around a space, which the splitting pattern does not always cut before the space.
_JOINED_SPACES = re.compile(r"\s (?:\s|\Z)")


class TextEncoder:
    """Encodes texts to packed ids (little-endian unsigned 32-bit), remembering words.

    The splitting pattern always starts a new part at a single space, so the ids of a text are
    the ids of its words, each with the space before it, in order. Texts with runs of white
    space around a space, and those that hold the special string, are encoded in one piece.
    """

    def __init__(self, rank_file: str):
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_OF_TEXT_ID}
        )
        self.words: dict[str, bytes] = {}

    def whole(self, text: str, special: bool) -> bytes:
        encoding = self.encoding
        ids = encoding.encode(text, allowed_special="all") if special else encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def pack(self, text: str, special: bool = True) -> bytes:
        """The packed ids of ``text``; ``special`` reads the end-of-text string as its one id."""
        if not text:
            return b""
        if _JOINED_SPACES.search(text) or special and END_OF_TEXT in text:
            return self.whole(text, special)
        known = self.words
        first, *rest = text.split(" ")
        parts = [self.whole(first, False)] if first else []
        try:
            parts += map(known.__getitem__, rest)
            return b"".join(parts)
        except KeyError:
            pass
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(rest).difference(known):
            known[word] = self.whole(" " + word, False)
        return b"".join(parts[:1] if first else []) + b"".join(map(known.__getitem__, rest))

    def text(self, packed: bytes) -> str:
        """The text of packed ids that :meth:`pack` gave for a whole text."""
        return self.encoding.decode_bytes(array("I", packed).tolist()).decode("utf-8")


@lru_cache(maxsize=2)
def text_encoder(rank_file: str) -> TextEncoder:
    return TextEncoder(rank_file)
