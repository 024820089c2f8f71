"""Token counts at every prefix of a text, for a byte-fallback BPE piece vocabulary.

The encoding of a prefix ends in exactly one last piece, and the pieces before it are the
encoding of the shorter prefix. So one pass over the positions of a text is enough: at each
position the piece that may follow the stored last piece of the shorter prefix is found, and
the count is the shorter prefix's count plus one. The stored counts answer how many tokens any
prefix has, and where a text must be cut to meet a token budget, without encoding again.

No piece of the vocabulary continues past a following space, so words are independent: the
table of counts is computed once per distinct word and added up along the text.
"""

from __future__ import annotations

from functools import lru_cache
from math import inf

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm.common import map_batches, tokenizer_file
from tablekit.sources import warehouse_table

SPACE = "▁"
#: Words whose results one worker process keeps.
REMEMBERED = 1_200_000
#: Characters of these words in total. A text without spaces is a single word.
REMEMBERED_CHARACTERS = 40_000_000


class PrefixCounter:
    """Exact token counts for all prefixes of a text, under the pieces of a model file."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.order = {
            model.id_to_piece(i): -model.get_score(i)
            for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.order):
            raise ValueError("a piece holds a space after other text, so words are not independent")
        self.longest = max(map(len, self.order))
        self.pairs: dict[str, dict[str, bool]] = {}
        self.totals: dict[str, int] = {}
        self.characters = 0
        # The last word seen, with the last piece, its start and the token count of each prefix.
        self.word, self.last, self.begins, self.counts = "", [""], [0], [0]

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-ranked neighbours merge first, leftmost on ties."""
        parts, order = list(text), self.order
        while len(parts) > 1:
            ranks = [order.get(a + b, inf) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may come right after ``last``; an empty ``last`` is the start."""
        known = self.merged(last + piece) == ([last, piece] if last else [piece])
        self.pairs.setdefault(last, {})[piece] = known
        return known

    def word_counts(self, word: str) -> list[int]:
        """Token counts of the prefixes of a word with 0, 1, 2, ... characters.

        The pass starts where the word departs from the one before it, so sorted words are cheap.
        """
        order, longest, pairs, nothing = self.order, self.longest, self.pairs, {}
        last, begins, counts = self.last, self.begins, self.counts
        shared = 0
        for a, b in zip(word, self.word):
            if a != b:
                break
            shared += 1
        del last[shared + 1 :], begins[shared + 1 :], counts[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            # Most often the last piece grows by one character, so its start is tried first.
            begin = begins[end - 1]
            for start in (begin, *range(end - 1, max(-1, end - longest - 1), -1)):
                piece = word[start:end]
                if piece in order:
                    known = pairs.get(last[start], nothing).get(piece)
                    if known or known is None and self.follows(last[start], piece):
                        counts.append(counts[start] + 1)
                        break
            else:  # a character outside the vocabulary is spelled in bytes, and never merges
                start, piece = end - 1, word[end - 1]
                counts.append(counts[start] + len(piece.encode("utf-8")))
            last.append(piece)
            begins.append(start)
        self.word = word
        return counts

    def split(self, text: str) -> list[str]:
        """The independent words of a text, each with the spaces before it."""
        if not text:
            return []
        words: list[str] = []
        spaces = SPACE
        for part in text.replace(SPACE, " ").split(" "):
            if part:
                words.append(spaces + part)
                spaces = SPACE
            else:
                spaces += SPACE
        if len(spaces) > 1:
            words.append(spaces[1:])
        return words

    def count_all(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text."""
        split = [self.split(text) for text in texts]
        totals = self.totals
        if len(totals) > REMEMBERED or self.characters > REMEMBERED_CHARACTERS:
            totals.clear()
            self.characters = 0
        for word in sorted({word for words in split for word in words}.difference(totals)):
            totals[word] = self.word_counts(word)[-1]
            self.characters += len(word)
        return [sum(map(totals.__getitem__, words)) for words in split]

    def prefixes(self, text: str) -> list[int]:
        """The number of tokens of each prefix with 0, 1, 2, ... characters."""
        out, before = [0], 0
        for word in self.split(text):
            out += [before + n for n in self.word_counts(word)[1:]]
            before = out[-1]
        return [0, *out[2:]]  # without the space that the encoding puts before every text

    def cut(self, text: str, budget: int) -> int:
        """The number of characters of the longest prefix with at most ``budget`` tokens."""
        at, before, best = -1, 0, 0
        for word in self.split(text):
            counts = self.word_counts(word)
            for i, n in enumerate(counts):
                if before + n <= budget:
                    best = max(best, at + i)
            at += len(word)
            before += counts[-1]
            if before > budget:  # words are independent, so no longer prefix has fewer tokens
                break
        return best


@lru_cache(maxsize=2)
def counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every text, and where a text over ``limit`` tokens must be cut.

    Returns ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``: one row per input row.
    A NULL text counts as empty. ``fitting_chars`` is the length of the longest prefix that
    fits in the limit.
    """

    def work(rows: dict[str, list]) -> dict[str, list]:
        table = counter(model_file)
        texts = [text or "" for text in rows["text"]]
        tokens = table.count_all(texts)
        return {
            "doc_id": rows["doc_id"],
            "n_bytes": [len(text.encode("utf-8")) for text in texts],
            "n_tokens": tokens,
            "over_limit": [n > limit for n in tokens],
            "fitting_chars": [table.cut(t, limit) if n > limit else len(t) for t, n in zip(texts, tokens)],
        }

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return map_batches(docs.select("doc_id", "text"), schema, work)


def document_token_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Token counts of all documents under the 32k piece vocabulary, against 4,096 tokens."""
    docs = warehouse_table(spark, warehouse, "documents")
    return count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
