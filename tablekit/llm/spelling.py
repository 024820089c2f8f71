"""Spelling variants: words one edit apart, grouped under their most frequent form.

Two words are near when one inserted, deleted or replaced letter turns one into the other. The
search uses asymmetric chunks. The shorter word of a pair is cut into two disjoint chunks, and one
edit leaves one of them as it is. The other chunk is cut in the same way, so half of it survives
too. The longer word contributes the text at the same places, moved by one behind an inserted
letter. Words that share a surviving chunk and half are compared exactly. Only words that already
agree in about three quarters of their letters meet, so a frequent chunk makes no large group.
Everything runs in built-in functions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.common import staged

#: Unaccented and accented Latin letters.
WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every word of the whole texts of ``docs``, A to Z in lower case.

    A word is a longest run of Latin letters. A NULL text has none.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0))).alias("word"))
    # Without accented letters the built-in lower case is the same, and faster.
    plain = F.octet_length("word") == F.length("word")
    lowered = F.when(plain, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return words.select("doc_id", lowered.alias("word"))


def _quarters(length: Column) -> list[Column]:
    """Where the halves of the two chunks of a word with ``length`` letters start, and its end."""
    middle = F.floor(length / 2)
    return [F.lit(0), F.floor(middle / 2), middle, middle + F.floor((length - middle) / 2), length]


def _without(word: Column, start: Column, end: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), start.cast("int")), F.substring(word, (end + 1).cast("int"), F.length(word)))


def _surviving(words: DataFrame, inserted: int) -> DataFrame:
    """``key, word, n``: what is left of each word if an edit spoils one half of one chunk.

    The chunks are those of a word that is ``inserted`` letters shorter (0 or 1).
    """
    shorter = F.length("word") - inserted
    starts = _quarters(shorter)
    keys = [
        F.xxhash64(shorter, F.lit(half), _without(F.col("word"), starts[half], starts[half + 1] + inserted))
        for half in range(4)
    ]
    return words.select(F.explode(F.array(*keys)).alias("key"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all ordered pairs of ``words`` (``word, n``) one edit apart."""
    short = _surviving(words, 0)
    long = _surviving(words, 0).union(_surviving(words, 1)).toDF("key", "near", "near_n")
    # Of two words with equal lengths, each contributes chunks and text; one direction is enough.
    once = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = short.join(long, "key").where(once & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms`` (``word, form``): the last word that following the forms reaches.

    Each round doubles how far every word has followed, so the number of rounds grows with the
    logarithm of the longest chain. Forms must not lead in a circle.
    """
    reached = staged(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = staged(
            reached.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")
        reached = reached.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Group the words of a corpus by spelling; ``words`` has one row per occurrence (``word``).

    Looks at words of at least ``shortest`` letters that occur ``least`` times or more. Returns
    ``word, form, root, n, n_near, form_n``: the near word with the most occurrences, if it has at
    least ``times`` (two or more) as many as the word itself, the last word that following the forms
    reaches, the occurrences, the number of near words, and the form's occurrences. Of equally
    frequent near words the first in code-point order is the form. A word without a form is its own
    root. NULL words are left out, and no words give no rows.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent, so that forms lead to an end")
    # Short words are few; leaving them out before counting would compute every word twice.
    counted = staged(words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least), "spelling-words")
    counted = counted.where(F.length("word") >= shortest)
    every = near_words(counted).unionByName(counted, allowMissingColumns=True)
    near = F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"))
    best = every.groupBy("word", "n").agg(F.count("near").alias("n_near"), F.min(F.when(F.col("near").isNotNull(), near)).alias("best"))
    is_form = -F.col("best.rank") >= times * F.col("n")
    formed = staged(
        best.select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", "n_near",
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
