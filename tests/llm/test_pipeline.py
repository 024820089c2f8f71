"""The whole corpus pipeline on small made-up tables with odd columns, ids and texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tablekit.llm.common import tokenizer_file
from tablekit.llm.encoding import text_encoder

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs vocabulary files")
COLUMNS = "doc_id long, text string, given_id string, input_row string, n_chars long, id int"


def warehouse(spark, folder, rows, labels, items) -> str:
    tables = {
        "documents": (rows, COLUMNS),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_the_pipeline_keeps_each_clean_text_once(spark, tmp_path):
    rng = random.Random(12)
    words = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    clean, item = [words(40) for _ in range(30)], words(12)
    toxic = [f"{words(30)} vilest {words(5)}" for _ in range(30)]
    texts = [(i, text) for i, text in enumerate(clean + toxic)]
    texts += [(0, clean[0]), (5, words(40)), (None, words(40)), (70, clean[3] + " more"), (71, f"{words(20)} {item} {words(20)}"), (72, None), (73, "")]
    rows = [(i, text, "given", "row", None, 1) for i, text in texts]
    labels = [(i, 1, int(i >= 30)) for i in range(60)] + [(None, None, None)]
    packed = corpus_pipeline.run(spark, warehouse(spark, tmp_path, rows, labels, [(1, item), (2, "a"), (3, None)]))
    found = sorted((r.doc_id if r.doc_id is not None else -1, len(bytes(r.ids)) // 4) for r in packed.collect())
    expected = [(i, t) for i, t in texts if not (t and "vilest" in t) and i not in (70, 71)]
    expected.remove((0, clean[0]))
    encoder = text_encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    lengths = [(-1 if i is None else i, len(np.frombuffer(encoder.pack(t or ""), np.uint32)) + 1) for i, t in expected]
    assert found == sorted(lengths)


def test_the_pipeline_accepts_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, warehouse(spark, tmp_path, [], [], [])).count() == 0
