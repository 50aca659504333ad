"""Token counts against the tokenizer's own, over whole texts."""

import os

import pytest
from sentencepiece import SentencePieceProcessor

from docmart.llm import jobs, token_counts
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up for the test: spaces in every place a cut could fall, and special tokens' names.
ODD = [
    None, "", " ", "   ", " a", "a ", "a  b ", "\u2581a\u2581 b \u2581", "<s> </s> <unk>", "tab\tand\nline \n end ",
    "é ß 日本語 😀 \u00a0 x", "word " * 30_000, "x" * 100_000, "a   b\u2581" * 5_000, "same", "same",
]


@pytest.mark.parametrize("part, batch", [(1, 10), (7, 1000), (1 << 16, 1 << 20)])
def test_counts_equal_the_tokenizer(spark, part, batch):
    docs = spark.createDataFrame([(i if i != 3 else None, t, -1) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, MODEL, part_chars=part, batch_bytes=batch).collect()
    tokenizer = SentencePieceProcessor(model_file=MODEL)
    expected = [(i if i != 3 else None, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in enumerate(ODD)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def test_every_document_is_counted(spark):
    folder = data_dir("sf0.001")
    tokenizer = SentencePieceProcessor(model_file=MODEL)
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = jobs.document_tokens(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        n = len(tokenizer.encode(texts[r.doc_id] or ""))
        assert (r.n_tokens, r.over_limit) == (n, n > 4096)
