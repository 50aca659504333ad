"""Count the tokens of every document without keeping them.

Texts are encoded in batches of about equal size in bytes, and only lengths leave
a task. Long texts are cut between words where no token can cross, so that the
sum over the parts is the count of the whole, and no batch holds more than one part
above its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

# The tokenizer writes a space as this character, and puts one before every text.
SPACE = "▁"
# A space after another character. The tokenizer sees the rest as if the space were there.
CUT = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.DOTALL)


def cuts_are_safe(tokenizer: SentencePieceProcessor) -> bool:
    """Whether texts can be cut at ``CUT``: no token holds a space after another
    character, and the tokenizer adds the space that a cut takes away."""
    tokens = (tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size()))
    inside = re.compile(f"[^{SPACE}]{SPACE}")
    return not any(map(inside.search, tokens)) and tokenizer.encode("a b") == tokenizer.encode("a") + tokenizer.encode("b")


def cut_text(text: str, length: int) -> Iterator[str]:
    """Parts of at least ``length`` characters, each up to the next safe cut."""
    start = 0
    while len(text) - start > length and (cut := CUT.search(text, start + length)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def batches_of(texts: list[str | None], part: int, most: int) -> Iterator[tuple[list[int], list[str]]]:
    """The parts of all texts, with each one's text number, in batches of about
    ``most`` bytes."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in cut_text(text or "", part):
            numbers.append(i)
            parts.append(piece)
            size += len(piece) if piece.isascii() else len(piece.encode())
            if size >= most:
                yield numbers, parts
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, parts


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_chars: int = 1 << 16,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Bytes and tokens of every text, as SentencePiece counts them.

    Returns ``id_col, n_bytes, n_tokens``, one row per input row, repeated rows and
    rows without an id included. No begin or end token is counted, and a special
    token's name in a text is ordinary text. Null and empty texts have no bytes and
    no tokens; an empty table gives no rows. Other columns are not read.

    ``model_path`` must exist on every executor. A text is cut into parts of about
    ``part_chars`` characters; one without any space is encoded whole.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_file=model_path)
        part = part_chars if cuts_are_safe(tokenizer) else 1 << 62
        for batch in batches:
            texts = batch.column("text")
            tokens = [0] * len(texts)
            for numbers, parts in batches_of(texts.to_pylist(), part, batch_bytes):
                for i, ids in zip(numbers, tokenizer.encode(parts, num_threads=1)):
                    tokens[i] += len(ids)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(count, schema).withColumnRenamed("id", id_col)
