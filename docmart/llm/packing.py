"""Pack tokenised documents into fixed-length training windows.

Best-fit decreasing: documents longer than a window are first cut into full
windows; the rests go, longest first, each into the tightest open window with
room. A segment tree indexed by remaining capacity finds that window.

Tasks pack what they read, so nothing is shuffled and no step sees the whole
corpus. Only lengths and checksums are held while packing, not the tokens.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

PIECE = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


class OpenWindows:
    """Open windows by remaining capacity: a segment tree over 0..size whose
    nodes count the windows below them."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, capacity: int, n: int) -> None:
        node = capacity + self.leaves
        while node:
            self.counts[node] += n
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._add(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) with the least capacity >= length."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return capacity, self.windows[capacity].pop()


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; lengths lie in 1..size."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, n = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = open_windows.take_tightest(length)
        if found is None:
            found, n = (size, n), n + 1
        capacity, window[i] = found
        offset[i] = size - capacity
        if capacity > length:
            open_windows.put(capacity - length, window[i])
    return window, offset


def load_encoder(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level BPE of 50,257 ids, of which the last is the special token."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(encoder: tiktoken.Encoding, text: str | None) -> list[int]:
    """A text's ids. Where it quotes the special token, that is one id, as the
    tokenizers library has it."""
    return encoder.encode(text or "", allowed_special="all")


def text_encoder(tokenizer_dir: str) -> Callable[[str | None], list[int]]:
    """``encode`` for texts of any kind."""
    encoder = load_encoder(tokenizer_dir)

    @cache
    def slower() -> Tokenizer:
        return Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))

    def encode_any(text: str | None) -> list[int]:
        try:
            return encode(encoder, text)
        except ValueError:  # its expression gives up on a million spaces in a row
            return slower().encode(text, add_special_tokens=False).ids

    return encode_any


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    end_id: int = 0,
    with_ids: bool = False,
    pieces_at_once: int = 200_000,
) -> DataFrame:
    """Cut every document into pieces and place each in a window of ``size`` tokens.

    Returns one row per piece: ``id_col, start, length, ids_crc32, doc_tokens,
    sequence_id, offset`` and, with ``with_ids``, the piece's token ``ids``. A
    document's tokens end with ``end_id``; a null or empty text is that one token.
    Repeated rows are packed each. An empty table gives no pieces. Other columns
    of ``docs`` are not read. ``tokenizer_dir`` must exist on every executor.

    A task packs ``pieces_at_once`` pieces together, which bounds its memory;
    each such lot ends with a few windows that are not full.
    """
    id_type = docs.schema[id_col].dataType
    fields = [T.StructField("id", id_type)] + [T.StructField(c, T.LongType()) for c in PIECE]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))

    def pack(pieces: list[tuple], first: int) -> pd.DataFrame:
        out = pd.DataFrame(pieces, columns=["id", *PIECE[:4]] + ["ids"] * with_ids)
        window, out["offset"] = best_fit(out["length"].to_numpy(np.int64), size)
        out["sequence_id"] = window + first
        return out[[f.name for f in fields]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        to_ids, pieces, first, task = text_encoder(tokenizer_dir), [], 0, 0
        for batch in batches:
            task = int(batch["task"].iloc[0]) << 33 if len(batch) else task
            for doc_id, text in zip(batch["id"], batch["text"]):
                ids = np.array(to_ids(text) + [end_id], dtype="<u4")
                for start in range(0, len(ids), size):
                    part = ids[start:start + size]
                    piece = (doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                    pieces.append(piece + (part.astype("int32"),) * with_ids)
                if len(pieces) >= pieces_at_once:
                    yield pack(pieces, task + first)
                    first, pieces = first + len(pieces), []
        if pieces:
            yield pack(pieces, task + first)

    source = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.spark_partition_id().alias("task")
    )
    return source.mapInPandas(run, T.StructType(fields)).withColumnRenamed("id", id_col)
