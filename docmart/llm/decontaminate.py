"""Find benchmark questions and answers inside corpus documents.

One Aho-Corasick automaton holds the normalised benchmark texts. Each document is
normalised and scanned once; what the automaton finds is mapped back to words,
and from there to character offsets of the original.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import column_type, leave_out, map_rows, store

# ASCII digits and letters (lower-cased before) and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

FOUND = "n_words long, n_hit long, n_items long, items array<string>, spans array<struct<start:long,end:long>>"


def lower_ascii(text: str) -> str:
    """Lower-case A-Z only, so that offsets stay those of the original."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


class BenchmarkIndex:
    """An automaton over the benchmark, and the items' words.

    Of each item it holds the blocks of ``block`` words that follow one another,
    so it grows with the benchmark's text alone: every window holds a whole block,
    from which a match is extended word by word. An item shorter than a window is
    one block; an item without words has none.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, block = window, (window + 1) // 2
        # Items of the same words, such as short answers, are looked for once.
        ids: dict[tuple[str, ...], set[str]] = {}
        for item_id, text in items:
            ids.setdefault(tuple(map(sys.intern, WORD.findall(lower_ascii(text or "")))), set()).add(item_id)
        self.words, self.ids = list(ids), list(ids.values())
        places: dict[str, list[tuple[int, int]]] = {}
        for item, words in enumerate(self.words):
            n = block if len(words) >= window else len(words)
            for at in range(0, len(words) - n + 1, n or 1):
                if n:
                    places.setdefault(f" {' '.join(words[at:at + n])} ", []).append((item, at))
        # Blocks are delimited by spaces, so that only whole words match.
        self.automaton = ahocorasick.Automaton()
        for text, own in places.items():
            self.automaton.add_word(text, (len(text), own))
        if places:
            self.automaton.make_automaton()

    def matches(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Item, first word and end of every longest run of words that a text
        shares with an item and that holds a window."""
        if not words or not len(self.automaton):
            return
        starts, ends = None, {}
        for last, (length, places) in self.automaton.iter(f" {' '.join(words)} "):
            if starts is None:
                starts = np.cumsum([0] + [len(w) + 1 for w in words])
            found = int(np.searchsorted(starts, last - length + 1))
            for item, at in places:
                own, shift = self.words[item], found - at
                if found < ends.get((item, shift), 0):
                    continue  # within a run already followed
                first, end = found, found
                while first > max(0, shift) and words[first - 1] == own[first - 1 - shift]:
                    first -= 1
                while end < min(len(words), shift + len(own)) and words[end] == own[end - shift]:
                    end += 1
                ends[item, shift] = end
                if end - first >= min(self.window, len(own)):
                    yield item, first, end


def scan_text(
    index: BenchmarkIndex, text: str | None, earlier: Iterable[int] = (), named: Iterable[str] = ()
) -> tuple[int, int, list[str], list[int]]:
    """Words of ``text``, those inside any window, the items found, and the runs of words
    inside windows as first, end, first, end and so on. ``earlier`` runs and items ``named`` before are added."""
    words = WORD.findall(lower_ascii(text or ""))
    found = list(index.matches(words))
    runs = sorted([*zip(*[iter(earlier)] * 2), *((first, end) for _, first, end in found)])
    merged: list[int] = []
    for first, end in runs:
        if merged and first <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [first, end]
    items = sorted(set(named).union(*(index.ids[item] for item, _, _ in found)))
    return len(words), sum(merged[1::2]) - sum(merged[::2]), items, merged


def spans_of(text: str | None, runs: list[int]) -> list[dict[str, int]]:
    """Where runs of words stand in the original text."""
    places = [m.span() for m in WORD.finditer(lower_ascii(text))] if runs else []
    return [{"start": places[first][0], "end": places[end - 1][1]} for first, end in zip(runs[::2], runs[1::2])]


def benchmark_parts(items: DataFrame, id_col: str, text_col: str, max_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark on the driver, in parts of about ``max_chars`` characters."""
    n = (items.agg(F.sum(F.length(text_col) + 16)).first()[0] or 0) // max_chars + 1
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text"))
    for part in range(n):
        yield [tuple(row) for row in rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == part).collect()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 13,
    max_chars: int = 10_000_000,
) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and where.

    Returns ``id_col, n_words, n_hit, n_items, items, spans``, one row per input
    row; spans are character offsets into the original text, end exclusive.
    A null or empty text has no words; an empty benchmark finds nothing; rows
    that repeat are each reported; an item without an id counts under the id "".
    Other columns of ``docs`` are not read.

    Tasks hold the benchmark at about 60 bytes a character. One of more than
    ``max_chars`` is looked for in parts, each of which reads all documents once more.
    """
    context = docs.sparkSession.sparkContext
    id_type = column_type(docs, id_col)
    none = F.array()
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        none.cast("array<int>").alias("runs"), none.cast("array<string>").alias("items"),
    )

    def scan_with(items: list[tuple[str, str]], report: bool) -> Callable[[], Callable[[pd.DataFrame], pd.DataFrame]]:
        shared = context.broadcast(items)

        def make() -> Callable[[pd.DataFrame], pd.DataFrame]:
            index = BenchmarkIndex(shared.value, window)

            def scan(batch: pd.DataFrame) -> pd.DataFrame:
                texts = batch["text"].tolist()
                found = [scan_text(index, *row) for row in zip(texts, batch["runs"], batch["items"])]
                out = {"id": batch["id"], "items": [f[2] for f in found]}
                if not report:
                    return pd.DataFrame(out | {"text": texts, "runs": [f[3] for f in found]})
                return pd.DataFrame(out | {
                    "n_words": [f[0] for f in found],
                    "n_hit": [f[1] for f in found],
                    "n_items": [len(f[2]) for f in found],
                    "spans": [spans_of(text, f[3]) for text, f in zip(texts, found)],
                })

            return scan

        return make

    parts = benchmark_parts(benchmark, item_id_col, item_text_col, max_chars)
    part = next(parts)
    for following in parts:
        found = map_rows(rows, scan_with(part, False), f"id {id_type}, text string, runs array<int>, items array<string>")
        rows, part = store(found, "benchmark-part"), following
    return map_rows(rows, scan_with(part, True), f"id {id_type}, {FOUND}").withColumnRenamed("id", id_col)


def is_contaminated(min_share: int = 20) -> F.Column:
    """At least one word in ``min_share`` lies inside a benchmark window."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * min_share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    A row goes by its id and its text, so one without an id goes too, and another text
    of the same id stays.
    """
    row = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("text_hash"))
    found = find_contamination(docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text")), benchmark, "row")
    return leave_out(docs, found.where(is_contaminated()).select("row.*"), id_col, text_col)
