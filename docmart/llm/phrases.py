"""Find phrases whose words stand together more often than their parts suggest.

1. Each task turns its texts into runs of up to ``LONGEST`` words, one from every
   word on, sorts them, and builds a count automaton: an acyclic automaton with words
   on its arcs, whose states carry how many runs pass through them. So a run stands
   for all phrases that it begins with, and is sent once, not once per phrase.
2. Automata are cut into ranges of runs, and those of a range are united by adding
   weights. A range ends where the sorted runs do, so a phrase that very many texts
   hold, or that many different words follow, spreads over tasks. Only the few
   phrases that a range's border cuts through have their sums added once more.
3. Phrases and their parts are looked up in each other's ranges by joins, scored,
   and checked against longer phrases.

Words travel as 64-bit hashes; their texts are joined to the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.llm.shingles import hash_words
from docmart.llm.tables import store

LONGEST = 4

# Space and tab stand between words; these and the marks below end one.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
GAPS = BREAKS.copy()
GAPS[[9, 32]] = True

# Words of one automaton, and bytes of text whose runs one range holds: they bound a
# task's memory. An automaton is cut into as many parts as there are ranges, so raise both
# for corpora of many terabytes, lest the parts hold a few runs each.
AUTOMATON_WORDS = 300_000
RANGE_BYTES = 8 << 20
# Bytes of text hashed at a time.
SEGMENT = 1 << 20
# Documents whose runs tell where ranges end. It only evens out their sizes.
SAMPLED_DOCS = 2_000


class CountAutomaton:
    """Runs of words as paths of a weighted acyclic automaton, level by level.

    ``labels[k]`` has the word that leads to each state of level k, in the order of
    the runs; ``children[k]`` how many states follow each. Runs that a text ends
    early go on with the word 0. ``weights`` counts the runs that end in each last state.
    """

    def __init__(self, runs: np.ndarray, weights: np.ndarray):
        """Build from sorted ``runs``, one row each; equal rows are added up."""
        self.labels, self.children, starts = [], [], []
        change = np.zeros(len(runs), bool)
        change[:1] = True
        for k in range(runs.shape[1]):
            change[1:] |= runs[1:, k] != runs[:-1, k]
            starts.append(np.flatnonzero(change))
            self.labels.append(runs[starts[-1], k])
        for above, below in zip(starts, starts[1:]):
            self.children.append(np.diff(np.searchsorted(below, above), append=len(below)))
        self.weights = np.add.reduceat(weights, starts[-1])

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct runs in order, and their weights."""
        columns = [self.labels[0]]
        for labels, children in zip(self.labels[1:], self.children):
            columns = [np.repeat(c, children) for c in columns] + [labels]
        return np.stack(columns, 1), self.weights

    def pack(self) -> bytes:
        """The automaton in few bytes: words by their number in a list, small numbers as such."""
        words, numbers = np.unique(np.concatenate(self.labels), return_inverse=True)
        arrays = [words, *np.split(numbers, np.cumsum([len(x) for x in self.labels])[:-1]), *self.children, self.weights]
        arrays = [x.astype(np.min_scalar_type(int(x.max()))) for x in arrays]
        sizes = np.array([(x.itemsize, len(x)) for x in arrays], np.uint32)
        return b"".join([sizes.tobytes(), *[x.tobytes() for x in arrays]])

    @classmethod
    def unpack(cls, data: bytes) -> CountAutomaton:
        n = 2 * LONGEST + 1
        sizes, at, arrays = np.frombuffer(data, np.uint32, 2 * n).reshape(n, 2).tolist(), 8 * n, []
        for itemsize, length in sizes:
            arrays.append(np.frombuffer(data, f"u{itemsize}", length, at))
            at += itemsize * length
        self = cls.__new__(cls)
        self.labels = [arrays[0].astype(np.uint64)[numbers] for numbers in arrays[1:LONGEST + 1]]
        self.children, self.weights = arrays[LONGEST + 1:-1], arrays[-1].astype(np.int64)
        return self

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """One automaton of all runs, with their weights added."""
        parts = [a.runs() for a in automata]
        runs, weights = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.lexsort(runs.T[::-1])
        return cls(runs[order], weights[order])

    def prefixes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Every first ``length`` words of a run, and the sum of the weights below."""
        runs, weights = self.runs()
        change = np.ones(len(runs), bool)
        change[1:] = (runs[1:, :length] != runs[:-1, :length]).any(1)
        starts = np.flatnonzero(change)
        return runs[starts, :length], np.add.reduceat(weights, starts)


def place_of(runs: np.ndarray, fill: int = 0) -> np.ndarray:
    """Where runs lie among all ranges: the top bits of each of their words. Those
    of shorter phrases are filled up with ``fill``."""
    bits = 64 // LONGEST
    out = np.zeros(len(runs), np.uint64)
    for k in range(LONGEST):
        top = runs[:, k] >> np.uint64(64 - bits) if k < runs.shape[1] else np.uint64(fill)
        out = (out << np.uint64(bits)) | top
    return out


def runs_of(text: str) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """The run of words from each word of ``text`` on, and the text's segments as
    (bytes, starts, ends) of words. A run ends where a piece of the text does."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    words, pieces, segments, start, piece = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [], 0, 0
    while start < len(raw):
        end = start + SEGMENT
        while end < len(raw) and not GAPS[raw[end:end + SEGMENT]].any():
            end += SEGMENT  # a word as long as a segment stays whole
        if end < len(raw):
            end += int(np.argmax(GAPS[raw[end:end + SEGMENT]]))
        part = raw[start:end]
        hashes, starts, ends = hash_words(part, GAPS)
        breaks = piece + np.cumsum(BREAKS[part])
        words.append(np.maximum(hashes, np.uint64(1)))
        pieces.append(breaks[starts])
        segments.append((part, starts, ends))
        start, piece = end, int(breaks[-1])
    word, own = np.concatenate(words), np.concatenate(pieces)
    runs = np.zeros((len(word), LONGEST), np.uint64)
    runs[:, 0] = word
    for k in range(1, min(LONGEST, len(word))):
        runs[:-k, k] = np.where(own[k:] == own[:-k], word[k:], 0)
    return runs, segments


def spell(hashes: np.ndarray, segments: list) -> pd.DataFrame:
    """``word, hash, n``: every distinct word of some segments, and its count."""
    edges = np.cumsum([0] + [len(starts) for _, starts, _ in segments])
    distinct, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    words = []
    for i, at in zip(first.tolist(), (np.searchsorted(edges, first, side="right") - 1).tolist()):
        part, starts, ends = segments[at]
        i -= edges[at]
        words.append(part[starts[i]:ends[i]].tobytes().decode("utf-8", "surrogatepass"))
    return pd.DataFrame({"word": pd.Series(words, dtype=object), "hash": distinct.astype(np.int64), "n": counts})


def by_language(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))


def range_borders(docs: DataFrame) -> np.ndarray:
    """Places at which ranges of about ``RANGE_BYTES`` of text begin, but for the first."""
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                places = np.sort(place_of(runs_of(text)[0]))
                yield pd.DataFrame({"place": places[:: max(1, len(places) // 100)].astype(np.int64)})

    some = docs.sample(min(1.0, SAMPLED_DOCS / max(1, n)), seed=0)
    places = np.sort(some.select("text").mapInPandas(sample, "place long").toPandas()["place"].to_numpy(np.int64).astype(np.uint64))
    ranges = size // RANGE_BYTES + 1
    return np.unique(places[len(places) * np.arange(1, ranges) // ranges]) if len(places) else places


def lots_of_text(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, str]]:
    """A language and some of its texts together, enough for one automaton."""
    texts: dict[str, list[str]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            texts.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > 6 * AUTOMATON_WORDS:
                yield lang, "\n".join(texts.pop(lang))
                del sizes[lang]
    for lang, own in texts.items():
        yield lang, "\n".join(own)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, hash, f``: all words of each language and their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in lots_of_text(batches):
            runs, segments = runs_of(text)
            words = spell(runs[:, 0], segments)
            yield words.assign(lang=np.full(len(words), lang, object))

    counted = docs.mapInPandas(count, "word string, hash long, n long, lang string")
    return counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("f"))


def build_automata(docs: DataFrame, borders: np.ndarray) -> DataFrame:
    """``lang, range, automaton``: the automata of all tasks, cut into ranges."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, text in lots_of_text(batches):
            runs = runs_of(text)[0]
            for start in range(0, len(runs), AUTOMATON_WORDS):
                part = runs[start:start + AUTOMATON_WORDS]
                at = np.searchsorted(borders, place_of(part), side="right")
                order = np.lexsort((*part.T[::-1], at))
                ranges, starts = np.unique(at[order], return_index=True)
                cut = np.split(part[order], starts[1:])
                packed = [CountAutomaton(own, np.ones(len(own), np.int64)).pack() for own in cut]
                yield pd.DataFrame({"lang": lang, "range": ranges, "automaton": packed})

    return docs.mapInPandas(build, "lang string, range int, automaton binary")


def count_phrases(automata: DataFrame, borders: np.ndarray, least: int) -> DataFrame:
    """``lang, phrase, f`` for every phrase of two words or more that stands at
    ``least`` times in a language; ``phrase`` has the words' hashes."""

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        at = int(group["range"].iloc[0])
        union = CountAutomaton.union([CountAutomaton.unpack(data) for data in group["automaton"]])
        out = []
        for length in range(2, LONGEST + 1):
            phrases, counts = union.prefixes(length)
            # A border inside a phrase's own places cuts it: another range has the rest.
            first = np.searchsorted(borders, place_of(phrases), side="right")
            last = np.searchsorted(borders, place_of(phrases, (1 << 64 // LONGEST) - 1), side="right")
            cut = (first < at) | (last > at)
            kept = (phrases[:, -1] != 0) & (cut | (counts >= least))
            out.append(pd.DataFrame({"phrase": pd.Series(list(phrases[kept].astype(np.int64)), dtype=object), "f": counts[kept]}))
        found = pd.concat(out)
        found.insert(0, "lang", group["lang"].iloc[0])
        return found

    counted = automata.groupBy("lang", "range").applyInPandas(unite, "lang string, phrase array<long>, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def _part(start: Column | int, length: Column) -> Column:
    return F.slice("phrase", start, length)


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score``: each phrase with its lowest-scoring cut.

    ``counts`` has ``lang, phrase, f`` of single words too.
    """
    length = F.size("phrase")
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    parts = cuts.withColumn("left", _part(1, F.col("k"))).withColumn("right", _part(F.col("k") + 1, length - F.col("k")))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    # Whole-number division of decimals: exact, where the product passes 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (l + r)")
    scored = parts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def drop_parts(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that mostly stand inside one longer phrase."""
    length = F.size("phrase")
    inner = phrases.where(length > 2).select(
        "lang", F.col("f").alias("longer"), "phrase", F.explode(F.sequence(F.lit(2), length - 1)).alias("n")
    )
    inner = inner.select("lang", "longer", "phrase", "n", F.explode(F.sequence(F.lit(1), length - F.col("n") + 1)).alias("at"))
    most = inner.groupBy("lang", _part(F.col("at"), F.col("n")).alias("phrase")).agg(F.max("longer").alias("longer"))
    within = F.coalesce(F.col("longer"), F.lit(0)) * 100 >= F.col("a") * percent
    return scored.join(most, ["lang", "phrase"], "left").where(~within).drop("longer")


def find_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    inside_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """The ``top`` phrases of two to four words of every language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: ``a`` places of the phrase, ``l``
    and ``r`` of its two parts, ``n`` words in the language. The score is
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest: a million if
    neither part stands anywhere else. Phrases stand at ``least`` times, and are left out
    if ``inside_percent`` of their places lie within one longer phrase.

    A-Z are lower-cased; white space parts words, and the marks . , ; : ! ? and line ends part
    phrases. A null language counts as "und", null text as empty. Repeated rows count
    each; ties go by the count, then by the phrase. Texts without words and empty
    tables give no rows. Other columns are not read.
    """
    docs = by_language(docs, lang_col, text_col)
    borders = range_borders(docs)
    words = store(count_words(docs), "phrase-words")
    phrases = store(count_phrases(build_automata(docs, borders), borders, least), "phrase-counts")
    common = words.where(F.col("f") >= least)
    counts = phrases.union(common.select("lang", F.array("hash"), "f"))
    kept = drop_parts(score_phrases(phrases, counts), phrases, inside_percent)

    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    # Ties at the end stay until the words are known.
    best = store(kept.withColumn("at", F.rank().over(by_score)).where(F.col("at") <= top).drop("at"), "phrase-best")
    spelled = (
        best.select("lang", "phrase", F.posexplode("phrase").alias("at", "hash"))
        .join(common.select("lang", "hash", "word"), ["lang", "hash"])
        .groupBy("lang", "phrase")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    )
    named = best.join(spelled, ["lang", "phrase"]).withColumn("phrase", F.array_join("words.word", " "))
    rank = F.row_number().over(by_score.orderBy(F.desc("score"), F.desc("a"), "phrase")).cast("long")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return (
        named.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
