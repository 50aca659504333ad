"""Find credentials in documents with DataFrame functions only.

Each rule is a regular expression. From it follows a Boolean query over
trigrams that every match must contain. An inverted index lists, for each such
trigram, the texts that hold it; intersecting its lists leaves few candidates
for each rule, and only those are searched with the expression itself. A rule
without mandatory trigrams searches all texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import if_small, store


@dataclass(frozen=True)
class Rule:
    """``pattern`` must mean the same to Java and to Python. A match counts if
    its group ``group`` has at least ``least`` characters."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2, least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
]

MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
]

SPAN = "struct<start:bigint,place:int,end:bigint,kind:string>"
SLICE = 256


def _texts_of(nodes: list, most: int) -> list[str] | None:
    """All texts a piece of an expression can match, if they are few."""
    texts = [""]
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            own = [chr(value)]
        elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            own = [chr(v) for _, v in value]
        elif name == "SUBPATTERN":
            own = _texts_of(value[-1], most)
        elif name == "BRANCH":
            options = [_texts_of(option, most) for option in value[1]]
            own = None if None in options else sum(options, [])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            own = _texts_of(value[2], most)
            own = own and ["", *own]
        else:
            own = None
        if own is None or len(texts) * len(own) > most:
            return None
        texts = [a + b for a in texts for b in own]
    return texts


def trigram_query(pattern: str, most: int = 12) -> list[list[set[str]]]:
    """What every match contains, in lower case: of each clause, all trigrams of
    at least one option. Without clauses, any text may match."""
    clauses, run = [], []

    def close() -> None:
        texts = _texts_of(run, most) if run else None
        if texts and min(map(len, texts)) >= 3:
            clauses.append([{t[i:i + 3] for i in range(len(t) - 2)} for t in sorted({t.lower() for t in texts})])
        run.clear()

    for node in regex_parser.parse(pattern):
        if _texts_of([*run, node], most) is None:
            close()
        if _texts_of([node], most) is not None:
            run.append(node)
    close()
    return clauses


def _key(id_col: str, text: F.Column) -> F.Column:
    """Names a text in the index. Rows that share a key share candidates, which
    the search then tells apart."""
    return F.xxhash64(F.col(id_col), text).alias("key")


def candidates(docs: DataFrame, queries: dict[str, list[list[set[str]]]], id_col: str, text: F.Column) -> DataFrame:
    """``key, rules``: the rules whose trigram queries a text satisfies."""
    spark = docs.sparkSession
    terms = [
        (name, c, o, gram, len(option), len(clauses))
        for name, clauses in queries.items()
        for c, clause in enumerate(clauses) for o, option in enumerate(clause) for gram in sorted(option)
    ]
    grams = F.array(*[F.lit(gram) for gram in sorted({t[3] for t in terms})])
    # Through a one-element array, each text is lower-cased once and not for each trigram.
    held = F.transform(F.array(F.lower(text)), lambda low: F.filter(grams, lambda gram: F.contains(low, gram)))
    # The outer form keeps Spark from finding the trigrams twice, first to drop texts without any.
    index = docs.select(_key(id_col, text), held[0].alias("grams")).select("key", F.explode_outer("grams").alias("gram"))
    # The rules' own trigrams: their number is fixed by the rules.
    wanted = F.broadcast(
        spark.createDataFrame(terms, "rule string, clause int, option int, gram string, grams int, clauses int")
    )
    options = (
        index.join(wanted, "gram")
        .groupBy("key", "rule", "clauses", "clause", "option", "grams").agg(F.count_distinct("gram").alias("n"))
        .where("n = grams")
    )
    rules = options.groupBy("key", "rule", "clauses").agg(F.count_distinct("clause").alias("n")).where("n = clauses")
    return rules.groupBy("key").agg(F.collect_set("rule").alias("rules"))


def _bound(value: F.Column, use: Callable[[F.Column], F.Column]) -> F.Column:
    """``use(value)`` with ``value`` worked out once, however often it is named."""
    return F.transform(F.array(value), use)[0]


def rule_spans(text: F.Column, rule: Rule, place: int) -> F.Column:
    """Spans of all matches, leftmost first and not overlapping. What lies
    between the matches and the matches themselves add up to their places.

    Appending copies a list, so the spans are gathered in lists of ``SLICE`` at
    most: a text with very many matches takes time in proportion to them.
    """
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda s: F.length(s)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda s: F.length(s)).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda s: F.length(s)).alias("value"),
    )
    nothing = F.array().cast(f"array<{SPAN}>")

    def in_slices(all_pieces: F.Column) -> F.Column:
        starts = F.sequence(F.lit(1), F.size(all_pieces), F.lit(SLICE))
        return F.transform(starts, lambda k: F.slice(all_pieces, k, F.lit(SLICE)))

    def end_of(at: F.Column, piece: F.Column) -> F.Column:
        return at + piece["gap"] + F.coalesce(piece["match"], F.lit(0))

    def add(done: F.Column, piece: F.Column) -> F.Column:
        start, end = done["at"] + piece["gap"], end_of(done["at"], piece)
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.name).alias("kind"))
        spans = F.when(piece["value"] >= rule.least, F.array_append(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def spans_of(part: F.Column, at: F.Column) -> F.Column:
        return F.aggregate(part, F.struct(at.alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])

    def spans_in(parts: F.Column) -> F.Column:
        zero = F.lit(0).cast("long")
        lengths = F.transform(parts, lambda part: F.aggregate(part, zero, end_of))
        # Where each slice starts, and last where the text ends.
        starts = F.aggregate(lengths, F.array(zero), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
        return F.flatten(F.zip_with(parts, F.slice(starts, 1, F.size(parts)), spans_of))

    spans = _bound(_bound(pieces, in_slices), spans_in)
    return F.when(text.rlike(rule.pattern), spans).otherwise(nothing)


def find_secrets(
    docs: DataFrame, rules: list[Rule] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document ``id_col, spans``: kind, start and end of every match in code
    points, end exclusive, ordered by start and then by the rules' order.

    One row per input row, repeated ones too. A null text counts as empty, and
    an empty one has no spans. Other columns are not read.
    """
    rules = BASE_RULES + MORE_RULES if rules is None else rules
    text = F.coalesce(F.col(text_col), F.lit(""))
    queries = {rule.name: trigram_query(rule.pattern) for rule in rules}
    indexed = {name: clauses for name, clauses in queries.items() if clauses}
    searched = docs.select(id_col, text.alias("text"), _key(id_col, text))
    if indexed:
        found = store(candidates(docs, indexed, id_col, text), "secret-candidates")
        searched = searched.join(if_small(found), "key", "left")
    else:
        searched = searched.withColumn("rules", F.array().cast("array<string>"))
    nothing = F.array().cast(f"array<{SPAN}>")
    spans = []
    for place, rule in enumerate(rules):
        own = rule_spans(F.col("text"), rule, place)
        if rule.name in indexed:
            own = F.when(F.array_contains("rules", rule.name), own).otherwise(nothing)
        spans.append(own)
    return searched.select(id_col, F.array_sort(F.concat(*spans)).alias("spans"))


def span_list(spans: F.Column) -> F.Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
