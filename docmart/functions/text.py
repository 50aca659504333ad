"""Text rules as Column expressions.

The sanitizer lowercases text, turns each tab into a marker and replaces runs
of spaces by a five, three, two cascade. The companion count strips edge
whitespace, drops plain spaces and counts the code points left. All of it runs
in the JVM: Spark strings count code points and Java lowercasing applies the
full Unicode rules (final sigma, dotted capital I) with no locale rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER = "____"

# The code points Python's str.strip() removes: U+0009-000D, U+001C-0020,
# U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Space runs replaced in this order, each pass left to right without overlap.
SPACE_RUNS = (5, 3, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: Column | str) -> Column:
    """Full Unicode lowercase."""
    return F.lower(_col(c))


def tabs_to_marker(c: Column | str, marker: str = MARKER) -> Column:
    """Replace every tab with the marker."""
    return F.replace(_col(c), F.lit("\t"), F.lit(marker))


def space_runs_to_marker(c: Column | str, marker: str = MARKER, runs: Iterable[int] = SPACE_RUNS) -> Column:
    """Replace runs of five, then three, then two spaces with the marker.

    A run of n spaces becomes n // 5 markers followed by, for n % 5 of 1 a
    space, of 2 or 3 a marker, of 4 a marker and a space.
    """
    out = _col(c)
    for n in runs:
        out = F.replace(out, F.lit(" " * n), F.lit(marker))
    return out


def strip_whitespace(c: Column | str) -> Column:
    """Strip the full set of whitespace code points from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def remove_spaces(c: Column | str) -> Column:
    """Remove every U+0020."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def code_point_length(c: Column | str) -> Column:
    """Length in Unicode code points, as BIGINT."""
    return F.length(_col(c)).cast(T.LongType())


def interleave_marker(c: Column | str, marker: str = MARKER) -> Column:
    """Put the marker before, between and after every code point."""
    escaped = marker.replace("\\", "\\\\").replace("$", "\\$")
    return F.concat(F.lit(marker), F.regexp_replace(_col(c), r"(?s)(.)", "$1" + escaped))


def normalize_newlines(c: Column | str) -> Column:
    """Turn CRLF, then any lone CR, into LF, as text-mode file reading does."""
    return F.regexp_replace(_col(c), "\r\n?", "\n")


def require_valid_utf8(c: Column | str, what: str = "text") -> Column:
    """Pass the value through, failing the job on invalid UTF-8."""
    col = _col(c)
    return F.when(col.isNull() | F.is_valid_utf8(col), col).otherwise(
        F.raise_error(F.lit(f"{what} is not valid UTF-8"))
    )


def sanitize(c: Column | str, marker: str = MARKER) -> Column:
    """Lowercase, tabs to markers, then the space-run cascade."""
    return space_runs_to_marker(tabs_to_marker(lower_text(c), marker), marker)


def count_non_space(c: Column | str) -> Column:
    """Code points left after stripping edge whitespace and removing spaces."""
    return code_point_length(remove_spaces(strip_whitespace(c)))


TextStep = Callable[[Column], Column]


def apply_steps(c: Column | str, steps: Iterable[TextStep] = ()) -> Column:
    """Apply extra sanitizing steps in order; each maps a Column to a Column."""
    out = _col(c)
    for step in steps:
        out = step(out)
    return out


def python_step(fn: Callable[[str], str]) -> TextStep:
    """Adapt a plain ``str -> str`` function into a step.

    The function runs in a vectorized pandas UDF, one Arrow batch at a time.
    Prefer Column steps: they stay in the JVM.
    """
    @F.pandas_udf(T.StringType())
    def _apply(s: pd.Series) -> pd.Series:
        return s.map(lambda v: None if v is None else fn(v))

    return _apply


def find_spans(df: DataFrame, step: Callable[[str], Iterable[tuple[int, str]]], text_col: str = "text") -> DataFrame:
    """Add ``start`` and ``span`` of everything that ``step`` finds in a text, one row each.

    ``step`` takes a text as it is stored and yields (start, span) any number of times.
    Texts in which it finds nothing, and nulls, give no row.
    """

    class Spans:
        def eval(self, text: str):
            if text is not None:
                yield from step(text)

    spans = F.udtf(Spans, returnType="start long, span string", useArrow=True)
    return df.lateralJoin(spans(F.col(text_col).outer()))


def digit_runs(text: str) -> Iterable[tuple[int, str]]:
    """Every longest run of ASCII digits."""
    return ((m.start(), m.group()) for m in re.finditer("[0-9]+", text))
