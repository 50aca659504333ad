"""Read JSON documents of any shape without a schema, keeping numbers as they stand."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

WHOLE = re.compile(r"-?[0-9]+\Z")
# Extended JSON objects of one key that stand for another kind of value.
WRAPPERS = {"$oid": "objectId", "$date": "date", "$numberInt": "integer", "$numberLong": "integer"}


class Number(str):
    """A number's text."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parse_object(text: str | None) -> dict | None:
    """The object that ``text`` is, or None. Of a repeated key the last value counts."""
    try:
        value = json.loads(text or "", parse_int=Number, parse_float=Number, parse_constant=_refuse)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def plain_kind(value: object) -> str:
    """'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    names = {Number: "number", str: "string", bool: "boolean", dict: "object", list: "array"}
    return names.get(type(value), "null")


def exact_kind(value: object) -> str:
    """The kind with 'integer' and 'double' told apart and Extended JSON read."""
    if isinstance(value, Number):
        return "integer" if WHOLE.match(value) else "double"
    if isinstance(value, dict) and len(value) == 1:
        return WRAPPERS.get(next(iter(value)), "object")
    return plain_kind(value)


def clean(text: str) -> str:
    """Text that UTF-8 can hold: an escaped half of a character becomes U+FFFD."""
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def write_value(value: object) -> str:
    """A value as JSON text, numbers unchanged."""
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{write_value(k)}:{write_value(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(write_value, value)) + "]"
    return json.dumps(clean(value) if isinstance(value, str) else value, ensure_ascii=False)


def path_values(value: object, path: str = "") -> Iterator[tuple[str, str, str | None]]:
    """(path, kind, text) of everything below ``value`` that holds nothing else."""
    if value and isinstance(value, (dict, list)):
        items = value.items() if isinstance(value, dict) else enumerate(value)
        for key, inner in items:
            step = clean(str(key)).replace("~", "~0").replace("/", "~1")
            yield from path_values(inner, f"{path}/{step}")
    else:
        kind = plain_kind(value)
        text = {"string": lambda: clean(value), "number": lambda: str(value), "boolean": lambda: str(value).lower()}
        yield path, kind, text[kind]() if kind in text else None


def fields(document: dict) -> Iterator[tuple[str, str, str | None]]:
    """(field, kind, JSON text) of a document's keys, and, without the text, those of
    the objects in its arrays, named like 'array.field'."""
    for key, value in document.items():
        yield clean(key), exact_kind(value), write_value(value)
        if isinstance(value, list):
            for element in value:
                if exact_kind(element) == "object":
                    for inner, held in element.items():
                        yield clean(f"{key}.{inner}"), exact_kind(held), None
