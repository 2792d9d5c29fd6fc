"""Strict reading of JSON texts of unknown shape, nested to any depth.

Spark's own readers need a schema, reprint numbers and stop at some depth.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from json.decoder import scanstring

_TOKEN = re.compile(
    r"[ \t\n\r]*+(?:(?P<mark>[\[\]{},:])|(?P<string>\"(?:[^\"\\\x00-\x1f]++|\\(?:[\"\\/bfnrt]|u[0-9a-fA-F]{4}))*+\")"
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)|(?P<boolean>true|false)|(?P<null>null))")
_BLANK = re.compile(r"[ \t\n\r]*+")


def json_events(text: str) -> Iterator[tuple[str, str | None]]:
    """``text`` as (kind, value) events: ``[ ] { }``, ``key``, and the leaves
    ``string``, ``number``, ``boolean`` and ``null``. Strings are decoded,
    numbers stay as written. Raises ValueError if it isn't one valid JSON text.
    """
    at, open_, expected = 0, [], "value"
    while expected != "end":
        token = _TOKEN.match(text, at)
        if token is None:
            raise ValueError(f"no JSON at {at}")
        at, kind = token.end(), token.lastgroup
        value = token[kind]
        if kind == "mark":
            if value in "]}" and expected in ("more", f"value or {value}", f"key or {value}") and (open_ or "?")[-1] == value:
                open_.pop()
                yield value, None
            elif value in "[{" and expected.startswith("value"):
                open_.append("]" if value == "[" else "}")
                yield value, None
                expected = "value or ]" if value == "[" else "key or }"
                continue
            elif value == "," and expected == "more":
                expected = "value" if open_[-1] == "]" else "key"
                continue
            elif value == ":" and expected == "colon":
                expected = "value"
                continue
            else:
                raise ValueError(f"unexpected {value} at {at}")
        elif expected.startswith("key") and kind == "string":
            yield "key", _decoded(value)
            expected = "colon"
            continue
        elif expected.startswith("value"):
            yield kind, _decoded(value) if kind == "string" else value
        else:
            raise ValueError(f"unexpected {kind} at {at}")
        expected = "more" if open_ else "end"
    if _BLANK.fullmatch(text, at) is None:
        raise ValueError(f"text after the end at {at}")


def _decoded(quoted: str) -> str:
    if "\\" not in quoted:
        return quoted[1:-1]
    # Half a surrogate pair stands for no character.
    return scanstring(quoted, 1)[0].encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def json_leaves(text: str) -> list[tuple[str, str, str | None]]:
    """(path, type, value) of every leaf, such as ``("[3].location.coordinates[0]",
    "number", "1.50")``; of a key repeated in one object the last counts."""
    leaves: list = []
    path: list[str] = []
    # For every open array its next index, for every open object the leaves of each key so far.
    open_: list = []

    def finished() -> None:
        """The value at ``path`` is complete."""
        if open_ and isinstance(open_[-1], dict):
            open_[-1][path[-1]][1] = len(leaves)
            path.pop()

    for kind, value in json_events(text):
        if kind in "]}":
            if isinstance(open_.pop(), list):
                path.pop()
            finished()
            continue
        if kind == "key":
            part = f".{value}" if path else value
            before = open_[-1].get(part)
            if before:
                leaves[before[0]:before[1]] = [None] * (before[1] - before[0])
            open_[-1][part] = [len(leaves), len(leaves)]
            path.append(part)
            continue
        if open_ and isinstance(open_[-1], list):
            path[-1] = f"[{open_[-1][0]}]"
            open_[-1][0] += 1
        if kind == "[":
            open_.append([0])
            path.append("")
        elif kind == "{":
            open_.append({})
        else:
            leaves.append(("".join(path), kind, None if kind == "null" else value))
            finished()
    return [leaf for leaf in leaves if leaf is not None]


def json_records(text: str) -> tuple[int, list[str]]:
    """How many records ``text`` holds, an object or an array of objects, and
    their keys. Raises ValueError for anything else."""
    depth = count = 0
    top, keys = None, {}
    for kind, value in json_events(text):
        top = top or kind
        level = depth - (top == "[")  # 0 where records stand
        if level == 0 and kind not in "{}]":
            raise ValueError(f"a {kind} is no record")
        if kind == "key" and level == 1:
            keys[value] = None
        count += level == 0 and kind == "{"
        depth += (kind in "[{") - (kind in "]}")
    return count, list(keys)
