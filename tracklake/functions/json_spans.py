"""Locate array elements in a JSON string by character offset.

Spark's parsers reformat numbers when they return part of a document, and cannot handle documents larger than
128 MiB. Elements are therefore sliced verbatim from the raw string and parsed one at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

Span = tuple[int, int]

_WHITESPACE = re.compile(r"[ \t\r\n]*")


def find_entry_spans(
    text: str, keys: Sequence[str] = (), allow_object: bool = False
) -> list[Span] | None:
    """Return the element spans of the array at the path ``keys``, or None if there is no array.

    Duplicate keys resolve to the last occurrence. With ``allow_object``, an object at that path is treated as a
    single-element array. Raises ``ValueError`` unless the entire string is standard JSON.
    """
    spans, end = _find(text, _skip_whitespace(text, 0), keys, allow_object)
    if _skip_whitespace(text, end) != len(text):
        raise ValueError("text follows the JSON value")
    return spans


def minify_json(text: str) -> str:
    """Remove the whitespace between tokens in a valid JSON string."""
    # These control characters cannot occur in valid JSON, so they are safe placeholders for escaped backslashes and quotes.
    parts = text.replace("\\\\", "\0").replace('\\"', "\1").split('"')
    parts[::2] = "".join('"'.join(parts[::2]).split()).split('"')
    return '"'.join(parts).replace("\1", '\\"').replace("\0", "\\\\")


def _find(
    text: str, start: int, keys: Sequence[str], allow_object: bool
) -> tuple[list[Span] | None, int]:
    opening, closing = "{}" if keys else "[]"
    if not text.startswith(opening, start):
        _, end = _decode(text, start)
        return [(start, end)] if allow_object and text[start] == "{" else None, end

    spans = None if keys else []
    pos = _skip_whitespace(text, start + 1)
    has_more = not text.startswith(closing, pos)
    while has_more:
        value, end = _decode(text, pos)
        if not keys:
            spans.append((pos, end))
        elif not isinstance(value, str):
            raise ValueError("a key must be a string")
        elif value == keys[0]:
            spans, end = _find(
                text, _consume_delimiter(":", text, end), keys[1:], allow_object
            )
        else:
            _, end = _decode(text, _consume_delimiter(":", text, end))
        pos = _skip_whitespace(text, end)
        if has_more := not text.startswith(closing, pos):
            pos = _consume_delimiter(",", text, pos)
    return spans, pos + 1


def _consume_delimiter(delimiter: str, text: str, pos: int) -> int:
    pos = _skip_whitespace(text, pos)
    if not text.startswith(delimiter, pos):
        raise ValueError(f"expected {delimiter!r} at {pos}")
    return _skip_whitespace(text, pos + 1)


def _skip_whitespace(text: str, pos: int) -> int:
    return _WHITESPACE.match(text, pos).end()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Numeric values are never used, so skip conversion. This also allows numbers of any length.
_decode = json.JSONDecoder(
    parse_int=len, parse_float=len, parse_constant=_reject_constant
).raw_decode
