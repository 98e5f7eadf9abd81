"""JSON parsing and serialization. This is the only Python code that runs per row.

Spark's built-in JSON parsers accept trailing content and rewrite numbers (``1.50`` becomes
``1.5``, and long numbers lose precision), so they cannot reject malformed requests or preserve
IDs verbatim. Casting, business rules, sorting and grouping are all left to Spark.

Nesting depth is unlimited. Unpaired surrogates are not valid characters, so they stay escaped.
This module depends only on the standard library and is shipped to executors with the task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from decimal import Decimal, InvalidOperation
from itertools import accumulate
from json.encoder import encode_basestring as quote
from operator import or_

# Limits the distance between the leading digit and the decimal point, as in PostgreSQL's numeric
# type. Canonical JSON expands exponents, so without a limit ``1e999999999`` would take a gigabyte.
MAX_NUMERIC_DIGITS = 131_072

_WHITESPACE = " \t\n\r"
_OPTIONAL_WHITESPACE = f"[{_WHITESPACE}]*+"
# Matches an opening bracket, plus the closing bracket if the container is empty.
_OPENING = re.compile(
    rf"\[{_OPTIONAL_WHITESPACE}\]\Z|\{{{_OPTIONAL_WHITESPACE}\}}\Z|.{_OPTIONAL_WHITESPACE}(?=.)"
)
_AFTER_ELEMENT = re.compile(
    rf"{_OPTIONAL_WHITESPACE}(,{_OPTIONAL_WHITESPACE}(?=.)|\]\Z)"
)
_AFTER_NAME_OR_VALUE = re.compile(
    rf"{_OPTIONAL_WHITESPACE}[:,}}]{_OPTIONAL_WHITESPACE}"
)
_NON_EMPTY_OPENING = re.compile(rf"([\[{{]){_OPTIONAL_WHITESPACE}(?![\]}}])")
_DELIMITER = re.compile(rf"{_OPTIONAL_WHITESPACE}(.?){_OPTIONAL_WHITESPACE}")


class JsonNumber(str):
    """A JSON number stored as its original text."""

    __slots__ = ()


def normal(value: object) -> str:
    """Serialize a value as canonical JSON: compact, with sorted keys and plain decimal numbers.

    Raises `OverflowError` if a number's exponent is out of range (see `MAX_NUMERIC_DIGITS`).
    """
    parts, stack = [], [iter([("", value)])]
    closing_brackets = [""]
    while stack:
        for prefix, item in stack[-1]:
            item_type = type(item)
            if item_type is str:
                parts.append(prefix + quote(item))
            elif item_type is JsonNumber:
                parts.append(
                    prefix + (item if item.isdigit() else _format_plain_decimal(item))
                )
            elif item_type is dict or item_type is list:
                opening_bracket, closing_bracket = "{}" if item_type is dict else "[]"
                parts.append(prefix + opening_bracket)
                closing_brackets.append(closing_bracket)
                stack.append(iter(_canonical_members(item)))
                break
            else:
                parts.append(
                    prefix + ("null" if item is None else "true" if item else "false")
                )
        else:
            stack.pop()
            parts.append(closing_brackets.pop())
    return _escape_surrogates("".join(parts))


class JsonReader:
    """A strict JSON parser. For duplicate object keys, the last value is used."""

    def __init__(self) -> None:
        self._json = json.JSONDecoder(
            parse_int=JsonNumber,
            parse_float=self._fraction,
            parse_constant=_reject_constant,
        )
        self._overflows = False

    def split(
        self, text: str | None, keep_text: bool, paths: Sequence[tuple]
    ) -> tuple | None:
        """Return ``(shape, [element, ...])``, or None if the text is not valid JSON.

        Each element is ``(is_object, text, fields, overflows)``; see `objects.split_json`.
        """
        if text is None:
            return None
        try:
            shape, elements = self._top_level(text)
        except ValueError:
            return None
        return shape, [
            self._element(*element, keep_text, paths) for element in elements
        ]

    def written_elements(self, text: str | None) -> list[str] | None:
        """Return the raw text of each element, or None if the input is not a JSON array."""
        try:
            shape, elements = self._top_level(text or "")
        except ValueError:
            return None
        return [raw_text for _, raw_text, _ in elements] if shape == "array" else None

    def members(self, text: str | None) -> list[tuple[str, str]] | None:
        """Return an object's key-value pairs, with the values as canonical JSON."""
        return text and [
            (_escape_surrogates(k), normal(value))
            for k, value in self._whole(text).items()
        ]

    def merged(self, texts: Iterable[str | None]) -> str:
        """Shallow-merge JSON objects, keeping the last value for each key."""
        result = {}
        for text in filter(None, texts):
            result |= self._whole(text)
        return normal(result)

    def merged_so_far(self, texts: Iterable[str]) -> list[str]:
        """Return the cumulative result of `merged` after each object."""
        return [normal(state) for state in accumulate(map(self._whole, texts), or_)]

    def _top_level(self, text: str) -> tuple[str, list[tuple]]:
        text = text.strip(_WHITESPACE)
        if text.startswith("["):
            return "array", self._parts(text, _AFTER_ELEMENT)
        value = self._whole(text)
        if type(value) is dict:
            return "object", [(value, text, self._overflows)]
        return "scalar", []

    def _element(
        self,
        value: object,
        text: str,
        overflows: bool,
        keep_text: bool,
        paths: Sequence[tuple],
    ) -> tuple:
        fields = [self._text_at(value, text, path) for path in paths]
        element_text = self._text_at(value, text, ()) if keep_text else None
        return type(value) is dict, element_text, fields, overflows

    def _text_at(self, value: object, text: str, path: tuple) -> str | None:
        """Return the value at `path` as text, or None if it is null or missing.

        Strings are decoded; other values are returned as raw JSON.
        """
        for name in path:
            value = value.get(name) if type(value) is dict else None
        if value is None or isinstance(value, str):
            return (
                value if value is None or value.isascii() else _escape_surrogates(value)
            )
        if type(value) is bool:
            return "true" if value else "false"
        for name in path:
            parts = self._parts(text, _AFTER_NAME_OR_VALUE)
            text = {key[0]: member[1] for key, member in zip(parts[::2], parts[1::2])}[
                name
            ]
        return text

    def _parts(
        self, container: str, separator: re.Pattern
    ) -> list[tuple[object, str, bool]]:
        """Return ``(value, raw_text, overflows)`` for each top-level item of an array or object."""
        parts, delimiter = [], _OPENING.match(container)
        while delimiter and delimiter.end() < len(container):
            value, end = self._value_at(container, delimiter.end())
            parts.append((value, container[delimiter.end() : end], self._overflows))
            delimiter = separator.match(container, end)
        if not delimiter:
            raise ValueError("expected a comma or a closing bracket")
        return parts

    def _whole(self, text: str) -> object:
        text = text.strip(_WHITESPACE)
        value, end = self._value_at(text, 0)
        if end < len(text):
            raise ValueError("text goes on after the value")
        return value

    def _value_at(self, text: str, start: int) -> tuple[object, int]:
        self._overflows = False
        try:
            return self._json.raw_decode(text, start)
        except RecursionError:
            return self._deep_value_at(text, start)

    def _deep_value_at(self, text: str, place: int) -> tuple[object, int]:
        """Parse deeply nested JSON iteratively, using a stack of ``(closing_bracket, parts)``."""
        stack: list[tuple[str, list]] = []
        while True:
            if opening := _NON_EMPTY_OPENING.match(text, place):
                stack.append(("]" if opening[1] == "[" else "}", []))
                place = opening.end()
                continue
            value, end = self._json.raw_decode(text, place)
            while stack:
                (closing_bracket, parts), delimiter = stack[-1], _DELIMITER.match(
                    text, end
                )
                parts.append(value)
                is_key = closing_bracket == "}" and len(parts) % 2 == 1
                allowed = (
                    (",", closing_bracket)
                    if not is_key
                    else (":",) if type(value) is str else ()
                )
                if delimiter[1] not in allowed:
                    raise ValueError("expected a colon, a comma or a closing bracket")
                place, end = delimiter.end(), delimiter.end(1)
                if delimiter[1] != closing_bracket:
                    break
                stack.pop()
                value = (
                    parts
                    if closing_bracket == "]"
                    else dict(zip(parts[::2], parts[1::2]))
                )
            else:
                return value, end

    def _fraction(self, literal: str) -> JsonNumber:
        if "e" in literal or "E" in literal:
            self._overflows |= not _is_in_range(literal)
        return JsonNumber(literal)


def _canonical_members(container: dict | list) -> list[tuple[str, object]]:
    """Return ``(prefix, value)`` pairs in canonical order. The prefix holds any comma and key."""
    if type(container) is dict:
        members = [(f",{quote(key)}:", container[key]) for key in sorted(container)]
    else:
        members = [(",", item) for item in container]
    return [(prefix[1:], value) for prefix, value in members[:1]] + members[1:]


def _is_zero(number: str) -> bool:
    return not number.lower().partition("e")[0].strip("-0.")


def _is_in_range(number: str) -> bool:
    if "e" not in number.lower() or _is_zero(number):
        return True
    try:
        return abs(Decimal(number).adjusted()) < MAX_NUMERIC_DIGITS
    except InvalidOperation:
        return False


def _format_plain_decimal(number: str) -> str:
    if _is_zero(number):
        return "0"
    if not _is_in_range(number):
        raise OverflowError(
            f"the JSON number {number[:40]} cannot be held in plain digits"
        )
    digits = f"{Decimal(number):f}"
    return digits.rstrip("0").rstrip(".") if "." in digits else digits


def _escape_surrogates(text: str) -> str:
    return text if text.isascii() else text.encode(errors="backslashreplace").decode()


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
