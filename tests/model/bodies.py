"""JSON parsing and request validation for the reference model."""

import json
import math
import re
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

TOKEN_PATTERN = re.compile(
    r'[ \t\n\r]*("(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"|[\[\]{}:,]|[\w.+-]+)'
)
NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DATE_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:?\d\d)", re.ASCII
)

KEY_COLUMNS = {"customer": "email", "products": "sku", "orders": "shopify_id"}


class JsonValue(NamedTuple):
    kind: str
    content: object
    written: str


JSON_NULL = JsonValue("null", None, "null")


class MalformedRequestError(Exception):
    """Raised with the rejection reason when a request fails validation."""


def parse(body):
    def read_token(pos):
        match = TOKEN_PATTERN.match(body, pos)
        if not match:
            raise MalformedRequestError("bad_json")
        return match[1], match.start(1), match.end()

    def parse_value(pos):
        token, start, pos = read_token(pos)
        if token[0] == '"':
            return JsonValue("string", json.loads(token), token), pos
        if token in ("true", "false", "null") or NUMBER_PATTERN.fullmatch(token):
            kind = {"t": "boolean", "f": "boolean", "n": "null"}.get(token[0], "number")
            return JsonValue(kind, None, token), pos
        if token not in ("[", "{"):
            raise MalformedRequestError("bad_json")
        closing_bracket = "]" if token == "[" else "}"
        children = []
        separators = []
        if read_token(pos)[0] == closing_bracket:
            pos = read_token(pos)[2]
        else:
            while closing_bracket not in separators[-1:]:
                child, pos = parse_value(pos)
                separator, _, pos = read_token(pos)
                children.append(child)
                separators.append(separator)
        if not re.fullmatch(
            r"(,*\])?" if token == "[" else r"((:,)*:\})?", "".join(separators)
        ):
            raise MalformedRequestError("bad_json")
        if token == "[":
            return JsonValue("array", children, body[start:pos]), pos
        if any(key.kind != "string" for key in children[::2]):
            raise MalformedRequestError("bad_json")
        fields = {
            key.content: child for key, child in zip(children[::2], children[1::2])
        }
        return JsonValue("object", fields, body[start:pos]), pos

    if body is None:
        raise MalformedRequestError("bad_json")
    result, end = parse_value(0)
    if body[end:].strip(" \t\n\r"):
        raise MalformedRequestError("bad_json")
    return result


def field(value, name):
    return value.content.get(name, JSON_NULL) if value.kind == "object" else JSON_NULL


def text(value):
    return value.content if value.kind in ("string", "null") else value.written


def normal(value):
    if value.kind == "object":
        return serialize_normalized_object(value.content)
    if value.kind == "array":
        return "[" + ",".join(map(normal, value.content)) + "]"
    if value.kind == "string":
        return json.dumps(value.content, ensure_ascii=False)
    if value.kind != "number":
        return value.written
    number, scale = Fraction(value.written), 0
    while (number * 10**scale).denominator > 1:
        scale += 1
    digits = str(abs(number) * 10**scale).rjust(scale + 1, "0")
    return "-" * (number < 0) + (
        f"{digits[:-scale]}.{digits[-scale:]}" if scale else digits
    )


def serialize_normalized_object(fields):
    members = (
        f"{json.dumps(k, ensure_ascii=False)}:{normal(fields[k])}"
        for k in sorted(fields)
    )
    return "{" + ",".join(members) + "}"


def reader(convert):
    """Build a null-safe JSON value parser from a text converter that returns None for invalid input."""

    def cast_value(value):
        if value.kind == "null":
            return None
        if (result := convert(text(value))) is None:
            raise MalformedRequestError("bad_value")
        return result

    return cast_value


def round_half_away_from_zero(number):
    return int(math.copysign(1, number)) * math.floor(abs(number) + Fraction(1, 2))


def null_on_overflow(number, bits):
    return number if -(2 ** (bits - 1)) <= number < 2 ** (bits - 1) else None


@reader
def date(word):
    try:
        return datetime.fromisoformat(word) if DATE_PATTERN.fullmatch(word) else None
    except ValueError:
        return None


@reader
def flag(word):
    if word.lower() in ("true", "t", "yes", "y", "on", "1"):
        return True
    return False if word.lower() in ("false", "f", "no", "n", "off", "0") else None


@reader
def rounded(word):
    return (
        null_on_overflow(round_half_away_from_zero(Fraction(word)), 64)
        if NUMBER_PATTERN.fullmatch(word)
        else None
    )


@reader
def money(word):
    if (
        NUMBER_PATTERN.fullmatch(word)
        and abs(cents := round_half_away_from_zero(Fraction(word) * 100)) < 10**12
    ):
        return Decimal(cents) / 100
    return None


def integer_reader(bits):
    is_integer = re.compile(r"-?(0|[1-9][0-9]*)").fullmatch
    return reader(
        lambda word: null_on_overflow(int(word), bits) if is_integer(word) else None
    )


COMMON_COLUMNS = {"heroku_id": integer_reader(64), "shop": text}
SYNC_STATE_COLUMNS = {
    "sync_status": text,
    "last_modified_date": date,
    "last_synced_date": date,
}
COLUMNS = {
    "customer": COMMON_COLUMNS
    | {"email": text}
    | SYNC_STATE_COLUMNS
    | dict.fromkeys(["first_name", "last_name", "phone", "country"], text)
    | {"accepts_marketing": flag, "total_spent": money, "note": text},
    "products": COMMON_COLUMNS
    | {"sku": text}
    | SYNC_STATE_COLUMNS
    | {"title": text, "product_type": text, "price": money}
    | {"inventory_quantity": integer_reader(32), "body_html": text},
    "orders": COMMON_COLUMNS
    | {"id": integer_reader(64), "shopify_id": integer_reader(64)}
    | SYNC_STATE_COLUMNS
    | {"email": text, "created_at": date, "financial_status": text, "currency": text}
    | {"total_price": money, "note": text},
}


def parse_elements(body, expected_kind="array"):
    value = parse(body)
    if value.kind != expected_kind:
        raise MalformedRequestError("bad_shape")
    return value.content if expected_kind == "array" else [value]


def require_objects_with_id(values, id_field):
    if any(value.kind != "object" for value in values):
        raise MalformedRequestError("bad_shape")
    if any(field(value, id_field).kind == "null" for value in values):
        raise MalformedRequestError("missing_id")
    return values


def reject_duplicate_keys(keys):
    if len(set(keys)) < len(keys):
        raise MalformedRequestError("repeated_key")


def mirror_request(request):
    """Parse a mirror request into the IDs to delete or the records to upsert."""
    if request["http_method"] == "DELETE":
        return [text(value) for value in parse_elements(request["body"])]
    if request["http_method"] != "POST":
        raise MalformedRequestError("bad_route")
    records = [
        {
            "id": text(field(value, "Id")),
            "created_date": date(field(value, "CreatedDate")),
            "last_modified_date": date(field(value, "LastModifiedDate")),
            "fields": value.content,
            "is_deleted": flag(field(value, "IsDeleted")),
        }
        for value in require_objects_with_id(parse_elements(request["body"]), "Id")
    ]
    reject_duplicate_keys([record["id"] for record in records])
    return records


def webhook(request):
    entity = request["entity"]
    if entity not in COLUMNS:
        raise MalformedRequestError("bad_route")
    values = parse_elements(
        request["body"], "object" if entity == "customer" else "array"
    )
    records = [
        {name: parser(field(value, name)) for name, parser in COLUMNS[entity].items()}
        for value in require_objects_with_id(values, "heroku_id")
    ]
    keys = [(record["shop"], record[KEY_COLUMNS[entity]]) for record in records]
    reject_duplicate_keys([key for key in keys if None not in key])
    return records


def failure_report(request):
    if request["entity"] not in COLUMNS:
        raise MalformedRequestError("bad_route")
    return [
        {
            "heroku_id": rounded(field(v, "HerokuId__c")),
            "error_text": text(field(v, "Error__c")),
        }
        for v in parse_elements(request["body"])
    ]


def validate_requests(request_log, parser):
    """Yield (request, elements, rejection reason) for each request, deduplicated and sorted by seq."""
    for _, request in sorted(
        {request["seq"]: request for request in request_log}.items()
    ):
        try:
            yield request, parser(request), None
        except MalformedRequestError as error:
            yield request, None, error.args[0]


def get_valid_requests(request_log, parser):
    return [
        (request, elements)
        for request, elements, reason in validate_requests(request_log, parser)
        if not reason
    ]


def select_columns(row, columns):
    """Project a row onto the columns named in a whitespace-separated string."""
    return {name: row[name] for name in columns.split()}


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def is_later(left, right):
    """Return whether both values are non-null and `left` is strictly later than `right`."""
    return left is not None and right is not None and left > right
