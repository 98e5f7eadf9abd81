"""Test JSON splitting and normalization against the reference model's independent parser."""

import json
from itertools import chain, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from syncframe.functions.json_text import JsonReader
from tests.model import bodies
from tests.odd_data import MALFORMED_BODIES

WHITESPACE = st.sampled_from(["", "", " ", "\n\t"])
STRINGS = st.builds(json.dumps, st.text(max_size=4), ensure_ascii=st.booleans())
NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,24})?([eE][+-]?[0-9]{1,2})?", fullmatch=True
)


def json_objects(values):
    members = st.builds(
        "{}{}:{}{}".format, st.just('"k"') | STRINGS, WHITESPACE, WHITESPACE, values
    )
    return st.builds(
        "{{{}{}}}".format, st.lists(members, max_size=4).map(",".join), WHITESPACE
    )


JSON_VALUES = st.recursive(
    STRINGS | NUMBERS | st.sampled_from(["true", "false", "null"]),
    lambda inner: json_objects(inner)
    | st.lists(inner, max_size=3).map(" ,".join).map("[{}]".format),
    max_leaves=8,
)


def split(text):
    return JsonReader().split(text, keep_text=True, paths=[("k",), ("k", "k")])


@settings(database=None, deadline=None, derandomize=True)
@given(json_objects(JSON_VALUES))
def test_fields_and_normalized_text_match_reference_model(text):
    parsed = bodies.parse(text)
    outer = bodies.field(parsed, "k")
    _, [(_, _, fields, _)] = split(f" [{text}] ")
    assert fields == [bodies.text(outer), bodies.text(bodies.field(outer, "k"))]
    assert JsonReader().merged([text]) == bodies.normal(parsed)


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(JSON_VALUES, max_size=4))
def test_split_preserves_original_element_text(values):
    _, elements = split("[" + ", ".join(values) + "]")
    assert [element[1] for element in elements] == [
        bodies.text(bodies.parse(v)) for v in values
    ]


# The malformed inputs are synthetic test data.
@pytest.mark.parametrize("text", [*MALFORMED_BODIES, "[01]", "[-Infinity]", "[1,\f2]"])
def test_rejects_malformed_json(text):
    assert split(text) is None


def test_validation_matches_reference_model_for_all_short_inputs():
    for text in map(
        "".join, chain(*(product('[]{},: 1"', repeat=n) for n in range(6)))
    ):
        [(_, _, reason)] = bodies.validate_requests(
            [{"seq": 0}], lambda _: bodies.parse(text)
        )
        assert (split(text) is None) == bool(reason), text


@pytest.mark.parametrize("depth", [401, 5000, 100_000])
def test_supports_arbitrary_nesting_depth(depth):
    nested_json = '{"k": [' * depth + '1.50, {}, "é"' + "] }" * depth
    assert split(f"[{nested_json},1]")[1][0][1] == nested_json
    assert JsonReader().merged([nested_json]) == nested_json.replace(" ", "").replace(
        "1.50", "1.5"
    )
    assert split(nested_json[:-1]) is None


def test_deep_and_shallow_parsers_are_equally_strict():
    def try_parse(parser, text):
        try:
            return parser(text, 0)
        except ValueError:
            return None

    reader = JsonReader()
    for text in map(
        "".join, chain(*(product([*"[]{},: 1", '"a"'], repeat=n) for n in range(6)))
    ):
        assert try_parse(reader._deep_value_at, text) == try_parse(
            reader._value_at, text
        ), text


def test_numbers_are_normalized_or_reported_as_overflow():
    numbers = {
        "0e100000": "0",
        "-0.0e99999999999999999999": "0",
        "1e100000": "1" + "0" * 100_000,
    }
    for literal, normalized in (numbers | {"9" * 9000: "9" * 9000}).items():
        assert JsonReader().merged([f'{{"k":{literal}}}']) == f'{{"k":{normalized}}}'
    _, elements = split('[{"a":[1e999999999]}, 1e100000, 1e-99999999999999999999]')
    assert [overflows for *_, overflows in elements] == [True, False, True]
    with pytest.raises(OverflowError, match="1e999999999"):
        JsonReader().merged(['{"k":1e999999999}'])


def test_unpaired_surrogates_stay_escaped():
    text = r'{"k":"é\ud83d","\udc00":"🙂"}'
    assert split(text)[1][0][2][0] == r"é\ud83d"
    assert JsonReader().merged([text]) == r'{"k":"é\ud83d","\udc00":"🙂"}'
