"""Tests for the JSON parsing functions. The malformed documents are synthetic."""

from pyspark.sql.functions import struct

from martspark.functions.documents import (
    first_map_entry,
    variant_number_text,
    parse_json_object,
    variant_string,
    truncate_to_long,
    parse_whole_number,
)


def test_parse_json_object_accepts_only_a_single_complete_object(outcomes):
    valid = ["{}", ' {"a": 1}\n', '{"a": {"unexpected": []}}']
    invalid = [
        '{"a": 1',
        '{"a": {"b": 1}',
        '{"a": 1} x',
        "{}{}",
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "null",
        "",
        None,
    ]
    invalid += [
        '{"a": 1}}',
        '{"a": 1}} x',
        '{"a": 1}, "b": 2',
        '{"a": 1}]',
        '{"a": 1}, {"a": 2}',
        "{},{}]",
    ]
    invalid += ['{"a": 1},null] junk', '{"a": 1},{"_seal": 0}]']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        outcomes(parse_json_object("x", "a: string").isNotNull(), expected) == expected
    )


def test_type_mismatch_does_not_affect_other_fields(outcomes):
    document = parse_json_object("x", "a: array<string>, b: string")
    assert list(outcomes(document, ['{"a": "flat", "b": 2}']).values()) == [(None, "2")]


def test_first_map_entry_follows_document_order(outcomes):
    expected = {'{"m": {"z": 1, "a": 2}}': "z", '{"m": {}}': None, "{}": None}
    assert (
        outcomes(
            first_map_entry(parse_json_object("x", "m: map<string, string>")["m"])[
                "key"
            ],
            expected,
        )
        == expected
    )


def test_parse_whole_number_rejects_fractions_and_overflow(outcomes):
    expected = {
        "7": 7,
        "7.0": 7,
        "7e3": 7000,
        "7.5": None,
        str(2**63): None,
        "true": None,
    }
    assert outcomes(parse_whole_number("x"), expected) == expected


def test_truncate_to_long_rounds_toward_zero(outcomes):
    expected = {"0.99": 0, "-1.99": -1, "1e30": None}
    assert outcomes(truncate_to_long("x"), expected) == expected


def test_variant_extractors_return_null_on_type_mismatch(outcomes):
    variant = parse_json_object("x", "a: variant")["a"]
    extracted = struct(
        variant_string(variant),
        variant_number_text(variant),
        variant_number_text(variant, quoted=True),
    )
    expected = {
        '{"a": "T"}': ("T", None, None),
        '{"a": "12.5"}': ("12.5", None, "12.5"),
        '{"a": "1e2"}': ("1e2", None, None),
        '{"a": 12.5}': (None, "12.5", "12.5"),
        **dict.fromkeys(
            ['{"a": ["T"]}', '{"a": {"x": 1}}', '{"a": true}', '{"a": null}', "{}"],
            (None, None, None),
        ),
    }
    assert outcomes(extracted, expected) == expected
