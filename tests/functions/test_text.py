"""Tests for the text, masking and code functions. All names, addresses and numbers are synthetic."""

import pytest

from martspark.functions import codes, masking, text

CASES = {
    text.title_case: {
        "o'neil-LEE": "O'Neil-Lee",
        "õie  ŽANNA": "Õie  Žanna",
        "2ND st": "2nd St",
        "-a😀b": "-A😀B",
        "": "",
        None: None,
    },
    text.capitalize: {"nORTH eAST": "North east", " a": " a", "": "", None: None},
    text.email_key: {
        " Ä@X.example ": "ä@x.example",
        "\ta@x": "\ta@x",
        "  ": None,
        None: None,
    },
    text.phone_key: {"+999 (50) 1-2": "9995012", "٣ none": None, None: None},
    text.collapse_white_space: {"\t a  b\nc ": "a b c", " ": "", None: None},
    text.first_name: {"Ann Mary Lee": "Ann", "Solo": "Solo", " Lead": "", None: None},
    text.last_name: {
        "Ann Mary Lee": "Mary Lee",
        "Ann  Lee ": " Lee ",
        "Solo": "",
        None: None,
    },
    masking.mask_all: {"a 😀": "***", "": "", None: None},
    masking.keep_first: {"😀nn ": "😀***", "A": "*", "": "", None: None},
    masking.keep_last: {"+999 12345": "******2345", "1234": "****", "": "", None: None},
    masking.keep_domain: {
        "a@b@x.example": "***@x.example",
        "@": "@",
        "plain": "*****",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions(outcomes, function):
    assert outcomes(function("x"), CASES[function]) == CASES[function]


def test_last_name_with_second_word_only(outcomes):
    expected = {"Ann Mary Lee": "Mary", "Solo": ""}
    assert outcomes(text.last_name("x", second_word_only=True), expected) == expected


def test_padded_code_does_not_truncate(outcomes):
    expected = {7: "ORD-000007", 12345678: "ORD-12345678", None: None}
    assert outcomes(codes.padded_code("ORD-", "x", 6), expected, "bigint") == expected


def test_md5_code_returns_digest_prefix(outcomes):
    assert outcomes(codes.md5_code("x"), ["abc"]) == {"abc": "90015098"}
