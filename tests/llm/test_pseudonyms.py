"""Pseudonyms of phone numbers, social-security numbers and secrets; every value here is made up for the tests."""

from __future__ import annotations

import re

import pytest

from peoplelens.llm import pseudonyms

KEY = b"k" * 32


def one(text: str) -> str:
    return pseudonyms.replace(text, KEY)[0]


@pytest.mark.parametrize(
    "spellings",
    [
        ["+49 30 1234567", "+49301234567", "+49 (30) 123-4567", "+49-30-1234567"],
        ["+1 555 867 5309", "+15558675309", "(555) 867-5309", "555-867-5309", "555.867.5309"],
        ["+420 601 234 567", "+420601234567"],
        ["+7 495 123 4567", "+74951234567"],
        ["+33 1 23 45 67 89", "+33123456789"],
    ],
)
def test_one_phone_number_has_one_pseudonym_in_every_spelling(spellings):
    digits = lambda text: re.sub(r"\D", "", text)
    found = [one(f"call {s} now").removeprefix("call ").removesuffix(" now") for s in spellings]
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(found, spellings))
    national = {digits(f)[-min(len(digits(s)) for s in spellings) :] for f, s in zip(found, spellings)}
    assert len(national) == 1 and found[0] != spellings[0]
    code = spellings[0].split()[0]
    assert all(f.startswith(code) for f, s in zip(found, spellings) if s.startswith("+"))


def test_country_codes_never_begin_one_another():
    codes = {pseudonyms._country(f"{k:03}") for k in range(100, 1000)}
    assert not any(a != b and b.startswith(a) for a in codes for b in codes)


def test_pseudonyms_of_different_numbers_differ():
    numbers = [f"+49 30 {k:07}" for k in range(400)]
    assert len({one(n) for n in numbers}) == len(numbers)


def test_social_security_numbers_stay_valid_and_linked():
    text, kinds = pseudonyms.replace("123-45-6789, 123-45-6789; 000-12-3456 and 666-12-3456", KEY)
    first, second = re.findall(r"\d{3}-\d{2}-\d{4}", text)[:2]
    assert kinds == ["ssn", "ssn"] and first == second != "123-45-6789"
    assert first[:3] not in ("000", "666") and first[0] != "9" and first[4:6] != "00" and first[7:] != "0000"
    assert text.endswith("000-12-3456 and 666-12-3456")


@pytest.mark.parametrize("before", ["token=", 'api_key: "', "PASSWORD = "])
def test_secrets_keep_their_alphabet_and_length(before):
    text, kinds = pseudonyms.replace(f"{before}Ab3dEf6hIj9lMn2p rest", KEY)
    new = text.removeprefix(before).removesuffix(" rest")
    assert kinds == ["secret"] and new != "Ab3dEf6hIj9lMn2p" and re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", new))) == "Aa0aAa0aAa0aAa0a"
    assert pseudonyms.replace(f"{before}tooshort1", KEY) == (f"{before}tooshort1", [])
