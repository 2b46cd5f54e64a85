"""Pseudonyms: right format, one to one, undone by the same secret."""

from __future__ import annotations

import random
import re

import pytest

from ridelens.llm.pseudonyms import Permutation, Pseudonyms, luhn_digit, pseudonymise

SECRET = b"made up for the tests"

# Invented values of each kind, and texts that only look like them.
VALUES = {
    "email": "jo.doe+7@mail5.example.com",
    "secret": "24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "address": "152.143.123.131",
    "day": "2024-02-29",
    "ssn": "123-45-6789",
    "card": "4111 1111-1111 1111",
    "phone": "+1 (743) 555-3824",
}
PLAIN = ["999.1.2.3 version", "2023-02-30", "000-12-3456", "GB00 WEST 1234 5698 7654 32", "12 cats", "a@b", "1.2.3", "é 12,50 €"]


@pytest.mark.parametrize("kind,value", VALUES.items())
def test_each_kind_keeps_its_format_and_comes_back(kind, value):
    own = Pseudonyms(SECRET)
    text = f"é ({value}), and {value}."
    new, spans = own.text(text)
    assert [s["kind"] for s in spans] == [kind, kind] and value not in new
    assert [text[s["start"] : s["start"] + s["length"]] for s in spans] == [value, value]
    changed = new[3 : new.index("), and ")]
    assert new == f"é ({changed}), and {changed}."
    if kind != "address":
        shape = lambda s: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", s)))
        assert kind == "secret" and len(changed) == len(value) or shape(changed) == shape(value)
    assert own.text(new, back=True)[0] == text
    assert Pseudonyms(b"other").text(text)[0] != new


@pytest.mark.parametrize("text", PLAIN)
def test_other_texts_stay(text):
    assert Pseudonyms(SECRET).text(text) == (text, [])


@pytest.mark.parametrize("size", [2, 10, 97, 1000])
def test_permutation_is_one_to_one(size):
    own = Permutation(SECRET)
    there = [own.swap(i, size, "t") for i in range(size)]
    assert sorted(there) == list(range(size))
    assert [own.swap(i, size, "t", back=True) for i in there] == list(range(size))


def test_card_numbers_stay_valid():
    new = re.sub("[ -]", "", Pseudonyms(SECRET).text(VALUES["card"])[0])
    assert luhn_digit(new[:-1]) == new[-1]


def test_numbers_with_a_wrong_check_digit_stay():
    # Made up: no valid card number in any of them.
    for text in ("4111111111111112", "id 4111 1111 1111 1112.", "1234567890123456"):
        assert Pseudonyms(SECRET).text(text) == (text, [])


def test_a_card_has_one_pseudonym_whatever_stands_beside_it():
    own, card = Pseudonyms(SECRET), "4111 1111 1111 1111"
    new = own.text(card)[0]
    for text in ("{} 12", "{} 123", "{}-12", "{} 12/27", "7 {}", "12-{}", "{0} {0}"):
        assert own.text(text.format(card))[0] == text.format(new)


# Made-up or published sample account numbers.
@pytest.mark.parametrize(
    "iban",
    ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000", "NO93 8601 1117 947"],
)
@pytest.mark.parametrize("behind", [" BIC GIBAATWW", " BANK OF 12", " 2024", "", ", BIC"])
def test_account_numbers_end_where_their_country_says(iban, behind):
    own = Pseudonyms(SECRET)
    new, spans = own.text(iban + behind)
    assert spans == [{"kind": "iban", "start": 0, "length": len(iban)}]
    assert new == own.text(iban)[0] + behind and own.text(new, back=True)[0] == iban + behind


def test_month_first_dates_are_replaced():
    own = Pseudonyms(SECRET)
    for text in ("03/25/1984", "12.31.1999", "02/29/2024", "25/03/1984"):
        new, spans = own.text(text)
        assert [s["kind"] for s in spans] == ["day"] and new != text and own.text(new, back=True)[0] == text
    assert own.text("02/30/2024 13/13/2024") == ("02/30/2024 13/13/2024", [])


def test_what_is_no_card_may_start_with_a_phone_number():
    new, spans = Pseudonyms(SECRET).text("743-555-3824 1235")  # made up
    assert [(s["kind"], s["length"]) for s in spans] == [("phone", 12)] and new.endswith(" 1235")


def test_numbers_in_a_row_come_back():
    own, choice = Pseudonyms(SECRET), random.Random(3)
    for _ in range(2000):  # made-up groups of digits, some of them valid by chance
        text = "".join(f"{choice.randrange(10**n):0{n}d}{choice.choice(' -')}" for n in choices(choice))
        assert own.text(own.text(text)[0], back=True)[0] == text


@pytest.mark.parametrize("before", ["{:013d} ", "{:012d} ", "{:04d} 5678 9012 ", "GB82 WEST {:04d} 5698 ", "2023-02-", "+1 {:03d} "])
def test_addresses_behind_numbers_are_replaced_and_come_back(before):
    own, choice = Pseudonyms(SECRET), random.Random(5)
    for _ in range(1000):  # made-up numbers, as in the lines of a log, some of them valid by chance
        text = before.format(choice.randrange(1000)) + ".".join(str(choice.randrange(256)) for _ in range(4)) + " GET"
        new = own.text(text)[0]
        assert new != text and own.text(new, back=True)[0] == text


def test_secrets_behind_numbers_are_replaced_and_come_back():
    own = Pseudonyms(SECRET)
    for number in range(200):  # made-up numbers and secrets
        text = f"4111 1111 {number:04d} {number:032x}"
        assert own.text(own.text(text)[0], back=True)[0] == text


def choices(choice: random.Random) -> list[int]:
    return choice.choice([[4] * 5, [4, 4, 4, 4, 3], [16, 3], [4, 6, 5, 3], [3, 4, 4, 4, 4], [2] * 9])


def test_columns_and_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x 10.0.0.1 " * 20_000, "c"), (None, "10.0.0.1", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pseudonymise(docs, SECRET).collect()
    assert [r.doc_id for r in got] == [1, 2, 3, None]
    assert [len(r.spans) for r in got] == [0, 0, 20_000, 1]
    assert got[0].text is None and got[1].text == "" and got[3].text in got[2].text
    assert pseudonymise(docs.limit(0), SECRET, spans=None).columns == docs.columns


# Made-up secrets and a made-up address.
@pytest.mark.parametrize("size", [33, 64, 65, 300, 5_000, 1_000_000])
def test_secrets_of_any_length_are_replaced_as_a_whole(size):
    own, choice = Pseudonyms(SECRET), random.Random(size)
    text = "".join(choice.choices("0123456789abcdef", k=size))
    new, spans = own.text(f"key {text}.")
    assert [s["length"] for s in spans] == [size] and own.text(new, back=True)[0] == f"key {text}."
    same = "".join("=" if a == b else " " for a, b in zip(text, new[4:]))
    assert max(map(len, same.split()), default=0) < 12 and same.count("=") < size / 16 + 5 * size**0.5


def test_long_mail_names_are_replaced():
    own = Pseudonyms(SECRET)
    text = f"to {'very.long-name' * 400}@example.org today"
    new, spans = own.text(text)
    assert spans[0]["kind"] == "email" and "long" not in new and own.text(new, back=True)[0] == text
