import csv
import io
import random
import re
import string
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from citytally.functions import addresses, arrays, csv_fields, names, parsing, text
from citytally.session import session_settings


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each input string to its expected value."""

    def assert_expression(expression, expected: dict):
        df = spark.createDataFrame([(value,) for value in expected], "value string")
        assert dict(df.select("value", expression("value")).collect()) == expected

    return assert_expression


def generate_random_texts(tokens, count, max_tokens, seed=0):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_money_parsing_is_exact_and_strict(check):
    valid = ["10.99", "-0.5", "007", "9" * 16 + ".99"]
    invalid = [
        None,
        "",
        "1.",
        ".5",
        "1.234",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "$4.99",
        "1,204.50",
        "9" * 17,
    ]
    check(
        parsing.money,
        {amount: Decimal(amount) for amount in valid} | dict.fromkeys(invalid),
    )


def test_whole_number_accepts_only_ascii_digits(check):
    invalid = [None, "", "s", "-1", " 12", "1,250", "１２", "1" * 10]
    check(
        parsing.whole_number, {"012": 12, "9" * 9: 999_999_999} | dict.fromkeys(invalid)
    )


def test_is_digits_accepts_unicode_digits(check):
    valid = ["0", "007", "１２", "1" * 40]
    invalid = [None, "", "-1", "1 ", "12\n", "1²", "12A"]
    check(parsing.is_digits, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_date_parsing_rejects_invalid_dates_and_formats(check):
    valid = {"2019-1-5": date(2019, 1, 5), "2020-02-29": date(2020, 2, 29)}
    invalid = [
        "2019-02-29",
        "2019-13-01",
        "0000-01-01",
        "2019",
        "2019-01-05 ",
        "2019-01-05T",
        "19-1-5",
    ]
    check(parsing.hyphenated_date, valid | dict.fromkeys(invalid))
    invalid = ["2019/1/5", "2019-01-05", "2019/02/30", "2019/01/05\n", None]
    check(
        parsing.slashed_date, {"2019/01/05": date(2019, 1, 5)} | dict.fromkeys(invalid)
    )


def test_timestamp_parsing_ignores_session_time_zone(spark, check):
    valid = {
        "2018-05-01 06:27:28-04": datetime(2018, 5, 1, 6, 27, 28),
        "2018-03-11 02:30:00": datetime(2018, 3, 11, 2, 30),
    }
    invalid = [
        "2018-05-01 24:00:00",
        "2018-05-01 23:59:60",
        "2018-05-01T06:27:28",
        "2018-05-01",
        "",
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(parsing.clock_time, valid | dict.fromkeys(invalid))
        midnight = F.expr("TIMESTAMP_NTZ'2018-03-11'")
        check(
            lambda value: parsing.seconds_between(midnight, parsing.clock_time(value)),
            {"2018-03-11 04:00:00": 4 * 3600},
        )


def test_street_names(check):
    expected = {
        " elm \t st\xa0": "ELM ST",
        "sé\u2003pl": "SÉ PL",
        " \xa0": "",
        None: "",
    }
    check(addresses.street_name, expected)


def test_house_numbers(check):
    valid = ["7", "10-05", "1-2-3", "9" * 18, "-".join("1" * 20_000)]
    invalid = ["", "-", "1-", "-1", "1--2", "12A", " 1", "1\n", "１２", "9" * 19]
    check(
        addresses.is_house_number,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    check(addresses.house_parts, {"10-05": [10, 5], "007": [7]})


def test_tokenizers_match_python(check):
    lines = generate_random_texts([*"aÉ1_'-. \t\xa0\x1c\u2003\u200b²", "𝄞"], 500, 12)
    tokenize_fns = {name: tokenizer.cut for name, tokenizer in text.TOKENIZERS.items()}
    check(tokenize_fns["whitespace"], {line: line.split() for line in lines})
    check(tokenize_fns["regex"], {line: re.findall(r"[\w']+", line) for line in lines})
    check(
        tokenize_fns["space"],
        {line: list(filter(None, line.split(" "))) for line in lines},
    )
    check(text.strip, {line: line.strip() for line in lines})


@pytest.mark.parametrize("number", [1, 2, 3])
def test_split_part_literal_matches_python_with_overlapping_separators(check, number):
    lines = generate_random_texts([" ", " :", "é"], 500, 9)
    expected = {line: [*line.split(" : "), "", ""][number - 1] for line in lines}
    check(lambda value: text.split_part_literal(value, " : ", number), expected)


def extract_reference_keywords(document, keep_trailing):
    def is_stopword(word):
        return word.lower() in text.STOPWORDS

    for sentence in document.split("."):
        words = re.findall(r"\w+", sentence)
        for _, run in groupby(
            words, lambda word: is_stopword(word) or word[0].isupper()
        ):
            run = list(run)
            positions = [
                i for i, w in enumerate(run) if w[0].isupper() and not is_stopword(w)
            ]
            phrase = (
                run[positions[0] : None if keep_trailing else positions[-1] + 1]
                if positions
                else []
            )
            if len(phrase) > 1:
                yield " ".join(phrase)


@pytest.mark.parametrize("keep", [False, True])
def test_capitalised_spans_match_reference_implementation(check, keep):
    tokens = [
        "Bank",
        "Éva",
        "the",
        "OF",
        "In",
        "Inn",
        "went",
        "7",
        "_",
        *" " * 8,
        ", ",
        ".",
        "\n",
    ]
    documents = generate_random_texts(tokens, 2000, 25) + [
        "LOUD " * 30_000,
        "Bank " + "of " * 30_000,
    ]
    check(
        lambda value: F.transform(
            text.capitalised_spans(value, keep_trailing_stopwords=keep), text.words_only
        ),
        {
            document: list(extract_reference_keywords(document, keep))
            for document in documents
        },
    )


def test_non_bmp_letters_are_word_characters(check):
    check(text.capitalised_spans, {"𐐨Bank Nova": [], "𐐀ank Nova": ["𐐀ank Nova"]})


def test_display_names(check):
    local_parts = generate_random_texts([*"aBé.'- ", "\t", "\xa0"], 1000, 8) + [
        "ilo.r.d'orl"
    ]
    check(
        lambda value: names.display_name(value, "corp.example"),
        {
            f"{p}@corp.example": " ".join(string.capwords(x) for x in p.split("."))
            for p in local_parts
        },
    )


def csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_fields_round_trip_through_csv_writer(check, quoting):
    records = list(
        zip(*(generate_random_texts('a," \\', 500, 4, seed) for seed in range(3)))
    )
    lines = {csv_line(record, quoting): list(record) for record in records}
    check(
        lambda line: F.array(*(csv_fields.field_at(line, i) for i in range(3))), lines
    )
    check(lambda line: csv_fields.has_field_count(line, 3), dict.fromkeys(lines, True))
    check(csv_fields.field_count, dict.fromkeys(lines, 3))


def test_malformed_lines_fail_field_count_check(check):
    # These lines are intentionally malformed.
    malformed = ["", "a,b", "a,b,c,d", 'a,b,"c', 'a,"b"x,c', 'a,b"b,c', '"a,b",c']
    expected = dict.fromkeys(malformed, False) | {
        ",,": True,
        'a,"' + 'x""' * 50_000 + '",c': True,
    }
    check(lambda line: csv_fields.has_field_count(line, 3), expected)


def test_characters_are_code_points(check):
    check(arrays.characters, {"a𝄞é": ["a", "𝄞", "é"], "": [], None: None})


@pytest.mark.parametrize("searched_keys", [-1, 2, 64])
def test_exclude_by_keys_preserves_order_and_duplicates(
    check, monkeypatch, searched_keys
):
    def difference(value):
        left, right = (arrays.characters(F.split(value, "/")[side]) for side in (0, 1))
        keys = (F.transform(side, lambda item: F.lower(item)) for side in (left, right))
        return arrays.exclude_by_keys(left, *keys)

    monkeypatch.setattr(arrays, "_MAX_SEARCHED_KEYS", searched_keys)
    pairs = zip(
        generate_random_texts("abcABCd", 500, 9, seed=1),
        generate_random_texts("abcABCd", 500, 3, seed=2),
    )
    check(
        difference,
        {f"{a}/{b}": [x for x in a if x.lower() not in b.lower()] for a, b in pairs},
    )
