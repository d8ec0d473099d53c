from __future__ import annotations

import random
import re
from datetime import datetime

import pytest

from aftercare.functions.parsing import as_id, as_label, as_number, as_time, as_whole
from aftercare.session import create_local_df
from tests.comparison import collect_sorted_rows

UNPARSEABLE_VALUES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "n/a",
        "12,5",
        ">100",
        "NaN",
        "Infinity",
        "12d",
        "0x10",
        "1 2",
        "١٢",
        ".",
    ]
)


def read(spark, parser, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_sorted_rows(df.withColumn("value", parser("text"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parsing_is_independent_of_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    expected = {
        "7": 7,
        " -1.50 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1E3": 1000,
        "1e999": None,
        "\t1": None,
        "1\n": None,
    }
    expected |= {"9" * 40: 1e40, "9" * 400: None, **UNPARSEABLE_VALUES}
    assert read(session, as_number, expected) == expected


def test_integer_parsing_truncates_toward_zero_and_returns_null_on_overflow(spark):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        " +007 ": 7,
        "-.9": 0,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    expected |= {"1e1": None, **UNPARSEABLE_VALUES}
    assert read(spark, as_whole, expected) == expected


def test_id_parsing_preserves_64_bit_precision(spark):
    expected = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**53 + 1}.0": 2**53 + 1,
        " 5 ": 5,
        str(2**63): None,
        **UNPARSEABLE_VALUES,
    }
    assert read(spark, as_id, expected) == expected


def test_label_parsing_trims_spaces_and_uppercases(spark):
    expected = {
        " Home health  care ": "HOME HEALTH  CARE",
        "": None,
        "  ": None,
        None: None,
        "\tsnf": "\tSNF",
    }
    assert read(spark, as_label, expected) == expected


def reference_parse_timestamp(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text.strip(" "), re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def test_timestamp_parsing_matches_reference_on_fuzzed_input(spark):
    # Fuzz synthetic timestamps by replacing, inserting and deleting characters.
    seed_texts = [
        "2154-02-28 10:15:00",
        "2156-02-29T23:59:59",
        "2154-02-30 10:15:00",
        " 2154-12-01 ",
        "0001-01-01 00:00:00",
        "2154-01-01 24:00:00",
        "2154-01-01 23:59:60",
        "2154-1-1 1:1:1+1:00",
        "21540-1-01 10:15:00",
        "0000-01-01",
    ]
    rng, texts = random.Random(1), set(seed_texts)
    while len(texts) < 30_000:
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            replacement = rng.choice(["", *"019 -:+.TZ\t"])
            text = text[:position] + replacement + text[position + rng.randint(0, 1) :]
        texts.add(text)
    assert read(spark, as_time, texts) == {
        text: reference_parse_timestamp(text) for text in texts
    }
