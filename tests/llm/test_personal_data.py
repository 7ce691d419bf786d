"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic."""

import random
import re

import pytest

from fieldhouse.llm import reports
from fieldhouse.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    write_table,
)
from tests.support import assert_rows_equal

MASKING_CASES = {
    "﻿🙂 ann@example.com, é 10.0.0.255.": "﻿🙂 <EMAIL>, é <IP>.",
    "4111 1111 1111 1111 or +49 (30) 123-4567": "<CARD> or <PHONE>",
    "4111111111111111 5500005555555559": "<CARD> <CARD>",
    "+1 (202) 555-0143 192.168.100.200": "<PHONE> <IP>",
    "GB82 WEST 1234 5698 7654 32, DE89370400440532013000": "<IBAN>, <IBAN>",
    "IBAN BE68 5390 0754 7034 BIC GKCCBEBB": "IBAN <IBAN> BIC GKCCBEBB",
    "IBAN ES91 2100 0418 4502 0005 1332 EUR": "IBAN <IBAN> EUR",
    "BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332": "<IBAN> <IBAN>",
    "card 3782 822463 10005 12/25": "card <CARD> 12/25",
    "SSN: 078-05-1120": "SSN: <SSN>",
    "Call 030 1234 5678": "Call <PHONE>",
    'api_key = "abc123abc123abc123abc123"': 'api_key = "<SECRET>"',
    "10.0.0.1@example.com": "<EMAIL>",
}
NON_PII_TEXTS = (
    *EDGE_CASE_TEXTS,
    "4111111111111112 and 10.0.0.256 and +1 234",
    "DE88370400440532013000",
    "part 078-05-1120 of 030 1234 5678",
    "sum = abc123abc123abc123abc123",
    "call about order 030 1234 5678",
)


def test_report_matches_brute_force(spark, tmp_path, corpus_texts):
    fragments = "a _ @ . . - + ( ) 0 1 25 256 007 é 🙂 a@b.c 1.2.3.4 4111111111111111 +123456789"
    rng, fragments = random.Random(0), [*fragments.split(), " ", "\n"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)
    ]
    texts = dict(
        enumerate(
            [
                *corpus_texts.values(),
                *MASKING_CASES,
                *NON_PII_TEXTS,
                "build 1.2.3.4",
                *random_texts,
            ]
        )
    )
    write_table(tmp_path, "documents", texts.items(), DOCUMENTS_SCHEMA)
    result_df = reports.personal_data(spark, str(tmp_path)).drop("spans")
    assert_rows_equal(result_df, plain.personal_data(texts))


def test_report_lists_exactly_the_injected_spans(spark, tmp_path):
    rng = random.Random(0)

    def random_digits(count):
        return "".join(rng.choices("12345", k=count))

    def generate_candidate():
        """Return (prefix, value, kind); kind is falsy unless checksum or context confirms it."""
        is_valid = rng.random() < 0.6
        if rng.random() < 0.5:
            number = f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}"
            return "ssn " if is_valid else "part ", number, "ssn" if is_valid else None
        account = "".join(f"X{random_digits(3)}" for _ in range(rng.randint(3, 6)))
        checksum = (
            98 - int("".join(str(int(char, 36)) for char in f"{account}MT00")) % 97
        )
        iban = f"MT{checksum if is_valid else checksum - 1:02}{account}"
        return (
            "",
            " ".join(re.findall("....", iban)) if is_valid else iban,
            is_valid and "iban",
        )

    texts, expected = [], []
    for _ in range(200):
        text, spans = "", []
        for prefix, value, kind in (
            generate_candidate() for _ in range(rng.randint(0, 4))
        ):
            text += f"{'é🙂 ' * 20}{prefix}"
            spans += [f"{kind}:{len(text)}:{len(text) + len(value)}"] if kind else []
            text += f"{value} and so on. "
        texts.append(text)
        expected.append(",".join(spans))
    write_table(tmp_path, "documents", enumerate(texts), DOCUMENTS_SCHEMA)
    result_df = reports.personal_data(spark, str(tmp_path))
    assert_rows_equal(result_df.select("doc_id", "spans"), enumerate(expected))


def test_masks_only_confirmed_spans(spark):
    texts = [*MASKING_CASES, *NON_PII_TEXTS]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[1])])
    masked_df = mask_personal_data(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [
        (row.doc_id, MASKING_CASES.get(row.text, row.text)) for row in docs_df.collect()
    ]
    assert_rows_equal(masked_df.select("doc_id", "text"), expected)


def test_context_adjusts_confidence_score(spark):
    texts = ["at 10.1.2.3", "from IP 10.1.2.3", "version 10.1.2.3"]
    spans = collect_by_id(
        find_personal_data(documents(spark, enumerate(texts))), "spans"
    )
    assert [spans[doc_id][0].score for doc_id in range(3)] == pytest.approx(
        [0.7, 0.95, 0.5]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "é a@b.c " * 20_000,
    ]
    masked_texts = collect_by_id(
        mask_personal_data(documents(spark, enumerate(texts))), "text"
    )
    assert masked_texts == {
        0: texts[0],
        1: texts[1],
        2: "<EMAIL>",
        3: "é <EMAIL> " * 20_000,
    }


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).isEmpty()
