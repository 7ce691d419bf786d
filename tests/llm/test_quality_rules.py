"""Tests for text quality metrics and boilerplate line removal."""

import random
import re
from collections import defaultdict

from fieldhouse.llm import reports
from fieldhouse.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm import plain
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_table,
)
from tests.support import assert_rows_equal


def test_report_matches_brute_force(spark, tmp_path, corpus_texts):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("aab#é🙂   \n\r", k=n)) for n in range(400)]
    texts = [
        *corpus_texts.values(),
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ho " * 50_000,
        generate_text(0, 100_000),
    ]
    texts = dict(enumerate(texts))
    write_table(tmp_path, "documents", texts.items(), DOCUMENTS_SCHEMA)
    result_df = reports.quality_verdicts(spark, str(tmp_path))
    assert_rows_equal(result_df.select(result_df.columns[:7]), plain.text_counts(texts))
    assert result_df.filter("kept AND base_failed").isEmpty()


def test_removes_host_boilerplate_and_rejects_documents_left_too_short(spark):
    footer, cases = generate_text("footer", 40), []
    for n in range(6):
        body = f"{generate_text(n, 99)}\n"
        dated_footer = f"{footer.upper() if n % 2 else footer}  {1990 + n}"
        cases.append(
            (n, "large", f"{dated_footer}\n{body}\n{dated_footer}", body, 2, True)
        )
    cases.append(
        (
            6,
            "large",
            f"{generate_text(6, 15)}\n{footer} 7",
            generate_text(6, 15),
            1,
            False,
        )
    )
    cases += [
        (n, "large", generate_text(n, 60), generate_text(n, 60), 0, True)
        for n in range(10, 40)
    ]
    cases += [
        (n, "large", generate_text("copy", 60), generate_text("copy", 60), 0, True)
        for n in range(40, 50)
    ]
    cases += [
        (n, None, f"{generate_text(n, 60)}\nShare", generate_text(n, 60), 1, True)
        for n in (50, 51, None)
    ]
    cases += [
        (0, "other", cases[0][2], cases[0][2], 0, True),
        (61, "other", None, "", 0, False),
    ]
    cases.append(cases[0])
    docs_df = documents(spark, [(n, text, None, host) for n, host, text, *_ in cases])
    result_df = apply_quality_rules(
        docs_df, limits=QualityThresholds(max_line_documents=5)
    )
    expected = [(n, *outcome) for n, _, _, *outcome in cases]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_removed_lines", "kept"), expected
    )


def test_verdicts_match_brute_force_line_counts(spark):
    def normalize_line(line):
        return " ".join(re.sub("[0-9]+", "0", line.lower()).split())

    rng, rows = random.Random(0), []
    for doc_id in range(300):
        shared_line_ids = [int(rng.expovariate(0.15)) for _ in range(rng.randint(0, 4))]
        lines = [
            f"{generate_text(-n - 1, 20)}  {rng.randrange(99)}" for n in shared_line_ids
        ]
        lines += [generate_text(doc_id % 280, 5 + doc_id % 70), rng.choice(["", " "])]
        host = rng.choices(["large", "small", None], [20, 2, 1])[0]
        rows.append((doc_id, "\n".join(rng.sample(lines, len(lines))), None, host))
    texts_by_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, _, host in rows:
        texts_by_host[host].add(text)
        for line in filter(str.strip, text.split("\n")):
            texts_by_line[host, normalize_line(line)].add(text)
    expected = []
    text_counts = plain.text_counts({row[0]: row[1] for row in rows})
    for (doc_id, text, _, host), (_, n_words, *_, failed) in zip(
        rows, text_counts, strict=True
    ):
        max_docs = min(20, max(2, 0.3 * len(texts_by_host[host])))
        cleaned = "\n".join(
            line
            for line in text.split("\n")
            if len(texts_by_line[host, normalize_line(line)]) <= max_docs
        )
        expected.append(
            (
                doc_id,
                cleaned,
                not failed and len(cleaned.split()) >= max(25, n_words / 2),
            )
        )
    result_df = apply_quality_rules(documents(spark, rows))
    assert not result_df.filter("NOT kept AND NOT base_failed").isEmpty()
    assert_rows_equal(result_df.select("doc_id", "text", "kept"), expected)


def test_handles_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
