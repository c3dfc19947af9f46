"""Test the line filtering rules and compare counts with a reference implementation. All texts are synthetic."""

import re
from collections import Counter

import pytest

from eigentide.llm.quality_rules import clean_lines, clean_and_filter_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

BODY = generate_text(1, 120)
BAD_LINES = {
    "Home | News | Sport | Contact us": "n_navigation_lines",
    "Shop > Garden > Tools.": "n_navigation_lines",
    "Back to top": "n_navigation_lines",
    "https://example.org/page.html": "n_navigation_lines",
    "All rights reserved.": "n_boilerplate_lines",
    "This site uses cookies to serve you better.": "n_boilerplate_lines",
    BODY.split("\n")[0]: "n_boilerplate_lines",
    "words without any sentence mark": "n_punctuation_lines",
    "buy$$$ now### cheap***.": "n_punctuation_lines",
    "WOW!! SO!! GOOD!!": "n_punctuation_lines",
}


def compute_reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return dict(
        n_words=len(words),
        word_chars=sum(map(len, words)),
        n_symbols=len(re.findall("[#*$%&|<>]", text or "")),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=len(repeated_positions),
        base_failed=len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_implementation(spark):
    half_repeated = " ".join([*map(str, range(30)), *"abcdefghijklmno" * 2])
    texts = [
        *EDGE_CASE_TEXTS,
        *BAD_LINES,
        generate_text(2, 700_000),
        generate_text(3, 49),
        generate_text(3, 50),
        "a b\n \na b\n \nb a",
        BODY,
        BODY,
    ]
    texts += [half_repeated, half_repeated + " a"]
    rows = collect_rows(
        clean_lines(
            with_conflicting_columns(
                create_documents_df(spark, texts, [None] * len(texts)),
                "kept",
                "n_words",
            )
        )
    )
    assert [row["text"] for row in rows] == texts
    for row in rows:
        assert row.items() >= compute_reference_counts(row["text"]).items()
        assert not (row["kept"] and row["base_failed"])
    assert [row["clean_text"] for row in rows[:2]] == [None, ""]


def test_each_rule_removes_only_matching_lines(spark):
    rows = collect_rows(
        clean_lines(
            create_documents_df(
                spark, [f"{BODY}\n{line}\n\nThe end." for line in BAD_LINES]
            )
        )
    )
    for row, reason in zip(rows, BAD_LINES.values()):
        assert {name: row[name] for name in BAD_LINES.values() if row[name]} == {
            reason: 1
        }
        assert (row["kept"], row["clean_text"]) == (True, f"{BODY}\n\nThe end.")


def test_drops_heavily_filtered_documents_and_cleans_the_rest(spark):
    menus = "\n".join(
        f"item{number} | other{number} | more{number}" for number in range(60)
    )
    valid_text = (
        f"{BODY}\nIt costs $5 & weighs <2 kg, 10% less. Really?!\nOr more. Unfinished"
    )
    documents_df = with_conflicting_columns(
        create_documents_df(
            spark, [f"{BODY}\n{menus}", f"Sign in\n{BODY}", valid_text, None]
        ),
        "kept",
    )
    cleaned_df = clean_and_filter_documents(documents_df)
    assert cleaned_df.columns == documents_df.columns
    assert [(row["text"], row["kept"]) for row in collect_rows(cleaned_df)] == [
        (BODY, "extra"),
        (valid_text, "extra"),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["", " "]])
def test_empty_null_or_blank_input_returns_no_rows(spark, texts):
    assert clean_and_filter_documents(create_documents_df(spark, texts)).isEmpty()
