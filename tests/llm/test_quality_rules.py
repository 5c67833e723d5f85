import random
import re
from collections import Counter

from locusmill.llm.quality_rules import QualityRules, apply_quality_rules
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import get_query_plan

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_signals(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b#\n", "a ", " \n"], k=rng.randint(0, 60)))
        for _ in range(100)
    ]
    texts += [" ".join(n_words * "a") for n_words in (7, 8, 9, 19, 20)]
    texts += [
        f"{generate_text(0, 15)} {generate_text(1, n_words)} {generate_text(0, 15)}"
        for n_words in (69, 70)
    ]
    texts += [*EDGE_CASE_TEXTS, *LONG_TEXTS, "again and again\n" * 20_000]
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    ]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            create_df(spark, rows, DOCUMENT_SCHEMA), "n_words", "_boilerplate"
        )
    )
    assert collect_sorted_rows(
        result_df, "doc_id", *SIGNAL_COLUMNS, "_boilerplate"
    ) == sort_rows(
        (doc_id, *brute_force_signals(text), "mine") for doc_id, text, _ in rows
    )
    assert not re.search("Python|Arrow", get_query_plan(result_df))


def test_removes_per_host_boilerplate_and_rejects_mostly_boilerplate_documents(
    any_spark,
):
    menu = generate_text("menu", 200)
    unique_texts = [generate_text(seed, 60) for seed in range(40)]
    # Each case is (text, host, expected clean_text, expected kept flag).
    cases = [
        (
            f" Page {10 + n} FOOTER\n\n{unique_texts[n]}\n{menu}",
            "a",
            f"\n{unique_texts[n]}",
            True,
        )
        for n in range(3)
    ]
    cases += [
        (
            f"page 77 footer\n{menu}\n{generate_text(99, 25)}",
            "a",
            generate_text(99, 25),
            False,
        ),
        (menu, "a", "", False),
    ]
    cases += [
        (f"{unique_texts[n]}\n{menu}", None, unique_texts[n], True) for n in range(4)
    ]
    within_count_limit = [(f"{unique_texts[n]}\n{menu}", "b") for n in range(3)]
    duplicates = 9 * [(menu, "c")]
    within_percent_limit = [
        (f"{unique_texts[n]}\n{menu}" if n < 4 else unique_texts[n], "d")
        for n in range(40)
    ]
    cases += [
        (text, host, text, True)
        for text, host in within_count_limit + duplicates + within_percent_limit
    ]
    cases += [(None, "a", None, False), ("too short", "a", "too short", False)]

    rows = [(i % 50 or None, text, host) for i, (text, host, *_) in enumerate(cases)]
    rules = QualityRules(max_line_documents=3, max_line_percent=10)
    result_df = apply_quality_rules(
        with_conflicting_columns(
            create_df(any_spark, rows, DOCUMENT_SCHEMA), "host", "kept"
        ),
        rules,
    )
    assert collect_sorted_rows(
        result_df, "text", "source", "clean_text", "kept"
    ) == sort_rows(cases)


def test_handles_empty_input(spark):
    assert apply_quality_rules(create_df(spark, [], DOCUMENT_SCHEMA)).collect() == []
