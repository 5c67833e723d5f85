import random
from collections import defaultdict

from locusmill.llm.line_dedup import drop_repeated_lines
from tests.llm.texts import (
    LONG_TEXTS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def brute_force_line_dedup(rows):
    def normalise(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), text and "\n".join(
            retained_lines
        )


def test_line_dedup_matches_brute_force(any_spark):
    rng = random.Random(0)
    boilerplate = generate_text("common", 12)
    lines = [
        boilerplate,
        f" \t{boilerplate.upper()}\r",
        "é" * 40,
        "É" * 40,
        "é" * 39,
        f"\u00a0{boilerplate}",
        "",
        "short",
    ]
    lines = 4 * lines + [generate_text(seed, 10) for seed in range(40)]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    rows = list(
        enumerate([f"{boilerplate}\n" * 30_000, *texts, *EDGE_CASE_TEXTS, *LONG_TEXTS])
    )
    rows += [
        (None, f"{boilerplate}\nno id"),
        (3, f"same id\n{boilerplate}"),
        *5 * [(90, generate_text("repeated row", 12))],
    ]
    documents_df = with_conflicting_columns(
        create_df(any_spark, rows), "document", "_document", "_dropped", "n_lines"
    )
    deduped_df = drop_repeated_lines(documents_df)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_lines", "n_dropped", "clean_text"
    ) == sort_rows(brute_force_line_dedup(rows))
    assert deduped_df.columns == [*documents_df.columns, "n_dropped", "clean_text"]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_df(spark, [])).collect() == []
