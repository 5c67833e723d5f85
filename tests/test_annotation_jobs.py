"""End-to-end tests for the annotation and mask jobs, from text inputs to output files and reports."""

import json

import pytest

from locusmill.__main__ import main
from locusmill.operators.scores import build_threshold_masks
from tests.support import read_output_lines, write_text_file


def write_tsv(path, *lines):
    return write_text_file(
        path, *(line.replace(" ", "\t").replace("~", " ") for line in lines)
    )


def read_tsv_as_spaced_lines(path):
    assert not any(" " in line for line in read_output_lines(path))
    return [line.replace("\t", " ") for line in read_output_lines(path)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a CLI job with ``out`` as its output directory and returns its report."""

    def run_job(*args):
        main([*map(str, args), "--out", str(tmp_path / "out")])
        return json.loads(capsys.readouterr().out)

    return run_job


@pytest.fixture
def scores(tmp_path):
    rows = [
        ("chr2", 30, "P1", 0.2),
        ("chr2", 100, "P1", 0.34),
        ("chr2", 20, "P1", 0.4),
        ("chr2", 20, "P1", 0.564),
    ]
    rows += [("chr2", 20, "P9", 0.9), ("chr10", 5, "P2", 0.7), ("chrX", 7, "P2", 0.5)]
    lines = [
        f"{chrom} {pos} A G asm {protein} T{protein}.4 M1V {score} class"
        for chrom, pos, protein, score in rows
    ]
    return write_tsv(tmp_path / "scores.tsv.gz", "#~note", "#CHROM POS", *lines)


def test_counts_and_quarantines_malformed_score_lines(spark, run, tmp_path):
    # These lines are intentionally malformed.
    malformed_lines = [
        "chr1 x A G hg38 P1 T1 p 0.9 c",
        "chr1 6 A G hg38 P1 T1 p high c",
        "chr1 7",
    ]
    scores_path = write_tsv(
        tmp_path / "scores.tsv", "chr1 5 A G hg38 P1 T1 p 0.9 c", "", *malformed_lines
    )
    report = run("score-masks", "--scores", scores_path)
    assert (report["annotations"], report["unreadable_score_lines"]) == (1, 3)
    quarantined_rows = spark.read.parquet(f"{tmp_path}/out/unreadable_scores").collect()
    assert sorted(line.replace("\t", " ") for (line,) in quarantined_rows) == sorted(
        malformed_lines
    )


@pytest.mark.parametrize(
    ("option", "line"),
    [
        ("--transcript-map", "TP2.7 GA"),
        (
            "--gtf",
            'chr10 a transcript 1 9 . + . transcript_id~"TP2.7";~gene_name~"GA";',
        ),
    ],
)
def test_builds_score_masks_from_transcripts_with_custom_thresholds(
    run, scores, tmp_path, option, line
):
    report = run(
        "score-masks",
        "--scores",
        scores,
        option,
        write_tsv(tmp_path / "map", line),
        "--thresholds",
        0.7,
        0.6,
        0.7,
    )
    assert read_tsv_as_spaced_lines(tmp_path / "out/bundle/annotations.tsv") == [
        "DRAGEN:chr10:5:A:G GA AM_0p7"
    ]
    assert read_tsv_as_spaced_lines(tmp_path / "out/bundle/masks.tsv") == [
        "M_AM_0p6 AM_0p6,AM_0p7",
        "M_AM_0p7 AM_0p7",
    ]
    assert report["unmapped_keys"] == 2


@pytest.mark.parametrize(
    "thresholds", [[], [0.0], [0.5, 1.0], [float("nan")], [0.5, 0.50000001]]
)
def test_rejects_invalid_thresholds(thresholds):
    with pytest.raises(ValueError, match="thresholds"):
        build_threshold_masks(thresholds, with_loss_of_function=False)


@pytest.mark.parametrize(
    ("scope", "saved"), [("gene", []), ("link", ["chr2 950 1050 FAR cCRE_B"])]
)
def test_builds_intervals_from_per_cell_type_files(run, tmp_path, scope, saved):
    header = "#chr start end name TargetGene Score"
    duplicate_links = ["chr2 1050 1150 e NEAR 0.7"] * 2
    links_a_path = write_tsv(
        tmp_path / "a.tsv.gz",
        header,
        *duplicate_links,
        "chr2 1050 1151 e FAR 0.8",
        "chr2 1 2",
    )
    reordered_header = "Score TargetGene #chr start end"
    links_b_path = write_tsv(
        tmp_path / "b.tsv",
        reordered_header,
        "0.9 FAR chr2 950 1050",
        "1 NEW chr10 5 6",
        "1 . chr2 1 2",
    )
    sites_path = write_tsv(tmp_path / "sites.tsv", "chr2 1000 NEAR", "chr2 1000 FAR")
    options = [
        "--start-sites",
        sites_path,
        "--max-distance",
        100,
        "--min-score",
        0.7,
        "--cap-scope",
        scope,
    ]
    report = run(
        "intervals",
        "--links",
        "A",
        links_a_path,
        "--links",
        "B",
        links_b_path,
        *options,
    )

    near_intervals = ["chr2 1050 1150 NEAR cCRE_A"] * 2
    assert read_tsv_as_spaced_lines(tmp_path / "out/intervals.bed") == [
        "chr10 5 6 NEW cCRE_B",
        *saved,
        *near_intervals,
    ]
    assert (
        report["malformed_links"],
        report["removed_by_cap"],
        report["median_width"],
    ) == (1, 2 - len(saved), 100)


def test_catalog_lists_only_complete_filesets(run, tmp_path):
    stems = {"pvar": ["c1", "c2"], "psam": ["c2", "c1"], "pgen": ["c1"]}
    listings = [
        write_tsv(
            tmp_path / ext,
            *(f"closed d 1 /v1.0/{stem}.{ext} {ext[1]} " for stem in stems[ext]),
        )
        for ext in stems
    ]
    assert run("catalog", "--listings", *listings) == {"filesets": 1}
    assert read_tsv_as_spaced_lines(tmp_path / "out/filesets.tsv") == [
        "c1 /v1.0/c1.pvar /v1.0/c1.psam /v1.0/c1.pgen v s g"
    ]
