"""Checks for queries with no SQL equivalent, comparing their output with the dense reference study or exact counts."""

import numpy as np
import pandas as pd
from numpy.testing import assert_allclose

from locusmill.queries import (
    annotation,
    annotation_sql,
    cohort,
    cohort_sql,
    gene_tests,
    gene_tests_sql,
    genotypes,
    genotypes_sql,
    results,
    results_sql,
)
from tests.dense_study import (
    BINARY,
    CHROMOSOMES,
    NULL_TEST_RESULT,
    QUANTITATIVE,
    RHOS,
    DenseStudy,
    cauchy,
    collapse_dosages,
)
from tests.support import assert_same_rows

CHECKS = {}
GENE = ["phenotype", "gene", "chrom"]
MASK = ["phenotype", "gene", "chrom", "mask_name"]
# Absolute and relative tolerances on -log10 p for each approximate test.
KERNEL_TOLERANCE = {"atol": 0.05, "rtol": 0.05}
SKATO_TOLERANCE = {"atol": 0.05, "rtol": 0.1}
SBAT_TOLERANCE = {"atol": 0.1, "rtol": 0.05}


def register_check(query):
    return lambda check: CHECKS.setdefault(query, check)


def register_expected_rows(query):
    """Register a function that returns the query's expected rows. Extra expected columns are ignored."""
    return lambda build_expected: CHECKS.setdefault(
        query, lambda rows, dense: assert_close(rows, build_expected(dense))
    )


def assert_close(rows, expected):
    assert len(rows)
    assert_same_rows(
        rows, expected[list(rows.columns)].reset_index(drop=True), rtol=1e-7, atol=1e-8
    )


def join_expected(rows, expected, keys):
    assert len(rows) == len(expected) > 0
    joined = expected.merge(
        rows.add_prefix("got_"), left_on=keys, right_on=[f"got_{key}" for key in keys]
    )
    assert len(joined) == len(rows)
    return joined


def assert_near_simulation(actual, simulated, tolerance):
    assert np.isfinite(actual).all() and (actual >= 0).all()
    assert_allclose(actual, simulated, **tolerance)


register_expected_rows(cohort.rank_inverse_normal)(
    lambda dense: dense.per_sample(
        QUANTITATIVE, lambda t: {"raw_value": t.raw, "avg_rank": t.ranks, "z": t.y}
    )
)
register_expected_rows(cohort.trait_residuals)(
    lambda dense: dense.per_sample(
        QUANTITATIVE + BINARY,
        lambda t: {
            "residual": t.residual,
            "scale": t.scale,
            "scaled": t.residual / t.scale,
        },
    )
)
register_expected_rows(genotypes.ld_pruning)(lambda dense: dense.pruned_markers())


@register_check(genotypes.ancestry_components)
def components_span_the_leading_eigenvalues(rows, dense):
    z = dense.standardised_array()
    scores = rows.pivot(index="sample_idx", columns="component", values="score")
    assert list(scores.index) == list(z.index) and list(scores.columns) == list(
        range(1, 11)
    )
    assert_allclose(
        (scores**2).sum(), np.linalg.eigvalsh(z.T @ z)[::-1][:10], rtol=0.005
    )
    assert_allclose(scores.corr(), np.eye(10), atol=1e-6)
    loadings = np.linalg.lstsq(z, scores)[0]
    assert_allclose(z @ loadings, scores, atol=1e-6)
    assert_allclose(loadings.T @ loadings, np.eye(10), atol=1e-6)


def build_expected_penalties(dense, traits, loss_column):
    rows = [
        (
            name,
            fit.h,
            fit.parts.shape[1],
            fit.penalty,
            fit.loss,
            fit is dense.stack(name)[1],
        )
        for name in traits
        for fit in dense.stack(name)[0]
    ]
    return pd.DataFrame(
        rows,
        columns=["phenotype", "h", "n_predictors", "penalty", loss_column, "chosen"],
    )


def loco(dense, traits):
    return pd.concat(
        pd.DataFrame(
            {"sample_idx": dense.trait(name).raw.index, "loco": dense.loco(name, chrom)}
        ).assign(phenotype=name, chrom=chrom)
        for name in traits
        for chrom in CHROMOSOMES
    )


@register_expected_rows(genotypes.fileset_audit)
def audited_filesets(dense):
    known_ids = set(dense.sql(cohort_sql.REPAIRED_SAMPLE_SHEET).iid)
    rows = []
    for name, files in dense.filesets.items():
        rows.append({"fileset": name, "status": dense.fileset_status(name)})
        if "pvar" in files:
            rows[-1]["n_variants"] = len(files["pvar"])
        if "psam" in files:
            ids = {fields[0] for fields in files["psam"]}
            n_lines = len(files["psam"])
            in_fileset = dense.cohort.iid.isin(ids)
            rows[-1] |= {
                "n_samples": n_lines,
                "n_repeated": n_lines - len(ids),
                "n_unknown": len(ids - known_ids),
            }
            rows[-1] |= {
                "n_analysed": in_fileset.sum(),
                "n_absent": (~in_fileset).sum(),
            }
    return pd.DataFrame(rows)


@register_expected_rows(gene_tests.burden_drivers)
def burdens_rebuilt_without_each_member(dense):
    keys = ["gene", "chrom", "mask_name", "aaf_bin"]
    rows = []
    members = dense.members(QUANTITATIVE, False).groupby(keys)
    burdens = dense.burdens(QUANTITATIVE, polygenic=True)
    for _, full_burden in burdens[
        (burdens.log10p > -np.log10(0.05)) & (burdens.n_variants > 1)
    ].iterrows():
        variants = members.get_group(tuple(full_burden[keys])).variant_idx
        dosages = dense.dosages(variants)
        labels = full_burden[[*keys, "n_variants"]].to_dict()
        for i, variant in enumerate(variants):
            result = dense.test(
                full_burden.phenotype,
                full_burden.chrom,
                collapse_dosages(np.delete(dosages, i, axis=0)),
            )
            overrides = NULL_TEST_RESULT if result["mac"] < 5 else {}
            rows.append(
                result
                | overrides
                | labels
                | {"variant_idx": variant, "full_log10p": full_burden.log10p, "g": None}
            )
    return pd.DataFrame(rows)


register_expected_rows(gene_tests.burden_test_quantitative)(
    lambda dense: dense.burdens(QUANTITATIVE)
)
register_expected_rows(gene_tests.burden_test_additive)(
    lambda dense: dense.burdens(QUANTITATIVE, how="sum")
)
register_expected_rows(gene_tests.burden_test_binary)(
    lambda dense: dense.burdens(BINARY)
)
register_expected_rows(gene_tests.burden_cauchy_test)(
    lambda dense: dense.genes(QUANTITATIVE).eval("log10p = burden_log10p")
)
register_expected_rows(gene_tests.set_scores)(
    lambda dense: dense.kernel_sets(QUANTITATIVE)
)
register_expected_rows(gene_tests.set_scores_binary)(
    lambda dense: dense.kernel_sets(BINARY)
)
register_expected_rows(gene_tests.acatv_test)(
    lambda dense: dense.kernel_sets(QUANTITATIVE).eval("log10p = acatv_log10p")
)


@register_check(gene_tests.set_kernel_tests)
def kernel_tails_are_near_the_exact_ones(rows, dense):
    sets = dense.kernel_sets(QUANTITATIVE)
    expected = (
        sets.assign(rho=[RHOS] * len(sets))
        .explode(["rho", "q_rho", "kernel_log10p"])
        .infer_objects()
    )
    joined = join_expected(rows, expected, [*MASK, "rho"])
    assert_allclose(joined.got_q_rho, joined.q_rho, rtol=1e-7)
    assert_allclose(joined.got_log10p, joined.kernel_log10p, **KERNEL_TOLERANCE)


@register_check(gene_tests.skato_test)
def optimal_tails_are_near_simulation(rows, dense):
    joined = join_expected(rows, dense.kernel_sets(QUANTITATIVE), [*MASK, "n_columns"])
    assert_allclose(
        joined.got_best_log10p, joined.kernel_log10p.map(max), **KERNEL_TOLERANCE
    )
    assert_near_simulation(
        joined.got_log10p, joined.apply(dense.simulated_skato, axis=1), SKATO_TOLERANCE
    )
    assert (rows.best_log10p - rows.log10p).between(0, np.log10(8) + 1e-12).all()
    assert (rows.best_log10p == rows.log10p)[rows.n_columns == 1].all()


@register_check(gene_tests.acato_test)
def acato_combines_its_nine_tests(rows, dense):
    joined = join_expected(rows, dense.kernel_sets(QUANTITATIVE), MASK)
    assert_allclose(joined.got_acatv_log10p, joined.acatv_log10p, rtol=1e-7)
    assert_allclose(
        np.stack(joined.got_kernel_log10p),
        np.stack(joined.kernel_log10p),
        **KERNEL_TOLERANCE,
    )
    combined = [
        cauchy([row.acatv_log10p, *row.kernel_log10p]) for row in rows.itertuples()
    ]
    assert_allclose(rows.log10p, combined, atol=1e-9)


@register_check(gene_tests.same_sign_burden_test)
def same_sign_tails_are_near_simulation(rows, dense):
    expected = dense.genes(QUANTITATIVE)
    assert_close(rows.drop(columns="log10p"), expected)
    joined = join_expected(rows, expected, GENE)
    assert_near_simulation(
        joined.got_log10p, joined.apply(dense.simulated_sbat, axis=1), SBAT_TOLERANCE
    )


@register_check(gene_tests.gene_omnibus_test)
def omnibus_combines_its_four_tests(rows, dense):
    sets = dense.kernel_sets(QUANTITATIVE)
    sets = sets.assign(skato_log10p=sets.apply(dense.simulated_skato, axis=1))
    combined_by_gene = (
        sets.groupby(GENE)[["acatv_log10p", "skato_log10p"]].agg(cauchy).reset_index()
    )
    expected = dense.genes(QUANTITATIVE).merge(combined_by_gene, how="left")
    assert_close(rows[[*GENE, "burden_log10p", "acatv_log10p"]], expected)
    joined = join_expected(rows, expected, GENE)
    assert_near_simulation(
        joined.got_sbat_log10p,
        joined.apply(dense.simulated_sbat, axis=1),
        SBAT_TOLERANCE,
    )
    assert_near_simulation(
        joined.got_skato_log10p.fillna(0),
        joined.skato_log10p.fillna(0),
        SKATO_TOLERANCE,
    )
    components = rows[["burden_log10p", "sbat_log10p", "acatv_log10p", "skato_log10p"]]
    assert_allclose(
        rows.log10p,
        components.apply(lambda row: cauchy(row.dropna()), axis=1),
        atol=1e-9,
    )


def check_gene_study(rows, dense, traits, regulatory):
    gene_starts = dense.sql(
        annotation_sql.REGULATORY_SETS if regulatory else annotation_sql.CODING_SETS
    )
    gene_starts = gene_starts.assign(
        chrom=gene_starts.chrom.str.removeprefix("chr"), pos=gene_starts.start_pos
    )

    def add_result_keys(df, get_suffix):
        df = df.merge(gene_starts, on=["gene", "chrom"])
        return df.assign(chrom="chr" + df.chrom, id=df.gene + get_suffix(df))

    keys = ["phenotype", "chrom", "pos", "id"]
    burdens = add_result_keys(
        dense.burdens(traits, True, regulatory),
        lambda df: "." + df.mask_name + "." + df.aaf_bin,
    )
    assert_close(
        rows[rows.test == "ADD"][
            [*keys, "a1freq", "n", "beta", "se", "chisq", "log10p"]
        ],
        burdens,
    )

    other_tests = rows[rows.test != "ADD"]
    assert other_tests[["a1freq", "beta", "se", "chisq"]].isna().all(axis=None)
    assert (
        other_tests.n
        == other_tests.phenotype.map(lambda name: len(dense.trait(name).y))
    ).all()
    wide = other_tests.pivot(index=keys, columns="test", values="log10p").reset_index()

    sets = add_result_keys(
        dense.kernel_sets(traits, True, regulatory),
        lambda df: "." + df.mask_name + ".0.01",
    )
    masks = join_expected(wide.dropna(subset="ADD-SKAT"), sets, keys)
    assert_allclose(masks["got_ADD-ACATV"], masks.acatv_log10p, rtol=1e-6, atol=1e-8)
    assert_allclose(
        masks["got_ADD-SKAT"], masks.kernel_log10p.str[0], **KERNEL_TOLERANCE
    )
    assert_near_simulation(
        masks["got_ADD-SKATO"],
        masks.apply(dense.simulated_skato, axis=1),
        SKATO_TOLERANCE,
    )
    acato = [
        cauchy([row.acatv_log10p, *row.kernel_log10p]) for row in masks.itertuples()
    ]
    assert_allclose(masks["got_ADD-ACATO"], acato, **KERNEL_TOLERANCE)

    combined_by_gene = masks.groupby(GENE).agg(
        acatv=("got_ADD-ACATV", cauchy), skato=("got_ADD-SKATO", cauchy)
    )
    genes = join_expected(
        wide.dropna(subset="GENE_P"),
        add_result_keys(dense.genes(traits, True, regulatory), lambda df: ""),
        keys,
    )
    assert_allclose(
        genes["got_ADD-BURDEN-ACAT"], genes.burden_log10p, rtol=1e-6, atol=1e-8
    )
    assert_near_simulation(
        genes["got_ADD-BURDEN-SBAT"],
        genes.apply(dense.simulated_sbat, axis=1),
        SBAT_TOLERANCE,
    )
    components = genes.join(combined_by_gene, GENE)[
        ["burden_log10p", "got_ADD-BURDEN-SBAT", "acatv", "skato"]
    ]
    assert_allclose(
        genes.got_GENE_P,
        components.apply(lambda row: cauchy(row.dropna()), axis=1),
        atol=1e-6,
    )


register_check(gene_tests.gene_study_quantitative)(
    lambda rows, dense: check_gene_study(rows, dense, QUANTITATIVE, False)
)
register_check(gene_tests.gene_study_binary)(
    lambda rows, dense: check_gene_study(rows, dense, BINARY, False)
)
register_check(gene_tests.regulatory_gene_study)(
    lambda rows, dense: check_gene_study(rows, dense, QUANTITATIVE, True)
)
register_check(gene_tests.regulatory_gene_study_binary)(
    lambda rows, dense: check_gene_study(rows, dense, BINARY, True)
)


@register_check(gene_tests.gene_study_additive)
def only_the_chosen_bins_and_tests_are_reported(rows, dense):
    def add_result_keys(df, suffix):
        return df.assign(chrom="chr" + df.chrom, id=df.gene + suffix)

    study = DenseStudy(dense.data_dir, coding_members=gene_tests_sql.ADDITIVE_MEMBERS)
    by_test = dict(list(rows.groupby("test")))
    keys = ["phenotype", "chrom", "id"]
    assert set(by_test) == {"ADD", "ADD-BURDEN-ACAT", "ADD-SKATO", "ADD-ACATV"}
    burdens = study.burdens(BINARY, True, False, "sum").query("aaf_bin != '0.01'")
    expected = add_result_keys(burdens, "." + burdens.mask_name + "." + burdens.aaf_bin)
    assert_close(
        by_test["ADD"][[*keys, "a1freq", "n", "beta", "se", "chisq", "log10p"]],
        expected,
    )
    combined = (
        burdens.dropna(subset="log10p").groupby(GENE).log10p.agg(cauchy).reset_index()
    )
    assert_close(
        by_test["ADD-BURDEN-ACAT"][[*keys, "log10p"]], add_result_keys(combined, "")
    )

    sets = study.kernel_sets(BINARY, True, False, "sum")
    sets = add_result_keys(sets, "." + sets.mask_name + ".0.01")
    assert_close(
        by_test["ADD-ACATV"][[*keys, "log10p"]], sets.assign(log10p=sets.acatv_log10p)
    )
    masks = join_expected(by_test["ADD-SKATO"], sets, keys)
    assert_near_simulation(
        masks.got_log10p, masks.apply(dense.simulated_skato, axis=1), SKATO_TOLERANCE
    )


@register_expected_rows(results.lead_variants)
def leads_by_the_sequential_rule(dense):
    leads = []
    for _, remaining in dense.sql(results_sql.SIGNIFICANT_HITS).groupby(
        ["kind", "phenotype", "chrom"]
    ):
        remaining = remaining.sort_values(
            ["log10p", "pos", "id"], ascending=[False, True, True]
        )
        while len(remaining):
            clump_positions = remaining.pos[
                (remaining.pos - remaining.pos.iloc[0]).abs() <= 500_000
            ]
            clump_stats = {
                "n_hits": len(clump_positions),
                "start_pos": clump_positions.min(),
                "end_pos": clump_positions.max(),
            }
            leads.append(remaining.iloc[0].to_dict() | clump_stats)
            remaining = remaining.drop(clump_positions.index)
    return pd.DataFrame(leads)


def assert_rank_within(values, estimate, quantile, relative_error):
    ranks = np.flatnonzero(np.sort(values) == estimate) + 1
    assert (
        np.abs(ranks - quantile * len(values)).min() <= relative_error * len(values) + 1
    )


def assert_count_estimates(estimates, exact):
    error = (estimates - exact).abs()
    assert (error <= 3 + 0.15 * exact).all() and (
        error <= 2 + 0.05 * exact
    ).mean() >= 0.95


@register_check(results.approx_qq_quantiles)
def quantiles_keep_their_rank_error(rows, dense):
    exact = dense.sql(
        f"""
        SELECT kind, phenotype, unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999]::DOUBLE[]) AS level,
               count(*) AS n_tests, list(log10p) AS tests
        FROM ({results_sql.ACCEPTED_LINES}) WHERE kind != 'gene' AND log10p IS NOT NULL GROUP BY kind, phenotype"""
    )
    for row in join_expected(
        rows, exact, ["kind", "phenotype", "level", "n_tests"]
    ).itertuples():
        assert_rank_within(row.tests, row.got_observed, row.level, 0.0001)
    assert_allclose(rows.expected, -np.log10(1 - rows.level))


@register_check(annotation.approx_gene_score_profile)
def profiles_keep_their_errors(rows, dense):
    exact = dense.sql(
        f"""
        SELECT gene, count(*) AS n_scores, count(DISTINCT variant_id) AS n_variants, list(score) AS scores
        FROM ({annotation_sql.scores_with_genes_sql("protein")}) WHERE score IS NOT NULL GROUP BY gene"""
    )
    joined = join_expected(rows, exact, ["gene", "n_scores"])
    assert_count_estimates(joined.got_n_variants, joined.n_variants)
    for row in joined.itertuples():
        for estimate, quantile in (
            (row.got_q10, 0.1),
            (row.got_q50, 0.5),
            (row.got_q90, 0.9),
        ):
            assert_rank_within(row.scores, estimate, quantile, 0.01)


@register_check(gene_tests.approx_mask_carriers)
def carrier_counts_keep_their_error(rows, dense):
    exact = dense.sql(f"""
        SELECT gene, mask_name, sum(dosage)::BIGINT AS n_alleles, count(DISTINCT sample_idx) AS n_carriers
        FROM ({genotypes_sql.KNOWN_SAMPLE_CALLS}) JOIN seq_variants USING (variant_idx)
        JOIN ({annotation_sql.CODING_ANNOTATIONS}) USING (variant_id)
        JOIN ({annotation_sql.CODING_MASKS}) ON list_contains(string_split(categories, ','), category)
        WHERE dosage > 0 GROUP BY gene, mask_name""")
    joined = join_expected(rows, exact, ["gene", "mask_name", "n_alleles"])
    assert_count_estimates(joined.got_n_carriers, joined.n_carriers)
