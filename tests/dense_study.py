"""Reference implementation of all study statistics using dense linear algebra. Shares no numerical code with the library."""

import math
from functools import cache, cached_property
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd

from locusmill.queries import annotation_sql, cohort_sql, gene_tests_sql, genotypes_sql
from tests import genotype_files
from tests.support import run_duckdb_query

QUANTITATIVE = ("height", "ldl_adj", "crp")
BINARY = ("diabetes", "gout")
CHROMOSOMES = [*map(str, range(1, 23)), "X"]
HERITABILITY_GRID = (0.01, 0.25, 0.5, 0.75, 0.99)
RHOS = (0, 0.01, 0.04, 0.09, 0.16, 0.25, 0.5, 1)
NULL_TEST_RESULT = dict.fromkeys(("beta", "se", "chisq", "log10p"), np.nan)


def inverse(matrix):
    return np.linalg.pinv(matrix, hermitian=True)


def expit(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def log_likelihood(y, log_odds):
    return (y * log_odds - np.logaddexp(0, log_odds)).sum()


def chi2_log10p(chisq):
    if chisq > 1000:
        return (
            chisq / 2
            + math.log(math.pi * chisq / 2) / 2
            - math.log1p(-1 / chisq + 3 / chisq**2)
        ) / math.log(10)
    return -math.log10(math.erfc(math.sqrt(chisq / 2)))


def cauchy(log10ps, shares=None):
    p = np.longdouble(10) ** -np.array(log10ps, np.longdouble)
    pi = np.arccos(np.longdouble(-1))
    combined = np.arctan2(1, np.average(1 / np.tan(p * pi), weights=shares)) / pi
    return 0.0 if (p == 1).any() else float(-np.log10(combined))


def mixture_log10p(weights, q):
    """Return the exact -log10 p for a weighted chi-squared sum by integrating along two rays from the saddle point."""
    gaps = np.exp(np.linspace(-14, -0.001, 600))
    grid = (1 - gaps) / (2 * weights.max())

    def log_integrand(t):
        return -np.log(1 - 2 * t[:, None] * weights).sum(axis=1) / 2 - t * q - np.log(t)

    saddle = grid[[log_integrand(grid).argmin()]]
    ray = saddle * np.exp(np.arange(-25, 40, 0.05) + 1.2j)
    log_scale = log_integrand(saddle)[0]
    integral = (
        (np.exp(log_integrand(saddle + ray) - log_scale) * ray).imag.sum()
        * 0.05
        / math.pi
    )
    return -(log_scale + math.log(integral)) / math.log(10)


def logistic(x, y, offset=0.0, ridge=0.0, firth=False):
    b = np.zeros(x.shape[1])
    for _ in range(2000):
        p = expit(offset + x @ b)
        w = p * (1 - p)
        covariance = inverse(x.T * w @ x + ridge * np.eye(len(b)))
        adjustment = w * (x @ covariance * x).sum(axis=1) * (0.5 - p) if firth else 0
        step = covariance @ (x.T @ (y - p + adjustment) - ridge * b)
        b += step * (0.7 if firth else 1)
        if np.abs(x @ step).max() < 1e-11:
            return b
    raise AssertionError("no convergence")


def solve_nonnegative_qp(scores, covariance):
    """Maximise 2 b's - b'Kb over b >= 0 for each row of scores by enumerating all variable subsets."""
    best = np.zeros(len(scores))
    for subset in range(1, 2 ** len(covariance)):
        support = np.flatnonzero(subset >> np.arange(len(covariance)) & 1)
        b = scores[:, support] @ inverse(covariance[np.ix_(support, support)])
        best = np.maximum(
            best, (b * scores[:, support]).sum(axis=1) * (b >= 0).all(axis=1)
        )
    return best


def covariance_sqrt(covariance):
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors * np.sqrt(eigenvalues.clip(0))


def collapse_dosages(dosages, how="max"):
    filled = np.nan_to_num(dosages)
    return np.where(
        np.isnan(dosages).all(axis=0),
        np.nan,
        filled.max(axis=0) if how == "max" else filled.sum(axis=0),
    )


class DenseStudy:
    def __init__(
        self, data_dir, block_size=500, coding_members=gene_tests_sql.MASK_MEMBERS
    ):
        self.data_dir = data_dir
        self.block_size = block_size
        self.coding_members = coding_members
        for name in (
            "sql",
            "trait",
            "level0",
            "stack",
            "null",
            "burdens",
            "kernel_sets",
        ):
            setattr(self, name, cache(getattr(self, name)))
        self.cohort = (
            self.sql(cohort_sql.ANALYSED_SAMPLES).set_index("sample_idx").sort_index()
        )
        self.design = self.sql(cohort_sql.DESIGN_TERMS).pivot(
            index="sample_idx", columns="term", values="x"
        )

    def sql(self, query):
        return run_duckdb_query(self.data_dir, query)

    def trait(self, name):
        raw = self.cohort[name]
        raw = raw[raw.isin([0, 1]) if name in BINARY else np.isfinite(raw)]
        ranks = raw.rank()
        y = (
            raw
            if name in BINARY
            else ((ranks - 3 / 8) / (len(raw) + 1 / 4)).map(NormalDist().inv_cdf)
        ).to_numpy()
        x = self.design.loc[raw.index].to_numpy()
        q = np.linalg.svd(x, full_matrices=False)[0][:, : np.linalg.matrix_rank(x)]
        residual = y - q @ (q.T @ y)
        dof = len(y) - q.shape[1]
        scale = math.sqrt(residual @ residual / dof)
        return SimpleNamespace(
            raw=raw,
            ranks=ranks,
            y=y,
            x=x,
            q=q,
            residual=residual,
            freedom=dof,
            scale=scale,
        )

    def per_sample(self, traits, get_columns):
        trait_dfs = (
            pd.DataFrame(
                {"phenotype": name, "sample_idx": self.trait(name).raw.index}
                | get_columns(self.trait(name))
            )
            for name in traits
        )
        return pd.concat(trait_dfs, ignore_index=True)

    @cached_property
    def markers(self):
        markers = self.sql(genotypes_sql.MARKER_BLOCKS).sort_values(
            ["chrom", "pos", "marker_id"], ignore_index=True
        )
        return markers.assign(
            block_id=markers.groupby("chrom").cumcount() // self.block_size
        )

    @cached_property
    def array(self):
        samples = self.sql("SELECT * FROM cohort_samples ORDER BY sample_idx")
        batches = {
            batch: rows[rows.array_slot >= 0]
            for batch, rows in samples.groupby("array_batch")
        }
        slot_map = {
            batch: (rows.index.to_numpy(), rows.array_slot.to_numpy(int))
            for batch, rows in batches.items()
        }
        dosages = {
            marker: np.full(len(samples), np.nan) for marker in self.markers.marker_id
        }
        for row in self.sql("SELECT * FROM array_genotypes").itertuples():
            bits = np.unpackbits(np.frombuffer(row.packed, np.uint8), bitorder="little")
            codes = bits[::2] + 2 * bits[1::2]
            sample_rows, slots = slot_map.get(row.array_batch, np.zeros((2, 0), int))
            dosages[row.marker_id][sample_rows[slots < len(codes)]] = codes[
                slots[slots < len(codes)]
            ]
        return pd.DataFrame(dosages, index=samples.sample_idx).replace(3, np.nan)

    @cached_property
    def passing_markers(self):
        qc_df = self.sql(genotypes_sql.MARKER_SCREEN)
        return self.markers[
            self.markers.marker_id.isin(qc_df.marker_id[qc_df.passes])
        ].reset_index(drop=True)

    def standardised_array(self):
        dosages = self.array[self.passing_markers.marker_id]
        return (
            (dosages - dosages.mean())
            / np.sqrt(dosages.mean() * (1 - dosages.mean() / 2))
        ).fillna(0)

    def pruned_markers(self):
        r2, retained, rows = np.corrcoef(self.standardised_array().T) ** 2, [], []
        for marker in self.passing_markers.itertuples():
            window = [
                prev
                for prev in retained
                if prev.chrom == marker.chrom and marker.pos - prev.pos <= 1_000_000
            ]
            ld_pairs = [
                (prev.marker_id, r2[prev.Index, marker.Index]) for prev in window
            ]
            pruned_by = next((pair for pair in ld_pairs if pair[1] > 0.5), None)
            retained += [] if pruned_by else [marker]
            rows.append(
                (
                    marker.marker_id,
                    marker.chrom,
                    marker.pos,
                    not pruned_by,
                    *(pruned_by or (None, None)),
                )
            )
        return pd.DataFrame(
            rows, columns=["marker_id", "chrom", "pos", "kept", "pruned_by", "r2"]
        )

    def training(self, name, holdout_centre):
        return (
            self.cohort.centre[self.trait(name).raw.index] != (holdout_centre or "")
        ).to_numpy()

    def level0(self, name, holdout_centre=None):
        trait = self.trait(name)
        is_train = self.training(name, holdout_centre)
        dosages = self.array.loc[trait.raw.index]
        g = dosages.fillna(dosages.mean()).fillna(0).to_numpy()
        g = g - trait.q @ (trait.q.T @ g)
        sum_squares = (g**2).sum(axis=0)
        g = g / np.sqrt(
            np.where(sum_squares < 1e-8, np.inf, sum_squares) / trait.freedom
        )
        y, predictions = trait.residual / trait.scale, {}
        for block, markers in self.markers.groupby(["chrom", "block_id"]):
            z, columns = g[:, markers.index], []
            gram = z[is_train].T @ z[is_train]
            for h in HERITABILITY_GRID:
                z_gram_inv = z @ inverse(
                    gram + g.shape[1] * (1 - h) / h * np.eye(len(gram))
                )
                fitted = z_gram_inv @ (z[is_train].T @ y[is_train])
                leverage = (z_gram_inv * z).sum(axis=1)
                columns.append(
                    np.where(is_train, y - (y - fitted) / (1 - leverage), fitted)
                )
            predictions[block] = np.column_stack(columns)
        return predictions

    def stack(self, name, holdout_centre=None):
        trait = self.trait(name)
        blocks = self.level0(name, holdout_centre)
        is_train = self.training(name, holdout_centre)
        z = np.hstack(list(blocks.values()))
        std = z[is_train].std(axis=0, ddof=1)
        z_all = (z - z[is_train].mean(axis=0)) / np.where(std > 0, std, np.inf)
        z, fits = z_all[is_train], []
        y = trait.y if name in BINARY else (trait.residual / trait.scale)[is_train]
        offset = trait.q @ logistic(trait.q, y) if name in BINARY else 0
        for h in HERITABILITY_GRID:
            penalty = z.shape[1] * (1 - h) / h
            ridge = penalty * np.eye(z.shape[1])
            b = (
                logistic(z, y, offset, penalty)
                if name in BINARY
                else inverse(z.T @ z + ridge) @ z.T @ y
            )
            mean = expit(offset + z @ b) if name in BINARY else z @ b
            w = mean * (1 - mean) if name in BINARY else np.ones(len(y))
            z_gram_inv = z @ inverse(z.T * w @ z + ridge)
            loo_terms = z * (
                b
                - z_gram_inv
                * ((y - mean) / (1 - w * (z_gram_inv * z).sum(axis=1)))[:, None]
            )
            loo_pred = offset + loo_terms.sum(axis=1)
            loss = (
                -2 * log_likelihood(y, loo_pred) / len(y)
                if name in BINARY
                else ((y - loo_pred) ** 2).mean()
            )
            fits.append(
                SimpleNamespace(
                    h=h,
                    penalty=penalty,
                    loss=loss,
                    parts=loo_terms,
                    predicted=z_all @ b,
                )
            )
        return fits, min(fits, key=lambda fit: fit.loss)

    def loco(self, name, chrom):
        mask = np.repeat(
            [block_chrom != chrom for block_chrom, _ in self.level0(name, None)],
            len(HERITABILITY_GRID),
        )
        return self.stack(name)[1].parts[:, mask].sum(axis=1) * (
            1 if name in BINARY else self.trait(name).scale
        )

    def null(self, name, chrom):
        """Fit the null model with the LOCO polygenic offset for ``chrom``, or with no offset if ``chrom`` is None."""
        trait = self.trait(name)
        offset = self.loco(name, chrom) if chrom else 0
        if name not in BINARY:
            r = trait.residual - offset
            return SimpleNamespace(
                r=r, w=np.ones(len(r)), v=r @ r / trait.freedom, hat=trait.q.T
            )
        log_odds = offset + trait.q @ logistic(trait.q, trait.y, offset)
        w = expit(log_odds) * expit(-log_odds)
        return SimpleNamespace(
            r=trait.y - expit(log_odds),
            w=w,
            v=1.0,
            hat=inverse(trait.q.T * w @ trait.q) @ (trait.q.T * w),
            deviance=-2 * log_likelihood(trait.y, log_odds),
            coefficients=np.linalg.lstsq(trait.x, log_odds - offset)[0],
            firth_offset=offset
            + trait.q @ logistic(trait.q, trait.y, offset, firth=True),
        )

    @cached_property
    def calls(self):
        calls = self.sql("SELECT * FROM genotype_calls")
        calls = calls.assign(row=self.cohort.index.get_indexer(calls.sample_idx)).query(
            "row >= 0"
        )
        return {
            variant: (df.row.to_numpy(), df.dosage.to_numpy())
            for variant, df in calls.groupby("variant_idx")
        }

    def dosages(self, variants):
        matrix = np.zeros((len(variants), len(self.cohort)))
        for row, variant in zip(matrix, variants, strict=True):
            indices, dosage = self.calls.get(variant, ([], []))
            row[indices] = dosage
        return matrix

    def test(self, name, chrom, dosage, refit=False):
        trait = self.trait(name)
        null = self.null(name, chrom)
        dosage = dosage[self.cohort.index.isin(trait.raw.index)]
        called = ~np.isnan(dosage)
        row = {
            "phenotype": name,
            "ac": np.nansum(dosage),
            "refitted": False,
        } | NULL_TEST_RESULT
        groups = {
            "": called,
            "_cases": called & (trait.y == 1),
            "_controls": called & (trait.y == 0),
        }
        for suffix, mask in groups.items():
            row |= {
                f"n{suffix}": mask.sum(),
                f"a1freq{suffix}": dosage[mask].mean() / 2 if mask.any() else np.nan,
            }
        imputed = np.where(called, dosage, 2 * row["a1freq"])
        g = imputed - trait.q @ (null.hat @ imputed)
        u, v = g @ null.r, null.w @ g**2
        row |= {
            "mac": min(row["ac"], 2 * row["n"] - row["ac"]),
            "g": g * np.sqrt(null.w),
            "score": u / null.v**0.5,
        }
        if v >= 1e-8:
            chisq = u * u / (v * null.v)
            row |= {
                "beta": u / v,
                "se": math.sqrt(null.v / v),
                "chisq": chisq,
                "log10p": chi2_log10p(chisq),
            }
        if refit and row["log10p"] > -math.log10(0.05):
            row |= {"refitted": True, "score_log10p": row["log10p"]} | self.firth(
                g, trait.y, null.firth_offset
            )
        return row

    @staticmethod
    def firth(g, y, offset):
        def fisher_information(b):
            return expit(offset + b * g) * expit(-offset - b * g) @ g**2

        def objective(b):
            return (
                log_likelihood(y, offset + b * g) + math.log(fisher_information(b)) / 2
            )

        def gradient(b):
            p = expit(offset + b * g)
            return g @ (y - p) + (p * (1 - p) * (1 - 2 * p)) @ g**3 / (
                2 * p * (1 - p) @ g**2
            )

        beta = max(np.arange(-12, 12.1, 0.5), key=objective)
        step = 0.5
        for _ in range(34):
            step /= 2
            beta += step * np.sign(gradient(beta))
        chisq = 2 * (objective(beta) - objective(0))
        return {
            "beta": beta,
            "se": fisher_information(beta) ** -0.5,
            "chisq": chisq,
            "log10p": chi2_log10p(chisq),
        }

    def scan(self, traits, polygenic=False, refit=False):
        variants = self.sql(
            f"SELECT * FROM ({genotypes_sql.SINGLE_TEST_VARIANTS}) JOIN seq_variants USING (variant_idx, chrom, pos)"
        )
        rows = [
            self.test(
                name,
                v.chrom if polygenic else None,
                self.dosages([v.variant_idx])[0],
                refit,
            )
            | {
                "g": None,
                "variant_idx": v.variant_idx,
                "strict": v.passes_strict,
                "chrom": f"chr{v.chrom}",
            }
            | {
                "pos": v.pos,
                "id": f"chr{v.chrom}-{v.pos}-{v.ref}-{v.alt}",
                "allele0": v.ref,
                "allele1": v.alt,
            }
            for v in variants.itertuples()
            for name in traits
        ]
        return pd.DataFrame(rows).query("mac >= 5")

    def stepwise_signals(self, p_threshold):
        rows, least = [], -math.log10(p_threshold)
        hits = (
            self.scan(QUANTITATIVE, polygenic=True)
            .query("log10p > @least")
            .sort_values("variant_idx")
        )
        for (name, chrom), group in hits.assign(chrom=hits.chrom.str[3:]).groupby(
            ["phenotype", "chrom"]
        ):
            g = np.column_stack(
                [
                    self.test(name, chrom, dosage)["g"]
                    for dosage in self.dosages(group.variant_idx)
                ]
            )
            null, selected = self.null(name, chrom), []
            while True:
                h = g - g[:, selected] @ np.linalg.lstsq(g[:, selected], g)[0]
                u, d = null.r @ h, (h**2).sum(axis=0)
                chisq = (
                    u**2 / null.v / np.where(d > 0.1 * (g**2).sum(axis=0), d, np.inf)
                )
                if chi2_log10p(chisq.max()) <= least:
                    break
                selected.append(i := np.argmax(chisq >= (1 - 1e-6) * chisq.max()))
                rows.append(
                    group.iloc[i].to_dict()
                    | {
                        "chrom": chrom,
                        "step": len(selected),
                        "marginal_log10p": group.log10p.iloc[i],
                        "chisq": chisq[i],
                    }
                    | {
                        "beta": u[i] / d[i],
                        "se": math.sqrt(null.v / d[i]),
                        "log10p": chi2_log10p(chisq[i]),
                    }
                )
        return pd.DataFrame(rows)

    @cached_property
    def filesets(self):
        filesets = {}
        for path, content in self.sql(
            "SELECT file_path, content FROM genotype_files"
        ).itertuples(index=False):
            if path.endswith((".pvar", ".psam", ".pgen")):
                parsed = (
                    content
                    if path.endswith(".pgen")
                    else genotype_files.parse_data_lines(content)
                )
                filesets.setdefault(path[:-5], {})[path[-4:]] = parsed
        return filesets

    def fileset_status(self, name):
        if len(files := self.filesets.get(name, {})) < 3:
            return "incomplete"
        if not (header := genotype_files.parse_header(files["pgen"])):
            return "bad_header"
        if header[1:3] != (len(files["pvar"]), len(files["psam"])):
            return (
                "variant_count" if header[1] != len(files["pvar"]) else "sample_count"
            )
        return (
            "bad_length"
            if genotype_files.parse_records(files["pgen"]) is None
            else "ok"
        )

    def fileset_scan(self):
        rows = []
        for fileset, regions in self.sql("SELECT * FROM fileset_regions").groupby(
            "fileset"
        ):
            if self.fileset_status(fileset) != "ok":
                continue
            files = self.filesets[fileset]
            first_index_by_iid = {
                fields[0]: i for i, fields in reversed(list(enumerate(files["psam"])))
            }
            psam_indices = [first_index_by_iid.get(iid, -1) for iid in self.cohort.iid]
            for ordinal, codes in enumerate(genotype_files.decode(files["pgen"])):
                (chrom, pos, _, ref, alt, _), called = (
                    files["pvar"][ordinal],
                    codes[codes < 3],
                )
                in_region = (
                    regions.chrom.eq(f"chr{chrom}")
                    & regions.start_pos.le(int(pos))
                    & regions.end_pos.ge(int(pos))
                )
                if in_region.any() and min(called.sum(), (2 - called).sum()) >= 10:
                    dosage = np.append(np.where(codes < 3, codes, np.nan), np.nan)[
                        psam_indices
                    ]
                    labels = {
                        "variant_ordinal": ordinal,
                        "chrom": f"chr{chrom}",
                        "pos": int(pos),
                        "g": None,
                    }
                    labels |= {
                        "id": f"chr{chrom}-{pos}-{ref}-{alt}",
                        "allele0": ref,
                        "allele1": alt,
                    }
                    tests = [
                        self.test(name, chrom, dosage) | labels for name in QUANTITATIVE
                    ]
                    rows += [
                        test | {"region_id": region}
                        for test in tests
                        for region in regions.region_id[in_region]
                    ]
        return pd.DataFrame(rows).query("mac >= 5")

    def members(self, traits, regulatory):
        hits_sql = f"SELECT gene, chrom[4:] AS chrom, variant_id, category FROM ({annotation_sql.EDGE_HITS}) WHERE in_raw"
        regulatory_sql = gene_tests_sql.mask_members_sql(hits_sql, annotation_sql.MASKS)
        members = self.sql(regulatory_sql if regulatory else self.coding_members)
        return members if traits == BINARY else members[members.passes_quantitative]

    def burdens(self, traits, polygenic=False, regulatory=False, how="max"):
        keys = ["gene", "chrom", "mask_name", "aaf_bin"]
        rows = []
        for key, variants in self.members(traits, regulatory).groupby(keys):
            dosage = collapse_dosages(self.dosages(variants.variant_idx), how)
            labels = dict(zip(keys, key, strict=True)) | {"n_variants": len(variants)}
            if np.nansum(dosage) >= 5:
                chrom = labels["chrom"] if polygenic else None
                rows += [
                    self.test(name, chrom, dosage, refit=name in BINARY) | labels
                    for name in traits
                ]
        return pd.DataFrame(rows).query("mac >= 5" if how == "max" else "ac >= 5")

    def kernel_sets(self, traits, polygenic=False, regulatory=False, how="max"):
        members = (
            self.members(traits, regulatory)
            .query("aaf_bin == '0.01'")
            .groupby(["gene", "chrom", "mask_name"])
        )
        rows = []
        for mask in (
            self.burdens(traits, polygenic, regulatory, how)
            .query("aaf_bin == '0.01'")
            .itertuples()
        ):
            variants = members.get_group((mask.gene, mask.chrom, mask.mask_name))
            dosages, high_mac = (
                self.dosages(variants.variant_idx),
                (variants.mac > 10).to_numpy(),
            )
            dosages = [
                *dosages[high_mac],
                *([] if high_mac.all() else [collapse_dosages(dosages[~high_mac])]),
            ]
            tests = [
                self.test(mask.phenotype, mask.chrom if polygenic else None, dosage)
                for dosage in dosages
            ]
            column_stats = pd.DataFrame(tests).dropna(subset="log10p")
            if len(column_stats):
                keys = ("phenotype", "gene", "chrom", "mask_name", "n_variants")
                labels = {name: getattr(mask, name) for name in keys}
                rows.append(labels | self.kernel_statistics(column_stats))
        return pd.DataFrame(rows)

    @staticmethod
    def kernel_statistics(column_stats):
        maf = np.minimum(column_stats.a1freq, 1 - column_stats.a1freq).to_numpy()
        weight = 25 * (1 - maf) ** 24
        scores = weight * column_stats.score.to_numpy()
        g = np.stack(column_stats.g) * weight[:, None]
        cov_sqrt = covariance_sqrt(g @ g.T)
        q_rho = [(1 - rho) * scores @ scores + rho * scores.sum() ** 2 for rho in RHOS]
        spectra = [
            np.linalg.eigvalsh(
                cov_sqrt.T @ ((1 - rho) * np.eye(len(g)) + rho) @ cov_sqrt
            ).clip(0)
            for rho in RHOS
        ]
        return {
            "n_columns": len(g),
            "q_skat": q_rho[0],
            "q_burden": q_rho[-1],
            "q_rho": q_rho,
            "covariance": g @ g.T,
            "kernel_log10p": np.array(list(map(mixture_log10p, spectra, q_rho))),
            "acatv_log10p": cauchy(column_stats.log10p, weight**2 * maf * (1 - maf)),
        }

    @staticmethod
    def simulated_skato(kernel_set, n_draws=4000):
        """Estimate the SKAT-O -log10 p by importance sampling from the null and its tilts towards each mixture's tail."""
        max_log10p = kernel_set.kernel_log10p.max()
        cov_sqrt = covariance_sqrt(kernel_set.covariance)
        if kernel_set.n_columns == 1:
            return max_log10p
        noise = np.random.default_rng(0).standard_normal(
            (len(RHOS) + 1, n_draws, len(cov_sqrt))
        )
        tilts = []
        for rho, draws in zip(RHOS, noise, strict=False):
            eigenvalues, eigenvectors = np.linalg.eigh(
                cov_sqrt.T @ ((1 - rho) * np.eye(len(cov_sqrt)) + rho) @ cov_sqrt
            )
            grid = -np.expm1(np.linspace(0, -12, 300)) / (2 * eigenvalues.max())
            variances = 1 / (1 - 2 * grid[:, None] * eigenvalues)
            i = np.abs(
                (variances - 1 - np.log(variances)).sum(axis=1) / 2
                - max_log10p * math.log(10)
            ).argmin()
            draws[:] = draws * np.sqrt(variances[i]) @ eigenvectors.T
            tilts.append((grid[i], np.log(variances[i]).sum() / 2))
        scores = np.vstack(noise) @ cov_sqrt.T
        tilts = np.array(tilts)
        q_rho = np.outer(1 - np.array(RHOS), (scores**2).sum(axis=1)) + np.outer(
            RHOS, scores.sum(axis=1) ** 2
        )
        log_ratio = np.logaddexp.reduce(
            tilts[:, :1] * q_rho - tilts[:, 1:], axis=0, initial=0
        )
        weights = (
            np.exp(np.minimum(max_log10p * math.log(10) - log_ratio, 50)) / n_draws
        )
        order = np.argsort(-q_rho, axis=1)
        return max_log10p - math.log10(
            weights[np.unique(order[weights[order].cumsum(axis=1) <= 1])].sum()
        )

    def genes(self, traits, polygenic=False, regulatory=False):
        keys, rows = ["phenotype", "gene", "chrom"], []
        for key, tests in (
            self.burdens(traits, polygenic, regulatory)
            .dropna(subset="log10p")
            .groupby(keys)
        ):
            independent = []
            for test in tests.sort_values(["mask_name", "aaf_bin"]).itertuples():
                basis = np.column_stack(
                    [0 * test.g, *(other.g for other in independent)]
                )
                residual = test.g - basis @ np.linalg.lstsq(basis, test.g)[0]
                independent += (
                    [test] if residual @ residual > 1e-8 * test.g @ test.g else []
                )
            g = np.stack([test.g for test in independent])
            scores = np.array([test.score for test in independent])
            stat_up, stat_down = solve_nonnegative_qp(
                np.stack([scores, -scores]), g @ g.T
            )
            rows.append(
                dict(zip(keys, key, strict=True))
                | {
                    "n_tests": len(tests),
                    "best_log10p": tests.log10p.max(),
                    "burden_log10p": cauchy(tests.log10p),
                }
                | {
                    "n_masks": len(independent),
                    "stat_up": stat_up,
                    "stat_down": stat_down,
                    "covariance": g @ g.T,
                }
            )
        return pd.DataFrame(rows)

    @staticmethod
    def simulated_sbat(gene, n_draws=10_000):
        """Estimate the SBAT -log10 p by importance sampling each tail from a variance-inflated null."""
        noise = np.random.default_rng(0).standard_normal((n_draws, gene.n_masks))
        null_stats = solve_nonnegative_qp(
            noise @ covariance_sqrt(gene.covariance).T, gene.covariance
        )
        log10ps = []
        for statistic in (gene.stat_up, gene.stat_down):
            scale = max(1, statistic / gene.n_masks)
            log_weights = (
                gene.n_masks * math.log(scale) - (scale - 1) * (noise**2).sum(axis=1)
            ) / 2
            log_total = np.logaddexp.reduce(log_weights[scale * null_stats > statistic])
            log10ps.append(math.log10(n_draws) - log_total / math.log(10))
        return cauchy(log10ps)
