"""Generate a small test study covering edge cases. All samples, genes, results and corrupt data are synthetic."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.genotype_files import encode

N_SAMPLES = 1600
# Each gene's chromosome, start position and variant count. WIDE has enough variants for a sketched kernel test.
GENES = {
    "WIDE": ("1", 1_000, 70),
    "GA": ("2", 990, 16),
    "G.B": ("10", 5_000, 12),
    "LONE": ("22", 300, 2),
    "GX": ("X", 2_000, 10),
    "GY": ("Y", 100, 5),
}
NAN, INF = float("nan"), float("inf")
QT_HEADER = "CHROM GENPOS ID ALLELE0 ALLELE1 A1FREQ N TEST BETA SE CHISQ LOG10P EXTRA"
BT_HEADER = f"{QT_HEADER} A1FREQ_CASES A1FREQ_CONTROLS N_CASES N_CONTROLS"
ARROW_TYPES = {
    "s": pa.string(),
    "l": pa.int64(),
    "i": pa.int32(),
    "d": pa.float64(),
    "f": pa.float32(),
    "b": pa.binary(),
}


def timestamp_for_day(day_offset):
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(days=day_offset)


def table(rows, names, type_codes):
    """Build an Arrow table from tuples. Each column's type code is a key of ARROW_TYPES, or "t" for a timestamp."""
    dtypes = [ARROW_TYPES.get(code, pa.timestamp("us", "UTC")) for code in type_codes]
    columns = zip(*rows, strict=True)
    return pa.table(
        [
            pa.array(column, dtype)
            for column, dtype in zip(columns, dtypes, strict=True)
        ],
        names.split(),
    )


def pack_bits(codes):
    return np.packbits(
        np.column_stack([codes & 1, codes >> 1]).astype(np.uint8), bitorder="little"
    ).tobytes()


def write_small_study(output_dir):
    rng = np.random.default_rng(7)
    sample_idx = 3 * np.arange(N_SAMPLES) - 30
    array_dosages, array_tables = _generate_array_tables(rng, sample_idx)
    seq_dosages, seq_tables = _generate_sequencing_data(rng, sample_idx)
    genetic_effects = (
        0.15 * rng.normal(size=len(array_dosages)) @ array_dosages
        + rng.normal(0.3, 0.6, len(seq_dosages)) @ seq_dosages
    )
    tables = (
        array_tables
        | seq_tables
        | _generate_sample_tables(rng, genetic_effects - genetic_effects.mean())
        | _generate_gene_tables(rng)
        | _generate_run_files(rng)
    )
    tables |= _generate_filesets(np.random.default_rng(8))
    for name, arrow_table in tables.items():
        pq.write_table(
            arrow_table.take(rng.permutation(len(arrow_table))),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_array_tables(rng, sample_idx):
    """Generate array genotypes with LD chains, monomorphic, rare and low-call-rate markers, and uneven batch sizes."""
    chroms = ["1"] * 30 + ["2"] * 14 + ["10"] * 9 + ["MT"] * 2
    dosages = rng.binomial(
        2, rng.uniform(0.1, 0.9, (len(chroms), 1)), (len(chroms), N_SAMPLES)
    )
    for marker in [*range(4, 15), 33, 34]:
        source_idx = np.where(
            rng.uniform(size=N_SAMPLES) < 0.8,
            np.arange(N_SAMPLES),
            rng.permutation(N_SAMPLES),
        )
        dosages[marker] = dosages[marker - 1, source_idx]
    dosages[20], dosages[21], dosages[-2:] = 2, np.arange(N_SAMPLES) == 5, 0
    codes = np.where(rng.uniform(size=dosages.shape) < 0.01, 3, dosages)
    codes[22, ::3], codes[23] = 3, 3

    batch_bounds = {
        8: (0, 601),
        16: (601, 604),
        -1: (604, 1000),
        1 << 40: (1000, N_SAMPLES),
    }
    packed = [
        (
            f"m{99 - marker}",
            chrom,
            300_000 * (marker // 2),
            "A",
            "G",
            batch,
            pack_bits(codes[marker, start:end]),
        )
        for marker, chrom in enumerate(chroms)
        for batch, (start, end) in batch_bounds.items()
    ]
    packed[1], packed[8] = (*packed[1][:-1], b""), (*packed[8][:-1], packed[8][-1][:-2])
    packed[5] = (*packed[5][:5], 77, b"\x55")
    batch_slots = [
        (batch, slot)
        for batch, (start, end) in batch_bounds.items()
        for slot in range(end - start)
    ]
    batch_slots[40:46] = [(None, 1), (8, None), (8, -1), (8, 9000), (99, 0), (8, 0)]
    psam_lines = [
        f"p{sample} p{sample}_b 0 0 {1 + sample % 2} -9" for sample in range(N_SAMPLES)
    ]
    psam_lines[:5] = [
        " p0\t\tp0 0 0 NA -9 ",
        "p1",
        "",
        "-3 -3 0 0 0 -9",
        "p5 p4 0 0 1 -9",
    ]
    samples = [
        (int(index), line, *batch_slot)
        for index, line, batch_slot in zip(
            sample_idx, psam_lines, batch_slots, strict=True
        )
    ]
    return dosages, {
        "array_genotypes": table(
            packed, "marker_id chrom pos ref alt array_batch packed", "sslsslb"
        ),
        "cohort_samples": table(
            samples, "sample_idx psam_line array_batch array_slot", "lsli"
        ),
    }


def _generate_sequencing_data(rng, sample_idx):
    sites = [
        (chrom, gene_start + 3 * i)
        for chrom, gene_start, n_variants in GENES.values()
        for i in range(n_variants)
    ]
    carrier_counts = rng.choice([1, 2, 3, 6, 12, 14, 16, 19, 22, 25, 28], len(sites))
    dosages = np.stack(
        [(rng.permutation(N_SAMPLES) < count) * 1 for count in carrier_counts]
    )
    dosages[:, ::50] *= 2
    dosages[3:9, :] = 0
    dosages[3:9, 100:114], dosages[9], dosages[10], dosages[11] = (
        1,
        2 - dosages[9],
        0,
        1,
    )
    dosages[[12, 72, 102, 112]] = rng.binomial(2, 0.3, (4, N_SAMPLES))
    missing = rng.uniform(size=dosages.shape) < 0.002
    missing[13, ::10], missing[14], missing[:, 200] = True, True, True

    variants = [
        [7 * i, chrom, pos, f"DRAGEN:chr{chrom}:{pos}:A:G", "A", "G", "PASS", None]
        for i, (chrom, pos) in enumerate(sites)
    ]
    for i, field, value in [
        (15, 3, "."),
        (16, 3, variants[17][3]),
        (18, 5, "G,T"),
        (19, 5, "."),
        (20, 4, "AT"),
    ]:
        variants[i][field] = value
    variants[21][6], variants[22][6], variants[23][6], variants[24][5] = (
        "pass",
        None,
        ".",
        "*",
    )
    calls = [
        (
            7 * int(i),
            int(sample_idx[sample]),
            None if missing[i, sample] else int(dosages[i, sample]),
        )
        for i, sample in np.argwhere(
            (dosages > 0) | missing | (rng.uniform(size=dosages.shape) < 0.001)
        )
    ]
    return dosages, {
        "seq_variants": table(
            variants,
            "variant_idx chrom pos variant_id ref alt filter_status info",
            "lslsssss",
        ),
        "genotype_calls": table(
            [*calls, (1, 0, 1), (0, 1, 2)], "variant_idx sample_idx dosage", "lli"
        ),
    }


def _generate_filesets(rng):
    """Generate a compressed fileset covering most samples, a small single-plate fileset, and various corrupt filesets."""

    def make_fileset(sample_ids, n_records, record_types=None, flags=0):
        allele_freq = rng.choice([0.002, 0.01, 0.3, 0.995], (n_records, 1))
        codes = rng.binomial(2, allele_freq, (n_records, len(sample_ids)))
        codes[rng.uniform(size=codes.shape) < 0.02], codes[1] = 3, 1
        records = (
            f"{('1', 'Y', '10')[i % 3]}\t{100 + i // 6}\t. A  G PASS"
            for i in range(n_records)
        )
        pvar, psam = "\n".join(["##x", "#CHROM", *records]), "".join(
            f" {sample_id} 1\n\t\n" for sample_id in sample_ids
        )
        return {
            "pvar": pvar.encode(),
            "psam": f"#IID SEX\n{psam}".encode(),
            "pgen": encode(codes, record_types, flags),
        }

    main_sample_ids = [f"p{sample}" for sample in rng.permutation(N_SAMPLES)[:1500]] + [
        "p5",
        "p5",
        "p77",
        "-3",
        "stranger",
    ]
    plate = make_fileset(
        [f"p{sample}" for sample in range(360, 299, -1)], 24, flags=0xC0
    )
    filesets = {
        "v1.0/main": make_fileset(main_sample_ids, 42, 6 * [0, 2, 1, 3, 4, 6, 7], 0x41),
        "v1.0/a plate": plate,
        "v1.0/cut": plate | {"pgen": plate["pgen"][:-1]},
        "v1.0/lost": plate | {"pvar": plate["pvar"].rpartition(b"\n")[0]},
        "v1.0/no people": plate | {"psam": b""},
        "v1.0/unknown": plate | {"pgen": b"\x6c\x1b\x03" + plate["pgen"][3:]},
        "v1.0/alone": {"pgen": plate["pgen"], "log": b"", "PVAR": b"1"},
        "v1.0/empty": {
            "pvar": b"#CHROM\n",
            "psam": b"p1",
            "pgen": encode(np.zeros((0, 1)), []),
        },
    }
    files = [
        (f"{name}.{extension}", content)
        for name, fileset in filesets.items()
        for extension, content in fileset.items()
    ]
    intervals = [
        ("chr1", 100, 103),
        *2 * [("chr1", 103, 200)],
        ("chrY", 1, 999),
        ("chr10", 105, 101),
        ("10", 1, 999),
    ]
    regions = [("v1.0/main", *interval) for interval in intervals]
    regions += [
        (name, "chr10", 1, 999)
        for name in ("v1.0/a plate", "v1.0/cut", "v1.0/empty", "nowhere")
    ]
    regions = [(region_id, *region) for region_id, region in enumerate(regions, 1)]
    return {
        "genotype_files": table(files, "file_path content", "sb"),
        "fileset_regions": table(
            regions, "region_id fileset chrom start_pos end_pos", "lssll"
        ),
    }


def _generate_sample_tables(rng, genetic_effects):
    age = rng.integers(40, 70, N_SAMPLES).astype(float)
    principal_components = rng.normal(0, 20, (N_SAMPLES, 10))
    traits = genetic_effects + 0.02 * (age - 55) + rng.logistic(size=(5, N_SAMPLES))
    traits[2], traits[3], traits[4] = (
        np.maximum(traits[2], -0.8),
        traits[3] > 1.2,
        traits[4] > 3,
    )
    phenotypes = [
        [
            f"p{sample}",
            f"p{sample}",
            *(None if rng.uniform() < 0.05 else value for value in values),
            1.0 + sample % 2,
        ]
        for sample, values in enumerate(traits.T)
    ]
    covariates = [
        [
            f"p{sample}",
            f"p{sample}",
            str(rng.choice(["Female", "Male", "male"])),
            age[sample],
            *principal_components[sample],
        ]
        + [(None, "site_01", "site_02", "site_03")[sample % 4]]
        for sample in range(N_SAMPLES)
    ]
    phenotypes[10][2:7], phenotypes[11][5], phenotypes[12][0] = (
        [NAN, INF, -INF, 2.0, NAN],
        -0.0,
        "family",
    )
    covariates[13][2], covariates[14][3], covariates[15][9] = None, NAN, INF
    phenotypes += [
        phenotypes[10],
        [*phenotypes[16][:-1], None],
        ["nobody", "nobody", *phenotypes[17][2:]],
    ]
    covariates += [covariates[18], [*covariates[19][:-1], "elsewhere"]]
    del phenotypes[20], covariates[21]
    covariate_columns = f"fid iid sex age_at_recruitment {' '.join(f'gpc{i}' for i in range(1, 11))} centre"
    return {
        "phenotypes": table(
            phenotypes,
            "fid iid height ldl_adj crp diabetes gout statin_use",
            "ssdddddd",
        ),
        "covariates": table(covariates, covariate_columns, "sss" + 11 * "d" + "s"),
    }


def _generate_gene_tables(rng):
    scores = []
    models = []
    plof_variants = []
    links = []
    for gene, (chrom_name, gene_start, n_variants) in GENES.items():
        chrom, gene_end = f"chr{chrom_name}", gene_start + 3 * n_variants
        for pos in range(gene_start, gene_end + 6, 3):
            for version in range(rng.integers(1, 4)):
                score = (0.2, 0.34, 0.45, 0.564, 0.7, 0.9, None, NAN)[rng.integers(8)]
                scores.append(
                    (chrom, pos, "A", "G", f"P{gene}", f"T{gene}.{version}", score)
                )
            plof_variants += [(f"DRAGEN:{chrom}:{pos}:A:G", gene)] * (
                2 if rng.uniform() < 0.2 else 0
            )
        attributes = f'old_gene_name "OLD"; gene_name "{gene}" ; transcript_id "T{gene}.7"; gene_name "LATER"'
        models += [
            (chrom, "a", feature, gene_start, gene_end, "-", attributes)
            for feature in ("transcript", "transcript", "exon")
        ]
        intervals = [
            ("A", 0, 2 * n_variants),
            ("A", 6, 9),
            ("A", 6, 9),
            ("B 2", 3, 3 * n_variants - 3),
            ("A", 9, 3),
        ]
        links += [
            (
                cell_type,
                chrom,
                str(gene_start + start),
                str(gene_start + end),
                gene,
                "5e-1",
            )
            for cell_type, start, end in intervals
        ]

    edge_case_keys = [(None, "TX.1"), ("", None), ("PNONE", "TGA"), ("PWIDE", "")]
    scores += [
        ("chr2", 990, "A", "G", uniprot_id, transcript_id, 0.8)
        for uniprot_id, transcript_id in edge_case_keys
    ]

    plof_variants += [
        ("chr1-5-A-G", "GA"),
        ("DRAGEN:2:12:A:G", "GA"),
        ("D:chr3:x:A:G", "GA"),
        (None, "GA"),
    ]
    plof_variants += [
        ("D:chr3:1:A:G", None),
        ("D:chr3:1:A:G", ""),
        ("D:chr02:1:A:G", "GA"),
    ]
    plof_variants += [
        ("D:chr3:100000:A:G", 'say "GA"'),
        ("D:chr3:99:A:G", "GA"),
        ("D:chr3:99:A:G,T", "GA"),
    ]

    edge_case_attributes = [
        'transcript_id "TGA"; gene_name "ga";',
        'transcript_id "T9"; gene_name "";',
    ]
    models += [
        ("chr2", "a", "transcript", 5, 9, "+", text) for text in edge_case_attributes
    ]
    sites_at_distance_limit = [("EDGE", 501_010), ("FAR", 1_000), ("FAR", 501_011)]
    models += [
        ("chr1", "a", "transcript", site, 5, "+", f'gene_name "{gene}";')
        for gene, site in sites_at_distance_limit
    ]

    links += [
        ("A", "chr1", "1000", "1020", "EDGE", ".9"),
        ("A", "chr1", "1000", "1021", "FAR", "1."),
        ("C", "chr1", "1100", "1120", "FAR", "1"),
        ("A", "chr10", "0", "999999999", "VAST", "0.6"),
        ("A", "chr10", "2000", "900000", "VAST", "0.6"),
        ("A", "chr2", "993", "993", "EMPTY", "0.6"),
        ("D", "chr2", "1", "999", "LOW", "0.4999"),
        *(("A", "chr2", "1", "999", gene, "0.9") for gene in (None, "", ".")),
        ("A", "", "1", "2", "GA", "1"),
        ("A", "chr2", "n/a", "2", "GA", "1"),
        ("A", "chr2", "1", "2 ", "GA", "1"),
        ("A", "chr2", "1", "2", "GA", "nan"),
        ("A", None, None, None, None, None),
    ]
    proteins = [(f"P{gene}", f"{gene} ALIAS") for gene in GENES] + [
        ("PNONE", None),
        ("PEMPTY", ""),
        ("PBLANK", " GA"),
    ]
    return {
        "missense_scores": table(
            scores,
            "chrom pos ref alt uniprot_id transcript_id am_pathogenicity",
            "slssssf",
        ),
        "protein_genes": table(proteins, "entry gene_names", "ss"),
        "gene_models": table(
            models,
            "chrom annotator feature start_pos end_pos strand attributes",
            "sssllss",
        ),
        "plof_variants": table(plof_variants, "variant_id gene", "ss"),
        "enhancer_links": table(
            links, "cell_type chrom start_pos end_pos target_gene score", "ssssss"
        ),
    }


def generate_result_text(rng, analysis_type, n_lines):
    """Generate an association result file with shuffled columns and a long chain of adjacent significant hits."""
    header = (
        BT_HEADER if analysis_type == "bt" or rng.uniform() < 0.3 else QT_HEADER
    ).split()
    column_order = rng.permutation(len(header))
    lines = [header]
    for _ in range(n_lines):
        step = int(rng.integers(40))
        log10p = rng.choice(
            [f"{8 + step // 3}", f"{rng.exponential():.2f}", "7.30103", "NA"]
        )
        fields = [
            rng.choice(["10", "23"]),
            2_003 + 250_000 * step,
            f"G{step % 9}",
            "A",
            rng.choice(["T", "NA"]),
        ]
        fields += [
            rng.choice(["0.01", "0.995", "1e-3"]),
            99,
            rng.choice(["ADD", "GENE_P"]),
        ]
        fields += ["-2e-5", "0.", step % 7, log10p]
        lines.append(
            [*fields, "NA", "0.1", "0.2" if analysis_type == "bt" else "nan", 9, 90]
        )
    return "".join(
        " ".join(str(line[i]) for i in column_order) + "\n" for line in lines
    )


def _generate_run_files(rng):
    def make_manifest(*row_prefixes):
        return "".join(
            "\t".join([*prefix.split(), "a.pvar", "a.psam", "a.pgen", "1", "2", "3"])
            + "\n"
            for prefix in row_prefixes
        )

    regions = make_manifest(
        "chr1 1 1102 r", "chr1 1102 1150 r", "chr1 1160 999999999999999999 r"
    )
    regions += make_manifest("chr2 1 x r", "chr2 1 9000", "2 1 9000 r") + "\n"
    regions += make_manifest(
        "chr10 5000 6000 r", "chrX 1 3000 r", "chrY 1 999 r", "chr5 9 1 r"
    )
    files = [
        ("manifests/chunks.tsv", timestamp_for_day(1), regions.removesuffix("\n")),
        ("manifests/chunks.tsv", timestamp_for_day(0), make_manifest("chr1 1 5 r")),
        (
            "manifests/chroms.tsv",
            timestamp_for_day(0),
            make_manifest("chr1", "chr2", "chr2", "chr10", "chr22", "chrX", "Y"),
        ),
    ]
    for extension, stems in {
        "pvar": "c1 c2 c3",
        "psam": "c1 c1 c2",
        "pgen": "c1 c3",
    }.items():
        indexed_stems = enumerate(stems.split())
        listing = "".join(
            f"closed\td\t1\t/v2.1/{stem}.v{i}.{extension}\tid{i}\t\n"
            for i, stem in indexed_stems
        )
        files.append(
            (
                f"listings/{extension}.tsv",
                timestamp_for_day(0),
                f"{listing}open\td\t1\t/c2.{extension}\t\nshort\n",
            )
        )

    malformed_lines = [
        "1 5 v A G 0.1 9 ADD -nan 1 1 1 NA",
        "1 5.0 v A G 0.1 9 ADD 1 1 1 1 NA",
    ]
    malformed_lines += ["1 5 v A G  9 ADD 1 1 1 1 NA", QT_HEADER]
    malformed_lines += [
        "",
        "# note",
        "NA NA NA NA NA NA NA NA NA NA NA NA NA",
        "1 6 v  G 0.1 9 ADD 1 1 1 400 NA",
        "1 6 v A",
    ]
    series = [
        ("qt/chunk", "ldl_adj"),
        ("qt/chunk", "fev1.pct"),
        ("bt/chunk", "2_asthma"),
        ("gene/a/chrom", "bmi"),
    ]
    for stem, trait in series:
        extension, format_path = (
            stem.partition("/")[0],
            f"results/{stem}_{{}}_{trait}.assoc.gz".format,
        )
        files += [
            (
                format_path(1),
                timestamp_for_day(day),
                generate_result_text(rng, extension, 130),
            )
            for day in (2, 8, 9.25)
        ]
        files += [
            files[-1],
            (
                format_path(2),
                timestamp_for_day(3),
                generate_result_text(rng, extension, 20),
            ),
        ]
        files += [
            (format_path(2), timestamp_for_day(10), rng.choice(["", f"{QT_HEADER}\n"]))
        ]
        files += [
            (
                format_path(len(trait)),
                timestamp_for_day(4),
                "\n".join(["#x", "", QT_HEADER, *malformed_lines]),
            ),
            (format_path("x"), timestamp_for_day(4), "other"),
        ]
    files.append(
        (
            "results/qt/chunk_03_ldl_adj.assoc.gz",
            timestamp_for_day(5),
            "GENPOS LOG10P\n" + "4 0.5\n" * 10_050,
        )
    )
    return {"run_files": table(files, "file_path landed_at content", "sts")}
