"""Run a job of the library on files: ``python -m locusmill <job> --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from locusmill.functions.identifiers import DEFAULT_ID_PREFIX
from locusmill.operators.burden import MaskRules
from locusmill.operators.cohort import StudyDesign
from locusmill.operators.gene_maps import GeneMap, start_sites, extract_transcript_genes
from locusmill.operators.links import DEFAULT_MAX_DISTANCE, DEFAULT_MIN_SCORE
from locusmill.operators.markers import DEFAULT_BLOCK_SIZE
from locusmill.operators.results import ALL_KINDS, BINARY, VARIANT_KINDS
from locusmill.operators.scores import DEFAULT_THRESHOLDS
from locusmill.operators.variant_qc import (
    RARE_VARIANT_FILTER,
    SINGLE_VARIANT_FILTER,
    VariantFilter,
)
from locusmill.plans.from_files import StudyFiles
from locusmill.plans.gene_study import (
    GENE_TESTS,
    MASK_TESTS,
    GeneStudyOptions,
    run_gene_study,
)
from locusmill.plans.genotype_store import read_table
from locusmill.plans.gwas import GwasOptions, run_gwas
from locusmill.plans.merge import merge_results
from locusmill.plans.regulatory_masks import build_interval_masks, build_intervals
from locusmill.plans.score_masks import build_score_masks
from locusmill.plans.study import StudyInputs
from locusmill.plans.whole_genome import read_loco
from locusmill.runtime.reports import JobResult
from locusmill.runtime.session import build_session
from locusmill.sources import annotation_files as files
from locusmill.sources.hard_calls import fileset_variants
from locusmill.sources.loco_files import with_sample_names, write_wide_loco
from locusmill.sources.manifests import (
    ChunkManifest,
    Fileset,
    build_fileset_catalog,
    parse_chromosomes,
    parse_filesets,
    parse_regions,
    write_catalog,
)
from locusmill.sources.mask_files import BundleFiles
from locusmill.sources.result_files import read_result_slices
from locusmill.sources.text_files import read_whole_text


def score_masks(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Turn missense scores into the annotation, set and mask files of a gene study."""
    gene_map = GeneMap.by_accession()
    if given.protein_map:
        gene_map = GeneMap.by_protein(files.read_protein_map(spark, given.protein_map))
    elif given.transcript_map:
        gene_map = GeneMap.by_transcript(
            files.read_transcript_map(spark, given.transcript_map)
        )
    elif given.gtf:
        gene_map = GeneMap.by_transcript(
            extract_transcript_genes(files.read_gene_models(spark, given.gtf))
        )
    listed = (
        files.read_loss_of_function(spark, given.loss_of_function)
        if given.loss_of_function
        else None
    )
    scores = files.read_scores(spark, given.scores)
    return build_score_masks(
        scores, given.out, gene_map, listed, given.thresholds, given.id_prefix
    )


def intervals(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Merge the confident enhancer-gene links of several cell types into one interval file."""
    sites = None
    if given.start_sites:
        sites = files.read_start_sites(spark, given.start_sites)
    elif given.gtf:
        sites = start_sites(files.read_gene_models(spark, given.gtf))
    links = files.read_links(spark, given.links)
    return build_intervals(
        links, given.out, sites, given.min_score, given.max_distance, given.cap_scope
    )


def interval_masks(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Find the sequenced variants in each interval and write the files of a regulatory gene study."""
    manifest = read_whole_text(spark, given.manifest)
    variants = fileset_variants(spark, parse_filesets(manifest))
    chromosomes = parse_chromosomes(manifest)
    return build_interval_masks(
        variants,
        chromosomes,
        given.intervals,
        given.out,
        given.id_prefix,
        given.coordinates,
    )


def catalog(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Match storage listings of variant, sample and genotype files into a manifest of complete filesets."""
    filesets = build_fileset_catalog(
        *(read_whole_text(spark, path) for path in given.listings)
    )
    write_catalog(filesets, f"{given.out}/filesets.tsv")
    return JobResult(filesets, {"filesets": filesets.count()})


def gwas(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Test every sequenced variant in the regions of a chunk manifest against every trait."""
    options = GwasOptions(
        block_size=given.block_size,
        merge=given.merge,
        min_mac=given.min_mac,
        strict=given.strict,
    )
    text = read_whole_text(spark, given.manifest)
    inputs, design = _load_study(spark, given, parse_regions(text))
    return run_gwas(
        inputs, design, given.kind, ChunkManifest.parse(text), given.out, options
    )


def gene_study(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Test the rare variants of every gene on the chromosomes of a manifest against every trait."""
    variant_filter = VariantFilter(given.min_mac, given.max_maf)
    rules = MaskRules(
        variant_filter,
        tuple(given.aaf_bins),
        given.collapse,
        kernel_max_aaf=given.kernel_max_aaf,
    )
    options = GeneStudyOptions(
        block_size=given.block_size,
        merge=given.merge,
        rules=rules,
        tests=tuple(given.tests),
    )
    bundle = BundleFiles(*given.bundle)
    chromosomes = parse_chromosomes(read_whole_text(spark, given.manifest))
    return run_gene_study(
        *_load_study(spark, given), given.kind, bundle, chromosomes, given.out, options
    )


def export_predictions(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Write a study's saved LOCO predictions as wide text with an index, for other studies and other software."""
    samples = read_table(
        spark, given.genotype_store or f"{given.study}/genotypes", "samples"
    )
    loco = with_sample_names(read_loco(spark, given.study), samples, given.traits)
    return JobResult(loco, {"index": write_wide_loco(loco, given.traits, given.out)})


def merge(spark: SparkSession, given: argparse.Namespace) -> JobResult:
    """Gather folders of gzip result files into one Parquet table."""
    return merge_results(
        read_result_slices(spark, given.folders, given.kind), given.kind, given.out
    )


def _load_study(
    spark: SparkSession, given: argparse.Namespace, regions: DataFrame | None = None
) -> tuple[StudyInputs, StudyDesign]:
    inputs = StudyFiles(
        parse_filesets(read_whole_text(spark, given.manifest)),
        given.phenotypes,
        given.covariates,
        Fileset(*given.array) if given.array else None,
        given.predictions,
        given.sheet_layout,
    ).load(spark, given.genotype_store or f"{given.out}/genotypes", regions)
    names = tuple(given.traits or inputs.phenotypes.columns[2:])
    traits = {"binary" if given.kind == BINARY else "quantitative": names}
    terms = {
        "covariates": tuple(given.adjust_for),
        "categorical": tuple(given.categorical),
    }
    return inputs, StudyDesign(
        **traits, **terms, refuse_invalid_traits=not given.force_traits
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="locusmill", description="Genetic association studies on Spark."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable[[SparkSession, argparse.Namespace], JobResult],
    ) -> Callable[..., argparse.Action]:
        own = jobs.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        own.add_argument("--out", required=True, help="output folder")
        return own.add_argument

    option = job(score_masks)
    option(
        "--scores",
        required=True,
        help="ten-column TSV of missense scores, plain or gzip",
    )
    option(
        "--protein-map",
        help="TSV with the columns Entry and Gene Names; preferred to the next two",
    )
    option("--transcript-map", help="headerless TSV of transcripts and genes")
    option("--gtf", help="gene models to take the transcript map from")
    option("--loss-of-function", help="headerless TSV of variant ids and genes")
    option(
        "--thresholds",
        nargs="+",
        type=float,
        default=DEFAULT_THRESHOLDS,
        help="lowest score of each category",
    )
    option(
        "--id-prefix", default=DEFAULT_ID_PREFIX, help="first field of the variant ids"
    )

    option = job(intervals)
    option(
        "--links",
        required=True,
        nargs=2,
        action="append",
        metavar=("LABEL", "TSV"),
        help="once per cell type",
    )
    option(
        "--min-score",
        type=float,
        default=DEFAULT_MIN_SCORE,
        help="lowest score of a confident link",
    )
    option(
        "--start-sites",
        help="headerless TSV of chromosome, position and gene, which turns the distance cap on",
    )
    option("--gtf", help="gene models to take the start sites from")
    option(
        "--max-distance",
        type=int,
        default=DEFAULT_MAX_DISTANCE,
        help="the distance cap, in bases",
    )
    option(
        "--cap-scope",
        choices=("gene", "link"),
        default="gene",
        help="what a link beyond the cap removes",
    )

    option = job(interval_masks)
    option("--manifest", required=True, help="chromosome manifest")
    option("--intervals", required=True, help="five-column interval file")
    option(
        "--id-prefix", default=DEFAULT_ID_PREFIX, help="first field of the variant ids"
    )
    option(
        "--coordinates",
        choices=("raw", "bed"),
        default="raw",
        help="how interval edges are read",
    )

    option = job(catalog)
    option("--listings", required=True, nargs=3, metavar=("PVAR", "PSAM", "PGEN"))

    option = job(gwas)
    _add_study_options(option, "chunk manifest", SINGLE_VARIANT_FILTER)
    option(
        "--strict",
        action="store_true",
        help="test only well-called, unfiltered, biallelic SNPs",
    )

    option = job(gene_study)
    _add_study_options(option, "chromosome manifest", RARE_VARIANT_FILTER)
    option("--bundle", required=True, nargs=3, metavar=("ANNOTATIONS", "SETS", "MASKS"))
    option(
        "--max-maf",
        type=float,
        default=RARE_VARIANT_FILTER.max_maf,
        help="over all samples",
    )
    option(
        "--aaf-bins",
        nargs="+",
        type=float,
        default=MaskRules.aaf_bins,
        help="frequency bounds of the burdens",
    )
    option(
        "--collapse",
        choices=("max", "sum"),
        default=MaskRules.collapse,
        help="how members make a burden",
    )
    option(
        "--kernel-max-aaf",
        type=float,
        default=MaskRules.kernel_max_aaf,
        help="frequency bound of kernel tests",
    )
    option(
        "--tests",
        nargs="*",
        choices=(*MASK_TESTS, *GENE_TESTS),
        default=GeneStudyOptions.tests,
    )

    option = job(export_predictions)
    option("--study", required=True, help="output folder of the study")
    option("--traits", required=True, nargs="+")
    option("--genotype-store", help="as given to the study")

    option = job(merge)
    option("--kind", required=True, choices=ALL_KINDS)
    option("--folders", required=True, nargs="+")
    return parser


def _add_study_options(
    option: Callable[..., argparse.Action], manifest: str, variant_filter: VariantFilter
) -> None:
    option(
        "--kind",
        required=True,
        choices=VARIANT_KINDS,
        help="quantitative or binary traits",
    )
    option(
        "--manifest",
        required=True,
        help=f"{manifest}, which also names the sequence filesets",
    )
    option(
        "--phenotypes",
        required=True,
        help="white-space-separated file with FID, IID and the traits",
    )
    option(
        "--covariates",
        required=True,
        help="white-space-separated file with FID, IID and the covariates",
    )
    option("--traits", nargs="+", help="by default, all columns of the phenotypes")
    option("--adjust-for", nargs="*", default=(), help="covariates of every model")
    option(
        "--categorical", nargs="*", default=(), help="covariates that are categories"
    )
    option(
        "--force-traits",
        action="store_true",
        help="only warn of traits whose values don't suit their kind",
    )
    option(
        "--array",
        nargs=3,
        metavar=("PVAR", "PSAM", "PGEN"),
        help="fileset of the whole-genome model",
    )
    option(
        "--predictions",
        help="index of wide LOCO files, to use instead of fitting that model",
    )
    option(
        "--block-size",
        type=int,
        default=DEFAULT_BLOCK_SIZE,
        help="markers per block of that model",
    )
    option(
        "--min-mac", type=int, default=variant_filter.min_mac, help="over all samples"
    )
    option(
        "--sheet-layout",
        choices=("headerless", "headered"),
        default="headerless",
        help="of the sequence samples",
    )
    option(
        "--genotype-store", help="folder for the decoded calls, which studies can share"
    )
    option(
        "--merge",
        action="store_true",
        help="also write all results as one Parquet table",
    )


def main(arguments: Sequence[str] | None = None) -> None:
    given = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    print(json.dumps(given.run(build_session(), given).report))


if __name__ == "__main__":
    main()
