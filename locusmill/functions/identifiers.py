"""Column expressions for variant, chromosome, transcript, gene and file identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from locusmill.functions.text import ColumnOrName, as_column

# First field of a variant id. It must match the ids in the genotype files.
DEFAULT_ID_PREFIX = "DRAGEN"

AUTOSOMES = tuple(str(number) for number in range(1, 23))
# The chromosomes that have a polygenic prediction. Text formats number them from 1, so X is 23.
NUMBERED_CHROMOSOMES = (*AUTOSOMES, "X")


def strip_chr(chrom: ColumnOrName) -> Column:
    """Remove the ``chr`` prefix if present, e.g. ``chr1`` becomes ``1``."""
    chrom = as_column(chrom)
    return F.when(chrom.startswith("chr"), F.substr(chrom, F.lit(4))).otherwise(chrom)


def add_chr(chrom: ColumnOrName) -> Column:
    """Add the ``chr`` prefix, e.g. ``1`` becomes ``chr1``. Nulls are preserved."""
    return F.concat(F.lit("chr"), chrom)


def is_autosome(chrom: ColumnOrName) -> Column:
    return as_column(chrom).rlike(r"^(?:[1-9]|1[0-9]|2[0-2])\z")


def variant_id(
    prefix: str,
    chrom: ColumnOrName,
    pos: ColumnOrName,
    ref: ColumnOrName,
    alt: ColumnOrName,
) -> Column:
    """Build a ``PREFIX:chr1:123:A:G`` id without normalizing its parts. Return null if any part is null."""
    colon = F.lit(":")
    return F.concat(
        F.lit(f"{prefix}:"),
        chrom,
        colon,
        as_column(pos).cast("string"),
        colon,
        ref,
        colon,
        alt,
    )


def record_id(prefix: str) -> Column:
    """Build the expected id for a variant table row. Multiallelic records use the first alternate allele."""
    return variant_id(
        prefix, add_chr("chrom"), "pos", "ref", F.substring_index("alt", ",", 1)
    )


def is_variant_id(identifier: ColumnOrName) -> Column:
    """Check whether an id has five non-empty colon-separated fields, with a position in the third."""
    return as_column(identifier).rlike(r"^[^:]+:[^:]+:[0-9]{1,9}:[^:]+:[^:]+\z")


def chrom_from_id(identifier: ColumnOrName) -> Column:
    return F.substring_index(F.substring_index(identifier, ":", 2), ":", -1)


def id_pos(identifier: ColumnOrName) -> Column:
    return F.substring_index(F.substring_index(identifier, ":", 3), ":", -1).try_cast(
        "bigint"
    )


def result_id(
    chrom: ColumnOrName, pos: ColumnOrName, allele0: ColumnOrName, allele1: ColumnOrName
) -> Column:
    """Build the ``chr1-123-A-G`` variant id used in merged results. Null parts are skipped."""
    return F.concat_ws("-", chrom, as_column(pos).cast("string"), allele0, allele1)


def strip_version(transcript: ColumnOrName) -> Column:
    """Remove the version suffix from a transcript id, e.g. ``T1.4`` becomes ``T1``."""
    return F.regexp_replace(transcript, r"\.[0-9]+\z", "")


def primary_symbol(gene_names: ColumnOrName) -> Column:
    """Return the first of a protein's space-separated gene names."""
    return F.substring_index(gene_names, " ", 1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)
