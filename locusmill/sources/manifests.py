"""Parse the manifests of regions and chromosomes to test, and the storage listings used to build them.

Each parser takes a single-row DataFrame with a ``content`` column, read from a file or a table of deliveries.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.functions.identifiers import file_stem, strip_chr
from locusmill.functions.text import COUNT_PATTERN, parse_strict
from locusmill.runtime.sizing import collect_with_limit, create_literal_df
from locusmill.sources.text_files import write_lines

MAX_MANIFEST_LINES = 100_000
CHUNK_MANIFEST_FIELDS = 10
# The variant, sample and genotype file types of a fileset, and their path and ID columns.
FILE_KINDS = ("pvar", "psam", "pgen")
FILE_COLUMNS = (
    *(f"{kind}_path" for kind in FILE_KINDS),
    *(f"{kind}_id" for kind in FILE_KINDS),
)


class Fileset(NamedTuple):
    pvar: str
    psam: str
    pgen: str


class Region(NamedTuple):
    chunk_id: int
    chrom: str
    start_pos: int
    end_pos: int


@dataclass(frozen=True)
class ChunkManifest:
    """The regions of a scan, numbered by non-empty line. Malformed lines still consume a chunk ID."""

    regions: tuple[Region, ...]
    malformed: tuple[int, ...] = ()

    @classmethod
    def parse(cls, text_df: DataFrame) -> ChunkManifest:
        lines = _split_tsv_lines(text_df).select(
            "line_no",
            strip_chr(F.get("fields", 0)),
            *(
                parse_strict(F.get("fields", idx), COUNT_PATTERN, "bigint")
                for idx in (1, 2)
            ),
            F.when(F.size("fields") == CHUNK_MANIFEST_FIELDS, True),
        )
        rows = sorted(
            collect_with_limit(lines, MAX_MANIFEST_LINES, "lines in the chunk manifest")
        )
        return cls(
            tuple(Region(*row[:4]) for row in rows if None not in tuple(row)),
            tuple(row.line_no for row in rows if None in tuple(row)),
        )

    @property
    def chunk_ids(self) -> list[int]:
        return [region.chunk_id for region in self.regions]

    def only(self, chunk_ids: Collection[int]) -> ChunkManifest:
        selected_ids = set(chunk_ids)
        return ChunkManifest(
            tuple(region for region in self.regions if region.chunk_id in selected_ids)
        )

    def spans(self) -> list[tuple[str, int, int]]:
        """Return each chromosome with the minimum start and maximum end position of its regions."""
        spans: dict[str, tuple[int, int]] = {}
        for _, chrom, start_pos, end_pos in self.regions:
            min_start, max_end = spans.get(chrom, (start_pos, end_pos))
            spans[chrom] = min(min_start, start_pos), max(max_end, end_pos)
        return [(chrom, *span) for chrom, span in spans.items()]

    def table(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            self.regions,
            "chunk_id int, chrom string, start_pos bigint, end_pos bigint",
        )


def parse_filesets(text_df: DataFrame) -> list[Fileset]:
    """Return the distinct filesets of either manifest type, in order. Lines end in three paths and three IDs."""
    lines = _split_tsv_lines(text_df).where(F.size("fields") > len(FILE_COLUMNS))
    paths_df = lines.select(
        "line_no", F.slice("fields", -len(FILE_COLUMNS), len(FILE_KINDS))
    )
    rows = collect_with_limit(paths_df, MAX_MANIFEST_LINES, "lines in the manifest")
    return list(dict.fromkeys(Fileset(*paths) for _, paths in sorted(rows)))


def parse_regions(text_df: DataFrame) -> DataFrame:
    """Return the regions of a chunk manifest, with each line's genotype file path as ``fileset``."""
    fileset = F.try_element_at(
        "fields", F.lit(FILE_COLUMNS.index("pgen_path") - len(FILE_COLUMNS))
    ).alias("fileset")
    filesets = _split_tsv_lines(text_df).select(
        F.col("line_no").alias("chunk_id"), fileset
    )
    return (
        ChunkManifest.parse(text_df)
        .table(text_df.sparkSession)
        .join(filesets, "chunk_id")
    )


def parse_chromosomes(text_df: DataFrame) -> list[str]:
    """Return the distinct ``chr<name>`` entries of a chromosome manifest, in order, without the ``chr`` prefix."""
    chrom_col = F.get("fields", 0)
    lines = (
        _split_tsv_lines(text_df)
        .where(chrom_col.startswith("chr"))
        .select("line_no", strip_chr(chrom_col))
    )
    rows = collect_with_limit(
        lines, MAX_MANIFEST_LINES, "lines in the chromosome manifest"
    )
    return list(dict.fromkeys(chrom for _, chrom in sorted(rows)))


def build_fileset_catalog(
    pvar_listing: DataFrame, psam_listing: DataFrame, pgen_listing: DataFrame
) -> DataFrame:
    """Inner join the three storage listings on file stem, keeping only complete filesets."""

    def parse_listing(kind: str, listing: DataFrame) -> DataFrame:
        path = F.get("fields", 3)
        object_id = F.get("fields", 4)
        valid = _split_tsv_lines(listing).where((path != "") & (object_id != ""))
        return valid.select(
            file_stem(path).alias("stem"),
            path.alias(f"{kind}_path"),
            object_id.alias(f"{kind}_id"),
        )

    listings = map(
        parse_listing, FILE_KINDS, (pvar_listing, psam_listing, pgen_listing)
    )
    return reduce(lambda left, right: left.join(right, "stem"), listings).select(
        "stem", *FILE_COLUMNS
    )


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write a catalog in the chromosome manifest format: stem, three paths, three IDs."""
    columns = ["stem", *FILE_COLUMNS]
    write_lines(catalog.orderBy(columns), path, columns)


def _split_tsv_lines(text_df: DataFrame) -> DataFrame:
    lines = text_df.select(F.posexplode(F.array_remove(F.split("content", "\n"), "")))
    return lines.select(
        (F.col("pos") + 1).alias("line_no"), F.split("col", "\t").alias("fields")
    )
