"""Read a study's raw inputs from a directory of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators.variant_qc import Genotypes
from locusmill.runtime.files import StoredPath
from locusmill.sources.manifests import ChunkManifest, parse_chromosomes

# Read schema for each table. Phenotype and covariate schemas are inferred from their files.
SCHEMAS = {
    "missense_scores": (
        "chrom string, pos bigint, ref string, alt string, uniprot_id string, transcript_id string, "
        "am_pathogenicity float"
    ),
    "protein_genes": "entry string, gene_names string",
    "gene_models": "chrom string, feature string, start_pos bigint, end_pos bigint, strand string, attributes string",
    "plof_variants": "variant_id string, gene string",
    "enhancer_links": (
        "cell_type string, chrom string, start_pos string, end_pos string, target_gene string, score string"
    ),
    "seq_variants": (
        "variant_idx bigint, chrom string, pos bigint, variant_id string, ref string, alt string, filter_status string"
    ),
    "genotype_calls": "variant_idx bigint, sample_idx bigint, dosage int",
    "array_genotypes": (
        "marker_id string, chrom string, pos bigint, ref string, alt string, array_batch bigint, packed binary"
    ),
    "cohort_samples": "sample_idx bigint, psam_line string, array_batch bigint, array_slot int",
    "run_files": "file_path string, landed_at timestamp, content string",
    "genotype_files": "file_path string, content binary",
    "fileset_regions": "region_id bigint, fileset string, chrom string, start_pos bigint, end_pos bigint",
}
CHUNK_MANIFEST = "manifests/chunks.tsv"
CHROMOSOME_MANIFEST = "manifests/chroms.tsv"


@dataclass(frozen=True)
class StudyTables:
    """Reader for tables stored at ``<folder>/<name>.parquet``, as a single file or a directory of part files."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            f"{self.folder}/{name}.parquet", "parquet", SCHEMAS.get(name)
        )

    def stream(self, name: str, bytes_per_batch: int = 64 << 30) -> DataFrame:
        """Read a table as a file stream. If it is a directory, newly added files are also picked up."""
        path = f"{self.folder}/{name}.parquet"
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        if StoredPath(self.spark, path).is_folder():
            return reader.parquet(path)
        # The file stream source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def genotypes(self) -> Genotypes:
        return Genotypes(
            self["seq_variants"], self["cohort_samples"], self["genotype_calls"]
        )

    def delivered_text(self, file_path: str) -> DataFrame:
        """Return one row with the ``content`` of a file's latest delivery, or null if it was never delivered."""
        deliveries = self["run_files"].where(F.col("file_path") == file_path)
        return deliveries.agg(F.max_by("content", "landed_at").alias("content"))

    def chunk_manifest(self) -> ChunkManifest:
        return ChunkManifest.parse(self.delivered_text(CHUNK_MANIFEST))

    def chromosomes(self) -> list[str]:
        return parse_chromosomes(self.delivered_text(CHROMOSOME_MANIFEST))
