"""Map protein accessions and transcripts to genes, and genes to their transcription start sites."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import primary_symbol, strip_version
from locusmill.runtime.joins import join_lookup
from locusmill.runtime.sizing import BROADCAST_BYTES

# Estimated size of one accession-to-gene or transcript-to-gene entry in a broadcast hash table.
_ENTRY_BYTES = 160


@dataclass(frozen=True)
class GeneMap:
    """A lookup that maps score rows to genes.

    ``entries`` has ``map_key`` and a non-empty ``gene``. If ``entries`` is None, the key itself is used as the gene.
    """

    route: str
    entries: DataFrame | None

    @classmethod
    def by_protein(cls, proteins: DataFrame) -> GeneMap:
        """Build a map from the ``entry`` accession to the first symbol in ``gene_names``."""
        entries = proteins.select(
            F.col("entry").alias("map_key"), primary_symbol("gene_names").alias("gene")
        )
        return cls("protein", entries.where("gene != ''"))

    @classmethod
    def by_transcript(cls, transcripts: DataFrame) -> GeneMap:
        """Build a map from unversioned ``transcript_id`` to ``gene``."""
        return cls(
            "transcript",
            transcripts.selectExpr("transcript_id AS map_key", "gene").where(
                "gene != ''"
            ),
        )

    @classmethod
    def by_accession(cls) -> GeneMap:
        return cls("accession", None)

    def key(self) -> Column:
        """Return the join key expression for score rows."""
        return (
            strip_version("transcript_id")
            if self.route == "transcript"
            else F.col("uniprot_id")
        )

    def assign(self, scores: DataFrame) -> DataFrame:
        """Return each score row once per ``gene`` that it maps to.

        To avoid skew from very large proteins, either the map is broadcast or the rows are distributed by position.
        """
        if self.entries is None:
            return scores.withColumn("gene", self.key()).where("gene != ''")
        keyed_scores = scores.withColumn("map_key", self.key())
        salt_col = "pos" if "pos" in scores.columns else None
        return join_lookup(
            keyed_scores,
            self.entries,
            "map_key",
            self.entries.count(),
            salt_col,
            row_bytes=_ENTRY_BYTES,
            budget=BROADCAST_BYTES,
        ).drop("map_key")

    def unmapped(self, scores: DataFrame) -> DataFrame:
        """Return the keys whose scores are dropped because no gene matches: ``route``, ``map_key``, ``n_score_rows``."""
        key_counts = (
            scores.groupBy(
                F.lit(self.route).alias("route"), self.key().alias("map_key")
            )
            .agg(F.count("*").alias("n_score_rows"))
            .where("map_key IS NOT NULL")
        )
        if self.entries is None:
            return key_counts.where("map_key = ''")
        return key_counts.join(self.entries, "map_key", "left_anti").select(
            key_counts.columns
        )


def extract_transcript_genes(gene_models: DataFrame) -> DataFrame:
    """Return the distinct (``transcript_id``, ``gene``) pairs in a GTF annotation, with transcript versions stripped."""
    return (
        gene_models.where("feature = 'transcript'")
        .select(
            strip_version(_extract_gtf_attribute("transcript_id")),
            _extract_gtf_attribute("gene_name"),
        )
        .toDF("transcript_id", "gene")
        .dropna()
        .distinct()
    )


def start_sites(gene_models: DataFrame) -> DataFrame:
    """Return the start site of each GTF transcript that has a gene name: ``chrom``, ``tss_pos``, ``gene``."""
    return (
        gene_models.where("feature = 'transcript'")
        .select(
            "chrom",
            F.expr("if(strand = '-', end_pos, start_pos)"),
            _extract_gtf_attribute("gene_name"),
        )
        .toDF("chrom", "tss_pos", "gene")
        .where("gene IS NOT NULL")
    )


def _extract_gtf_attribute(name: str) -> Column:
    """Return the value of the first GTF attribute with exactly this name, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract("attributes", rf'(?:^|;) *{name} "([^"]*)" *(?:;|\z)', 1),
        F.lit(""),
    )
