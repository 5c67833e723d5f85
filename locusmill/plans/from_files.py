"""Load study inputs from genotype filesets and text files instead of Parquet tables."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusmill.operators.cohort import SheetLayout
from locusmill.plans.genotype_store import (
    read_genotypes,
    store_genotypes,
    read_store_source,
)
from locusmill.plans.study import StudyInputs
from locusmill.runtime.scratch import materialize
from locusmill.sources.hard_calls import HardCallFiles
from locusmill.sources.loco_files import import_loco
from locusmill.sources.manifests import Fileset
from locusmill.sources.sample_files import read_sample_attributes


@dataclass(frozen=True)
class StudyFiles:
    """Input files for a study.

    Requires either the ``array`` fileset for the first stage, or a ``loco_index`` of precomputed predictions.
    """

    sequence: Sequence[Fileset]
    phenotypes: str
    covariates: str
    array: Fileset | None = None
    loco_index: str | None = None
    sequence_layout: SheetLayout = "headerless"
    array_layout: SheetLayout = "headered"

    def load(
        self, spark: SparkSession, store_path: str, regions: DataFrame | None = None
    ) -> StudyInputs:
        """Ingest the sequence filesets into the genotype store unless already present, and read the other inputs.

        If ``regions`` is given, it must have a ``fileset`` column, and only records in those regions are decoded.
        """
        filesets_hash = hashlib.sha256(repr(list(self.sequence)).encode()).hexdigest()
        fingerprint = (
            filesets_hash
            if regions is None
            else f"{filesets_hash} {regions.select(F.bit_xor(F.xxhash64('*'))).first()[0]}"
        )
        if read_store_source(spark, store_path) not in (filesets_hash, fingerprint):
            files = HardCallFiles.open(spark, self.sequence, self.sequence_layout)
            store_genotypes(
                (files if regions is None else files.in_regions(regions)).genotypes(),
                store_path,
                fingerprint,
            )
        genotypes = read_genotypes(spark, store_path)
        attribute_dfs = read_sample_attributes(
            spark, self.phenotypes
        ), read_sample_attributes(spark, self.covariates)
        if self.loco_index:
            loco, chromosomes = import_loco(spark, self.loco_index, genotypes.samples)
            return StudyInputs.of(
                genotypes, *attribute_dfs, loco=loco, loco_chromosomes=chromosomes
            )
        if self.array is None:
            raise ValueError(
                "a study needs an array fileset or an index of predictions"
            )
        array_files = HardCallFiles.open(spark, [self.array], self.array_layout)
        aligned_genotypes = replace(
            genotypes, samples=materialize(array_files.place(genotypes.samples))
        )
        return StudyInputs.of(
            aligned_genotypes,
            *attribute_dfs,
            array=materialize(array_files.packed_rows()),
        )
