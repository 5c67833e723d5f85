"""DuckDB SQL equivalents of the mask membership and burden genotype queries."""

from locusmill.queries.annotation_sql import CODING_MASKS, CODING_SET_MEMBERS
from locusmill.queries.cohort_sql import ANALYSED_SAMPLES
from locusmill.queries.genotypes_sql import rare_variants_sql, allele_statistics_sql


def mask_members_sql(
    set_members_sql: str, masks_sql: str, aaf_bins: tuple[float, ...] = (0.001, 0.01)
) -> str:
    bin_exprs = ", ".join(
        f"if(aaf <= {max_aaf}, '{max_aaf}', NULL)" for max_aaf in aaf_bins
    )
    return f"""
    WITH annotated AS MATERIALIZED (
        SELECT gene, v.chrom, mask_name, variant_idx, a.aaf, a.mac, passes_quantitative
        FROM seq_variants v
        JOIN ({set_members_sql}) USING (chrom, variant_id)
        JOIN ({rare_variants_sql(max(aaf_bins))}) USING (variant_idx)
        JOIN ({allele_statistics_sql(ANALYSED_SAMPLES)}) a USING (variant_idx)
        JOIN (SELECT mask_name, unnest(string_split(categories, ',')) AS category FROM ({masks_sql})) USING (category)
        WHERE a.mac > 0
    )
    SELECT DISTINCT gene, chrom, mask_name, aaf_bin, variant_idx, aaf, mac, passes_quantitative
    FROM (SELECT *, unnest([{bin_exprs}, if(mac = 1, 'singleton', NULL)]) AS aaf_bin FROM annotated)
    WHERE aaf_bin IS NOT NULL"""


MASK_MEMBERS = mask_members_sql(CODING_SET_MEMBERS, CODING_MASKS)
# AAF bins for the additive study: 0.005 and 0.05 for its burden tests, 0.01 for its kernel tests.
ADDITIVE_MEMBERS = mask_members_sql(
    CODING_SET_MEMBERS, CODING_MASKS, (0.005, 0.01, 0.05)
)

BURDEN_GENOTYPES = f"""
SELECT gene, chrom, mask_name, aaf_bin, sample_idx, max(dosage) AS max_dosage, sum(dosage)::BIGINT AS sum_dosage
FROM (
    SELECT *, count(*) OVER (PARTITION BY gene, chrom, mask_name, aaf_bin) AS n_members
    FROM ({MASK_MEMBERS}) WHERE passes_quantitative
)
JOIN genotype_calls USING (variant_idx)
WHERE sample_idx IN (SELECT sample_idx FROM ({ANALYSED_SAMPLES}))
GROUP BY gene, chrom, mask_name, aaf_bin, sample_idx, n_members
HAVING max(dosage) > 0 OR count(*) FILTER (dosage IS NULL) = n_members
"""
