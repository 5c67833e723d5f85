"""DuckDB SQL equivalents of the genotype queries."""

from locusmill.queries.cohort_sql import CLEANED_TRAITS


def _file_lines_sql(file_path: str) -> str:
    return f"""
    SELECT generate_subscripts(lines, 1) AS line_no, string_split(unnest(lines), chr(9)) AS fields
    FROM (
        SELECT list_filter(string_split(arg_max(content, landed_at), chr(10)), lambda line: line != '') AS lines
        FROM run_files WHERE file_path = '{file_path}'
    )"""


def _file_listing_sql(kind: str) -> str:
    return f"""
    SELECT split_part(string_split(fields[4], '/')[-1], '.', 1) AS stem,
           fields[4] AS {kind}_path, fields[5] AS {kind}_id
    FROM ({_file_lines_sql(f"listings/{kind}.tsv")}) WHERE fields[4] != '' AND fields[5] != ''"""


COMPLETE_FILESETS = f"""
SELECT stem, pvar_path, psam_path, pgen_path, pvar_id, psam_id, pgen_id
FROM ({_file_listing_sql("pvar")}) JOIN ({_file_listing_sql("psam")}) USING (stem) JOIN ({_file_listing_sql("pgen")}) USING (stem)
"""

LISTED_VARIANTS = f"""
SELECT * FROM seq_variants WHERE 'chr' || chrom IN (SELECT fields[1] FROM ({_file_lines_sql("manifests/chroms.tsv")}))
"""

VARIANTS_BY_CHUNK = f"""
WITH regions AS (
    SELECT line_no::INTEGER AS chunk_id, regexp_replace(fields[1], '^chr', '') AS chrom,
           try_cast(fields[2] AS BIGINT) AS start_pos, try_cast(fields[3] AS BIGINT) AS end_pos
    FROM ({_file_lines_sql("manifests/chunks.tsv")})
    WHERE len(fields) = 10 AND fields[2] SIMILAR TO '[0-9]{{1,18}}' AND fields[3] SIMILAR TO '[0-9]{{1,18}}'
)
SELECT variant_idx, chunk_id, chrom, pos, start_pos, end_pos
FROM seq_variants JOIN regions USING (chrom) WHERE pos BETWEEN start_pos AND end_pos
"""

KNOWN_SAMPLE_CALLS = (
    "SELECT * FROM genotype_calls SEMI JOIN cohort_samples USING (sample_idx)"
)


def allele_statistics_sql(samples_sql: str) -> str:
    return f"""
    WITH group_samples AS ({samples_sql}),
    tallied AS (
        SELECT variant_idx, (SELECT count(*) FROM group_samples) AS n, coalesce(sum(dosage), 0)::BIGINT AS ac,
               count(sample_idx) - count(dosage) AS n_missing
        FROM seq_variants
        LEFT JOIN (SELECT * FROM genotype_calls SEMI JOIN group_samples USING (sample_idx)) USING (variant_idx)
        GROUP BY variant_idx
    )
    SELECT variant_idx, n - n_missing AS n_called, ac, ac / nullif(2 * n_called, 0) AS aaf,
           least(ac, 2 * n_called - ac) AS mac, mac / nullif(2 * n_called, 0) AS maf,
           n_missing / nullif(n, 0) AS missing_rate
    FROM tallied"""


ALLELE_STATISTICS = allele_statistics_sql("SELECT sample_idx FROM cohort_samples")

_WELL_CALLED = """
missing_rate <= 0.05 AND coalesce(filter_status, '.') IN ('.', 'PASS') AND alt != '.' AND alt NOT LIKE '%,%'"""

SINGLE_TEST_VARIANTS = f"""
SELECT variant_idx, chrom, pos, mac, missing_rate,
       {_WELL_CALLED} AND length(ref) = 1 AND length(alt) = 1 AS passes_strict
FROM seq_variants JOIN ({ALLELE_STATISTICS}) USING (variant_idx)
WHERE mac >= 10 AND variant_idx IN (SELECT variant_idx FROM ({VARIANTS_BY_CHUNK}))
"""


def rare_variants_sql(max_maf: float) -> str:
    return f"""
    SELECT variant_idx, chrom, pos, mac, maf, missing_rate, {_WELL_CALLED} AS passes_quantitative
    FROM ({LISTED_VARIANTS}) JOIN ({ALLELE_STATISTICS}) USING (variant_idx)
    WHERE mac >= 2 AND maf <= {max_maf}"""


RARE_VARIANTS = rare_variants_sql(0.01)


def _case_control_frequencies_sql(trait: str) -> str:
    cases, controls = (
        allele_statistics_sql(f"SELECT * FROM ({CLEANED_TRAITS}) WHERE {trait} = {y}")
        for y in (1, 0)
    )
    return f"""
    SELECT '{trait}' AS phenotype, variant_idx,
           (cases.ac + controls.ac) / nullif(2 * (cases.n_called + controls.n_called), 0) AS a1freq,
           cases.aaf AS a1freq_cases, controls.aaf AS a1freq_controls,
           cases.n_called + controls.n_called AS n, cases.n_called AS n_cases, controls.n_called AS n_controls
    FROM ({cases}) cases JOIN ({controls}) controls USING (variant_idx)"""


CASE_CONTROL_FREQUENCIES = f"{_case_control_frequencies_sql('diabetes')} UNION ALL {_case_control_frequencies_sql('gout')}"

# Decode the genotype calls in each packed row. Any marker/sample pair not returned is a missing call.
_ARRAY_CODES = """
SELECT marker_id, sample_idx,
       (('0x' || substr(hex(packed), 2 * (array_slot // 4) + 1, 2))::INTEGER >> (2 * (array_slot % 4))) & 3 AS code
FROM array_genotypes JOIN cohort_samples USING (array_batch)
WHERE array_slot >= 0 AND array_slot < 4 * octet_length(packed)
"""

CALLS_PER_SAMPLE = f"""
SELECT sample_idx, n_het, n_hom_alt, markers - n_called AS n_missing, n_called / markers AS call_rate
FROM (
    SELECT sample_idx, count(*) FILTER (code = 1) AS n_het, count(*) FILTER (code = 2) AS n_hom_alt,
           count(*) FILTER (code < 3) AS n_called, (SELECT count(DISTINCT marker_id) FROM array_genotypes) AS markers
    FROM cohort_samples LEFT JOIN ({_ARRAY_CODES}) USING (sample_idx) GROUP BY sample_idx
)
"""

MARKER_BLOCKS = """
SELECT marker_id, chrom, pos, (place // 500)::INTEGER AS block_id, (place % 500)::INTEGER AS block_offset
FROM (
    SELECT *, row_number() OVER (PARTITION BY chrom ORDER BY pos, marker_id) - 1 AS place
    FROM (SELECT DISTINCT marker_id, chrom, pos FROM array_genotypes)
)
"""

MARKER_SCREEN = f"""
WITH counted AS (
    SELECT marker_id, count(*) FILTER (code = 0) AS n_hom_ref, count(*) FILTER (code = 1) AS n_het,
           count(*) FILTER (code = 2) AS n_hom_alt, count(*) FILTER (code < 3) AS n,
           (SELECT count(*) FROM cohort_samples) AS samples
    FROM (SELECT DISTINCT marker_id FROM array_genotypes) LEFT JOIN ({_ARRAY_CODES}) USING (marker_id)
    GROUP BY marker_id
)
SELECT marker_id, n_hom_ref, n_het, n_hom_alt, samples - n AS n_missing, minor / nullif(2 * n, 0) AS maf,
       n_het / nullif(2 * n * maf * (1 - maf), 0) AS het_ratio,
       minor > 0 AND 100 * minor >= 2 * n AND 20 * (samples - n) <= samples
           AND 10 * n * n_het BETWEEN 4 * minor * (2 * n - minor) AND 6 * minor * (2 * n - minor) AS passes
FROM (SELECT *, n_het + 2 * least(n_hom_ref, n_hom_alt) AS minor FROM counted)
"""
