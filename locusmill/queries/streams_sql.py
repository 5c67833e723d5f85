"""DuckDB SQL equivalents of the streaming queries' results after all available input is processed."""

from locusmill.queries.annotation_sql import EDGE_HITS
from locusmill.queries.genotypes_sql import ALLELE_STATISTICS, KNOWN_SAMPLE_CALLS
from locusmill.queries.results_sql import (
    ACCEPTED_LINES,
    DELIVERIES,
    GENE_COLUMNS,
    data_lines_sql,
)

ALLELE_COUNTS = f"""
SELECT variant_idx, count(*) FILTER (dosage = 1) AS n_het, count(*) FILTER (dosage = 2) AS n_hom_alt,
       count(*) FILTER (dosage IS NULL) AS n_missing, ac, mac, mac >= 10 AS testable
FROM ({KNOWN_SAMPLE_CALLS}) JOIN ({ALLELE_STATISTICS}) USING (variant_idx) GROUP BY variant_idx, ac, mac
"""

REGULATORY_SPANS = f"""
SELECT gene, chrom, category, count(*) AS n_variants, min(pos) AS first_pos, max(pos) AS last_pos
FROM ({EDGE_HITS}) WHERE in_raw GROUP BY ALL
"""

GENE_RESULT_LINES = f"SELECT file_path, line_no, {GENE_COLUMNS} FROM ({ACCEPTED_LINES}) WHERE kind = 'gene'"

PROGRESS_BY_WINDOW = f"""
SELECT to_timestamp(floor(epoch(landed_at) / 21600) * 21600) AS window_start, kind, phenotype,
       count(DISTINCT (file_path, landed_at)) AS n_deliveries, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected, count(*) FILTER (accepted AND log10p > 7.30103) AS n_significant
FROM ({DELIVERIES}) LEFT JOIN ({data_lines_sql(DELIVERIES)}) USING (file_path, landed_at, kind, phenotype)
GROUP BY ALL
"""
