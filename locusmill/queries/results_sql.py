"""DuckDB SQL equivalents of the result file queries."""

from locusmill.queries.annotation_sql import INTERVALS, NUMBER_PATTERN

DELIVERIES = r"""
SELECT DISTINCT file_path, landed_at, content, split_part(file_path, '/', 2) AS kind,
       regexp_extract(file_path, '/(?:chunk|chrom)_([0-9]+)_[^/]+$', 1) AS chunk,
       regexp_extract(file_path, '/(?:chunk|chrom)_[0-9]+_([^/]+)\.assoc\.gz$', 1) AS phenotype
FROM run_files
WHERE file_path SIMILAR TO 'results/(qt/chunk|bt/chunk|gene/[^/]+/chrom)_[0-9]+_[^/]+\.assoc\.gz'
"""

_LATEST_DELIVERIES = f"SELECT * FROM ({DELIVERIES}) QUALIFY landed_at = max(landed_at) OVER (PARTITION BY file_path)"


def _field_sql(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], 'NA')"


def _fields_match_sql(pattern: str, *names: str) -> str:
    return " AND ".join(
        f"coalesce({_field_sql(name)} SIMILAR TO '{pattern}', true)" for name in names
    )


def _cast_fields_sql(data_type: str, *names: str) -> str:
    return ", ".join(
        f"try_cast({_field_sql(name)} AS {data_type}) AS {name.lower()}"
        for name in names
    )


def data_lines_sql(deliveries_sql: str) -> str:
    """Build SQL that parses each delivery's data lines into a common schema with an ``accepted`` flag."""
    return f"""
    WITH numbered AS (
        SELECT file_path, landed_at, kind, phenotype, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM (SELECT *, string_split(content, chr(10)) AS lines FROM ({deliveries_sql}))
    ),
    bound AS (
        SELECT *, string_split(line, ' ') AS fields, string_split(first_value(line) OVER in_file, ' ') AS header
        FROM numbered WHERE line != '' AND line NOT LIKE '#%'
        WINDOW in_file AS (PARTITION BY file_path, landed_at ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1
    )
    SELECT file_path, landed_at, kind, phenotype, line_no, 'chr' || {_field_sql("CHROM")} AS chrom,
           try_cast({_field_sql("GENPOS")} AS BIGINT) AS pos,
           {_cast_fields_sql("VARCHAR", "ALLELE0", "ALLELE1", "TEST", "EXTRA")},
           {_cast_fields_sql("BIGINT", "N", "N_CASES", "N_CONTROLS")},
           {_cast_fields_sql("DOUBLE", "A1FREQ", "A1FREQ_CASES", "A1FREQ_CONTROLS", "BETA", "SE", "CHISQ", "LOG10P")},
           if(kind = 'gene', {_field_sql("ID")}, concat_ws('-', chrom, pos, allele0, allele1)) AS id,
           len(fields) = len(header)
               AND {_fields_match_sql("[0-9]{1,18}", "GENPOS", "N")}
               AND {_fields_match_sql(NUMBER_PATTERN, "A1FREQ", "BETA", "SE", "CHISQ", "LOG10P")}
               AND (kind != 'bt' OR {_fields_match_sql("[0-9]{1,18}", "N_CASES", "N_CONTROLS")}
                                    AND {_fields_match_sql(NUMBER_PATTERN, "A1FREQ_CASES", "A1FREQ_CONTROLS")}) AS accepted
    FROM bound"""


ACCEPTED_LINES = f"SELECT * FROM ({data_lines_sql(_LATEST_DELIVERIES)}) WHERE accepted"
GENE_COLUMNS = "chrom, pos, id, allele0, allele1, a1freq, n, test, beta, se, chisq, log10p, extra, phenotype"

QUANTITATIVE_RESULTS = f"""
SELECT chrom, pos, id, allele0, allele1, a1freq, n, beta, se, chisq, log10p, phenotype
FROM ({ACCEPTED_LINES}) WHERE kind = 'qt'
"""

BINARY_RESULTS = f"""
SELECT chrom, pos, id, allele0, allele1, a1freq, a1freq_cases, a1freq_controls, n, n_cases, n_controls,
       beta, se, chisq, log10p, phenotype
FROM ({ACCEPTED_LINES}) WHERE kind = 'bt'
"""

GENE_RESULTS = f"SELECT {GENE_COLUMNS} FROM ({ACCEPTED_LINES}) WHERE kind = 'gene'"

STORED_RESULTS = f"""
SELECT file_path, id, kind, phenotype, landed_at, n, beta, se, log10p
FROM ({ACCEPTED_LINES}) WHERE kind != 'gene' QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, id)
"""

FILE_AUDIT = f"""
SELECT file_path, f.kind, f.phenotype, n_deliveries, f.landed_at, count(*) FILTER (accepted) AS n_accepted,
       count(*) FILTER (NOT accepted) AS n_rejected, count(*) FILTER (accepted AND log10p IS NULL) AS n_untested
FROM (
    SELECT file_path, kind, phenotype, count(*) AS n_deliveries, max(landed_at) AS landed_at
    FROM ({DELIVERIES}) GROUP BY ALL
) f
LEFT JOIN ({data_lines_sql(_LATEST_DELIVERIES)}) USING (file_path)
GROUP BY ALL
"""

INCOMPLETE_CHUNKS = f"""
WITH files AS (SELECT * FROM ({_LATEST_DELIVERIES}) WHERE kind != 'gene'),
expected AS (
    SELECT kind, phenotype, unnest((SELECT list(DISTINCT chunk) FROM files)) AS chunk
    FROM (SELECT DISTINCT kind, phenotype FROM files)
)
SELECT kind, phenotype, chunk,
       CASE WHEN content IS NULL THEN 'absent' WHEN content = '' THEN 'empty' ELSE 'cut_off' END AS problem
FROM expected LEFT JOIN files USING (kind, phenotype, chunk)
WHERE NOT ends_with(coalesce(content, ''), chr(10))
"""

_BEST_PER_VARIANT = f"""
SELECT kind, phenotype, chrom, pos, id, max(log10p) AS log10p FROM ({ACCEPTED_LINES})
WHERE kind != 'gene' AND chrom IS NOT NULL AND pos IS NOT NULL AND log10p IS NOT NULL GROUP BY ALL
"""

SIGNIFICANT_HITS = f"SELECT * FROM ({_BEST_PER_VARIANT}) WHERE log10p > 7.30103"

TOP_ASSOCIATIONS = f"""
SELECT kind, phenotype, (row_number() OVER (PARTITION BY kind, phenotype ORDER BY log10p DESC, id))::INTEGER AS place,
       id, log10p, significant,
       (sum(significant::INTEGER) OVER (PARTITION BY id) - significant::INTEGER)::INTEGER AS n_other_traits
FROM (SELECT *, log10p > 7.30103 AS significant FROM ({_BEST_PER_VARIANT}))
QUALIFY place <= 100
"""

INFLATION_FACTORS = f"""
SELECT kind, phenotype, band, count(*) AS n_tests, median(chisq) AS median_chisq,
       median(chisq) / 0.4549364231 AS inflation
FROM (
    SELECT *, unnest([if(a1freq < 0.01 OR a1freq > 0.99, 'rare', 'common'), 'all']) AS band
    FROM ({ACCEPTED_LINES}) WHERE kind != 'gene' AND chisq IS NOT NULL AND a1freq IS NOT NULL
)
GROUP BY ALL
"""

TARGET_GENES = f"""
SELECT kind, phenotype, gene, category, count(DISTINCT id) AS n_hits,
       first(id ORDER BY log10p DESC, id) AS best_id, max(log10p) AS best_log10p
FROM ({SIGNIFICANT_HITS}) h
JOIN ({INTERVALS}) i ON i.chrom = if(h.chrom = 'chr23', 'chrX', h.chrom) AND start_pos <= pos AND pos < end_pos
GROUP BY ALL
"""

RANKED_GENES = f"""
WITH genes AS (
    SELECT phenotype, chrom, id AS gene, max(log10p) AS log10p FROM ({GENE_RESULTS})
    WHERE test = 'GENE_P' AND chrom IS NOT NULL AND id IS NOT NULL AND log10p IS NOT NULL GROUP BY ALL
),
placed AS (
    SELECT *, count(*) OVER (PARTITION BY phenotype) AS n_genes,
           row_number() OVER (PARTITION BY phenotype ORDER BY log10p DESC, gene, chrom) AS place
    FROM genes
)
SELECT *,
       greatest(0, max(log10p - log10(n_genes / place)) OVER (PARTITION BY phenotype ORDER BY place DESC)) AS log10q,
       log10p > log10(n_genes / 0.05) AS bonferroni
FROM placed
"""
