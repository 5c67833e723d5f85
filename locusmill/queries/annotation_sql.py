"""DuckDB SQL equivalents of the annotation queries."""

from locusmill.queries.genotypes_sql import LISTED_VARIANTS

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_SCORE_ID = "'DRAGEN:' || chrom || ':' || pos || ':' || ref || ':' || alt"
_TRANSCRIPT_KEY = r"regexp_replace(transcript_id, '\.[0-9]+$', '')"


def _gtf_attribute_sql(name: str) -> str:
    return f"""nullif(regexp_extract(attributes, '(?:^|;) *{name} "([^"]*)" *(?:;|$)', 1), '')"""


TRANSCRIPT_GENES = f"""
SELECT DISTINCT {_TRANSCRIPT_KEY} AS transcript_id, gene
FROM (
    SELECT {_gtf_attribute_sql("transcript_id")} AS transcript_id, {_gtf_attribute_sql("gene_name")} AS gene
    FROM gene_models WHERE feature = 'transcript'
)
WHERE transcript_id IS NOT NULL AND gene IS NOT NULL
"""

# Mapping route -> (join key expression on missense_scores, key-to-gene lookup query).
_GENE_MAPS = {
    "protein": (
        "uniprot_id",
        "SELECT entry AS map_key, split_part(gene_names, ' ', 1) AS gene FROM protein_genes",
    ),
    "transcript": (
        _TRANSCRIPT_KEY,
        f"SELECT transcript_id AS map_key, gene FROM ({TRANSCRIPT_GENES})",
    ),
    "accession": (
        "uniprot_id",
        "SELECT DISTINCT uniprot_id AS map_key, uniprot_id AS gene FROM missense_scores",
    ),
}


def scores_with_genes_sql(route: str) -> str:
    join_key, gene_map = _GENE_MAPS[route]
    return f"""
    SELECT {_SCORE_ID} AS variant_id, gene, if(isnan(am_pathogenicity), NULL, am_pathogenicity) AS score
    FROM missense_scores JOIN ({gene_map}) ON {join_key} = map_key WHERE gene != ''"""


def _score_categories_sql(route: str, *thresholds: str) -> str:
    when_clauses = " ".join(
        f"WHEN max(score) >= '{t}'::FLOAT THEN 'AM_{t.replace('.', 'p')}'"
        for t in thresholds
    )
    return f"""
    SELECT variant_id, gene, max(score) AS max_score, CASE {when_clauses} END AS category
    FROM ({scores_with_genes_sql(route)}) GROUP BY variant_id, gene HAVING category IS NOT NULL"""


TRANSCRIPT_ANNOTATIONS = _score_categories_sql("transcript", "0.564", "0.34")
ACCESSION_ANNOTATIONS = _score_categories_sql("accession", "0.7", "0.564", "0.34")

CODING_ANNOTATIONS = f"""
WITH listed AS (
    SELECT DISTINCT variant_id, gene, 'pLoF' AS category FROM plof_variants
    WHERE gene != '' AND variant_id SIMILAR TO '[^:]+:[^:]+:[0-9]{{1,9}}:[^:]+:[^:]+'
)
SELECT * FROM listed
UNION ALL
SELECT variant_id, gene, category
FROM ({_score_categories_sql("protein", "0.564", "0.34")}) ANTI JOIN listed USING (variant_id, gene)
"""

CODING_SET_MEMBERS = f"""
SELECT * FROM (
    SELECT *, regexp_replace(split_part(variant_id, ':', 2), '^chr', '') AS chrom FROM ({CODING_ANNOTATIONS})
)
WHERE chrom IN (SELECT unnest(range(1, 23))::VARCHAR)
"""


def _gene_sets_sql(members_sql: str) -> str:
    return f"""
    SELECT gene, chrom, min(split_part(variant_id, ':', 3)::BIGINT) AS start_pos,
           string_agg(DISTINCT variant_id, ',' ORDER BY variant_id) AS variant_list
    FROM ({members_sql}) GROUP BY gene, chrom"""


CODING_SETS = _gene_sets_sql(CODING_SET_MEMBERS)

UNMAPPED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{route}' AS route, map_key, count(*) AS n_score_rows
    FROM (SELECT {_GENE_MAPS[route][0]} AS map_key FROM missense_scores)
    ANTI JOIN (SELECT * FROM ({_GENE_MAPS[route][1]}) WHERE gene != '') USING (map_key)
    WHERE map_key IS NOT NULL GROUP BY map_key""" for route in ("protein", "transcript")
)

GENE_MAP_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{route}' AS route, (SELECT count(*) FROM missense_scores) AS n_score_rows,
           (SELECT count(DISTINCT map_key) FROM ({gene_map}) WHERE gene != '' HAVING {route != "accession"})
               AS n_map_keys,
           count(DISTINCT (variant_id, gene)) AS n_pairs, count(DISTINCT variant_id) AS n_variants,
           count(DISTINCT gene) AS n_genes
    FROM ({scores_with_genes_sql(route)})"""
    for route, (_, gene_map) in _GENE_MAPS.items()
)

_SCREENED_LINKS = f"""
SELECT chrom, try_cast(start_pos AS BIGINT) AS start_pos, try_cast(end_pos AS BIGINT) AS end_pos,
       target_gene AS gene, 'cCRE_' || cell_type AS category,
       coalesce(chrom != '' AND l.start_pos SIMILAR TO '[0-9]{{1,9}}' AND l.end_pos SIMILAR TO '[0-9]{{1,9}}'
                AND score SIMILAR TO '{NUMBER_PATTERN}', false) AS well_formed,
       well_formed AND coalesce(target_gene, '') NOT IN ('', '.') AS has_gene,
       has_gene AND try_cast(score AS FLOAT) >= 0.5 AS passes
FROM enhancer_links l
"""

_LINKS_WITH_DISTANCES = f"""
WITH sites AS (
    SELECT chrom, {_gtf_attribute_sql("gene_name")} AS gene, if(strand = '-', end_pos, start_pos) AS site
    FROM gene_models WHERE feature = 'transcript'
)
SELECT *, coalesce(bool_or(max_distance > 500000) OVER (PARTITION BY chrom, gene), false) AS rescued
FROM (
    SELECT chrom, start_pos, end_pos, gene, category,
           (SELECT max(abs((l.start_pos + l.end_pos) / 2 - site)) FROM sites s
            WHERE s.chrom = l.chrom AND s.gene = l.gene) AS max_distance
    FROM ({_SCREENED_LINKS}) l WHERE passes
)
"""

LINKS_WITHIN_CAP = (
    f"SELECT * FROM ({_LINKS_WITH_DISTANCES}) WHERE coalesce(max_distance, 0) <= 500000"
)
INTERVALS = f"SELECT chrom, start_pos, end_pos, gene, category FROM ({_LINKS_WITH_DISTANCES}) WHERE NOT rescued"

LINK_COUNTS = f"""
SELECT coalesce(category, 'ALL') AS category, count(*) AS n_links, count(*) FILTER (NOT well_formed) AS n_malformed,
       count(*) FILTER (has_gene) AS n_with_gene, count(*) FILTER (passes) AS n_passing,
       count(DISTINCT gene) FILTER (passes) AS n_genes, count(*) FILTER (passes AND kept) AS n_after_cap
FROM ({_SCREENED_LINKS})
LEFT JOIN (SELECT DISTINCT chrom, gene, true AS kept FROM ({INTERVALS})) USING (chrom, gene)
GROUP BY ROLLUP (category)
"""

INTERVAL_WIDTHS = f"""
SELECT count(*) AS n_intervals, round(median(end_pos - start_pos))::BIGINT AS median_width,
       min(end_pos - start_pos) AS min_width, max(end_pos - start_pos) AS max_width
FROM ({INTERVALS})
"""

EDGE_HITS = f"""
SELECT 'DRAGEN:' || i.chrom || ':' || pos || ':' || ref || ':' || split_part(alt, ',', 1) AS variant_id,
       gene, category, i.chrom, pos, bool_or(pos < end_pos) AS in_raw, bool_or(pos > start_pos) AS in_bed
FROM ({LISTED_VARIANTS}) v
JOIN ({INTERVALS}) i ON i.chrom = 'chr' || v.chrom AND pos BETWEEN start_pos AND end_pos
WHERE start_pos < end_pos GROUP BY ALL
"""

ANNOTATIONS_BY_EDGE_RULE = (
    f"SELECT variant_id, gene, category, in_raw, in_bed FROM ({EDGE_HITS})"
)
REGULATORY_ANNOTATIONS = (
    f"SELECT variant_id, gene, category FROM ({EDGE_HITS}) WHERE in_raw"
)
REGULATORY_SETS = _gene_sets_sql(f"SELECT * FROM ({EDGE_HITS}) WHERE in_raw")

CODING_MASKS = """
SELECT 'score' AS family, * FROM (VALUES
    ('M_pLoF', 'pLoF', 1),
    ('M_pLoF_AM_0p34', 'pLoF,AM_0p34,AM_0p564', 2),
    ('M_pLoF_AM_0p564', 'pLoF,AM_0p564', 3),
    ('M_AM_0p34', 'AM_0p34,AM_0p564', 4),
    ('M_AM_0p564', 'AM_0p564', 5)
) masks(mask_name, categories, line_no)
"""

MASKS = f"""
{CODING_MASKS}
UNION ALL
SELECT 'interval', 'M_' || category, category, (row_number() OVER (ORDER BY category))::INTEGER
FROM ({REGULATORY_ANNOTATIONS}) GROUP BY category
"""

ANNOTATION_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{family}' AS family, coalesce(category, 'ALL') AS category, count(*) AS n_annotations,
           count(DISTINCT variant_id) AS n_variants, count(DISTINCT gene) AS n_genes
    FROM ({annotations}) GROUP BY ROLLUP (category)"""
    for family, annotations in (
        ("score", CODING_ANNOTATIONS),
        ("interval", REGULATORY_ANNOTATIONS),
    )
)

SEQUENCED_PER_MASK = f"""
WITH listed_ids AS (
    SELECT 'score' AS family, gene, chrom, variant_id, category FROM ({CODING_SET_MEMBERS})
    UNION ALL
    SELECT 'interval', gene, chrom[4:], variant_id, category FROM ({EDGE_HITS}) WHERE in_raw
)
SELECT family, gene, chrom, mask_name, count(DISTINCT variant_id) AS n_listed,
       count(DISTINCT variant_id) FILTER (variant_id IN (SELECT variant_id FROM seq_variants)) AS n_sequenced
FROM listed_ids
JOIN (SELECT *, unnest(string_split(categories, ',')) AS category FROM ({MASKS})) USING (family, category)
GROUP BY family, gene, chrom, mask_name
"""
