"""DuckDB SQL equivalents of the cohort queries."""

_NUMERIC_COVARIATES = ("age_at_recruitment", *(f"gpc{i}" for i in range(1, 11)))

REPAIRED_SAMPLE_SHEET = r"""
SELECT sample_idx, fields[1] AS fid, fields[1] AS iid, fields[5] AS sex
FROM (SELECT sample_idx, regexp_extract_all(psam_line, '[^ \t]+') AS fields FROM cohort_samples)
"""

ANALYSED_SAMPLES = f"""
SELECT sheet.sample_idx, sheet.iid, p.* EXCLUDE (fid, iid), c.* EXCLUDE (fid, iid)
FROM ({REPAIRED_SAMPLE_SHEET}) sheet
JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM phenotypes WHERE fid = iid) QUALIFY count(*) OVER (PARTITION BY iid) = 1
) p ON p.iid = sheet.iid
JOIN (
    SELECT * FROM (SELECT DISTINCT * FROM covariates WHERE fid = iid) QUALIFY count(*) OVER (PARTITION BY iid) = 1
) c ON c.iid = sheet.iid
WHERE c.sex IS NOT NULL AND {" AND ".join(f"isfinite({name})" for name in _NUMERIC_COVARIATES)}
"""

CLEANED_TRAITS = f"""
SELECT sample_idx, iid, sex, age_at_recruitment,
       if(isfinite(height), height, NULL) AS height,
       if(isfinite(ldl_adj), ldl_adj, NULL) AS ldl_adj,
       if(isfinite(crp), crp, NULL) AS crp,
       if(diabetes IN (0, 1), diabetes, NULL)::INTEGER AS diabetes,
       if(gout IN (0, 1), gout, NULL)::INTEGER AS gout
FROM ({ANALYSED_SAMPLES})
"""

TRAIT_CHECKS = f"""
WITH raw AS (
    SELECT p.* EXCLUDE (fid, iid)
    FROM ({ANALYSED_SAMPLES}) a JOIN (SELECT DISTINCT * FROM phenotypes WHERE fid = iid) p ON p.iid = a.iid
),
present AS (
    SELECT phenotype, if(isfinite(entry), entry, NULL) AS x
    FROM raw UNPIVOT INCLUDE NULLS (entry FOR phenotype IN (COLUMNS(*)))
)
SELECT phenotype, count(x) AS n_present, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct,
       min(x) AS min_value, max(x) AS max_value,
       count(DISTINCT x) = 2 AND min(x) = 0 AND max(x) = 1 AS valid_binary,
       count(DISTINCT x) > 2 AS valid_quantitative
FROM present GROUP BY phenotype
"""

DESIGN_TERMS = f"""
WITH analysed AS ({ANALYSED_SAMPLES})
SELECT sample_idx, 'intercept' AS term, 1::DOUBLE AS x FROM analysed
UNION ALL
SELECT sample_idx, term, x FROM analysed UNPIVOT (x FOR term IN ({", ".join(_NUMERIC_COVARIATES)}))
UNION ALL
SELECT sample_idx, 'sex=' || level, (sex = level)::DOUBLE
FROM (SELECT sample_idx, sex, unnest((SELECT list_sort(list(DISTINCT sex))[2:] FROM analysed)) AS level FROM analysed)
"""
