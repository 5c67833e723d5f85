"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into the few expressions that could match a rule, so a list of any length costs one equi-join.
Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.llm.columns import ascii_lower, text_or_empty, unique_column_name
from locusmill.runtime.joins import NARROW_ROW_BYTES, join_lookup
from locusmill.runtime.scratch import materialize_with_metrics
from locusmill.runtime.sizing import collect_with_limit

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A shape is a (host label count, path length) pair. Real lists have a few hundred, regardless of their size.
MAX_RULE_SHAPES = 100_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    page_id: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (if any) and ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes any query or fragment. A rule
    (see ``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's. The longest rule
    wins; ties go to the longer host, then to ``block``. Unmatched URLs get the ``default`` verdict.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated, ids may be null, and
    duplicate rows are preserved. A rule without a host is ignored, one without a path matches every path, and an
    unknown verdict raises ``ValueError``. Empty input gives empty output, and result columns overwrite input columns
    with the same names.
    """
    hashed_rules, (n_rules, max_rule_bytes, n_invalid) = materialize_with_metrics(
        _hash_rules(rules),
        "count(1)",
        "coalesce(max(octet_length(ranked.rule)), 0)",
        "count_if(NOT is_valid)",
    )
    if n_invalid or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")
    row_bytes = 2 * NARROW_ROW_BYTES + max_rule_bytes

    key_col = unique_column_name(pages, "page")
    match_col = unique_column_name(pages, "best")
    url_text = text_or_empty(url)
    url_columns = {
        key_col: F.struct(
            F.col(page_id).alias("id"), F.xxhash64(url_text).alias("fingerprint")
        ),
        "host": ascii_lower(F.regexp_extract(url_text, HOST_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url_text, HOST_PATH_PATTERN, 2),
    }
    parsed = pages.withColumns(url_columns)
    expressions = _explode_url_expressions(parsed.select(*url_columns), hashed_rules)
    candidates = join_lookup(
        expressions,
        hashed_rules,
        "prefix",
        n_rules,
        spread=key_col,
        row_bytes=row_bytes,
    )
    best_matches = (
        candidates.where("digest = rule_digest")
        .groupBy(key_col)
        .agg(F.max("ranked").alias(match_col))
    )
    best_matches, (n_matches,) = materialize_with_metrics(best_matches, "count(1)")

    results = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    joined = join_lookup(
        parsed, best_matches, key_col, n_matches, how="left", row_bytes=row_bytes
    )
    return joined.withColumns(results).drop(key_col, match_col)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each distinct rule's digest, digest prefix and a ``ranked`` struct that sorts by precedence."""
    host = ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    rule_text = F.concat(host, path)
    lengths = F.length(rule_text).alias("length"), F.length(host).alias("host_length")
    ranked = F.struct(*lengths, "verdict", rule_text.alias("rule"))
    hashed = rules.where(host != "").select(
        _digest(host, path).alias("rule_digest"), ranked.alias("ranked")
    )
    is_valid = F.expr(f"bool_and((ranked.verdict IN {VERDICTS}) IS TRUE) AS is_valid")
    deduplicated = hashed.groupBy("rule_digest").agg(
        F.max("ranked").alias("ranked"), is_valid
    )
    return deduplicated.withColumn("prefix", _digest_prefix(F.col("rule_digest")))


def _explode_url_expressions(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per (host suffix, path prefix) pair whose shape occurs in the hashed rules."""
    rule_host = F.substr("ranked.rule", F.lit(1), "ranked.host_length")
    shapes = rules.select(
        F.size(F.split(rule_host, r"\.")), F.expr("ranked.length - ranked.host_length")
    ).distinct()
    shapes_json = str(
        [
            list(shape)
            for shape in collect_with_limit(
                shapes, MAX_RULE_SHAPES, "shapes of URL rules"
            )
        ]
    )

    n_labels = F.col("shape")[0]
    path_length = F.col("shape")[1]
    exploded = parsed.withColumn(
        "shape", F.explode(F.from_json(F.lit(shapes_json), "array<array<int>>"))
    )
    eligible = exploded.where(
        (n_labels <= F.size(F.split("host", r"\."))) & (path_length <= F.length("path"))
    )
    suffix = F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)
    hashed = eligible.withColumn(
        "digest", _digest(suffix, F.left("path", path_length))
    ).drop("host", "path", "shape")
    return hashed.withColumn("prefix", _digest_prefix(F.col("digest")))


def _digest(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. Neither URL part can contain the separator, so the input is unambiguous."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _digest_prefix(digest: Column) -> Column:
    return F.substring(digest, 1, 4)
