"""Parse and harmonise summary statistics text files.

Files are split into *slices*: batches of consecutive lines, each with a copy of the file's header. This allows
fields to be resolved by name when headers differ between files, and large files to be parsed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from locusmill.functions.identifiers import add_chr, result_id
from locusmill.functions.text import COUNT_PATTERN, NUMBER_PATTERN, evaluate_once
from locusmill.operators.ordering import running_total
from locusmill.runtime.scratch import materialize_with_count

QUANTITATIVE, BINARY, GENE = "qt", "bt", "gene"
VARIANT_KINDS = (QUANTITATIVE, BINARY)
ALL_KINDS = (*VARIANT_KINDS, GENE)

# Columns read from a result file, with their types. The last four appear only in binary trait results.
FIELD_TYPES = {
    "CHROM": "string",
    "GENPOS": "bigint",
    "ID": "string",
    "ALLELE0": "string",
    "ALLELE1": "string",
    "A1FREQ": "double",
    "N": "bigint",
    "TEST": "string",
    "BETA": "double",
    "SE": "double",
    "CHISQ": "double",
    "LOG10P": "double",
    "EXTRA": "string",
    "A1FREQ_CASES": "double",
    "A1FREQ_CONTROLS": "double",
    "N_CASES": "bigint",
    "N_CONTROLS": "bigint",
}
_N_SHARED_FIELDS = len(FIELD_TYPES) - 4
_TYPE_PATTERNS = {"bigint": COUNT_PATTERN, "double": NUMBER_PATTERN}
MISSING = "NA"

_VARIANT_COLUMNS = ("chrom", "pos", "id", "allele0", "allele1")
STATISTICS = ("beta", "se", "chisq", "log10p")
CASE_CONTROL_COUNTS = (
    "a1freq",
    "a1freq_cases",
    "a1freq_controls",
    "n",
    "n_cases",
    "n_controls",
)
# Columns of the harmonised table for each result kind.
MERGED_COLUMNS = {
    QUANTITATIVE: (*_VARIANT_COLUMNS, "a1freq", "n", *STATISTICS, "phenotype"),
    BINARY: (*_VARIANT_COLUMNS, *CASE_CONTROL_COUNTS, *STATISTICS, "phenotype"),
    GENE: (*_VARIANT_COLUMNS, "a1freq", "n", "test", *STATISTICS, "extra", "phenotype"),
}

_RESULT_PATH_PATTERN = (
    r"^results/(?:[qb]t/chunk|gene/[^/]+/chrom)_([0-9]+)_([^/]+)\.assoc\.gz\z"
)
_DELIVERY_KEY = ("file_path", "landed_at")
SLICE_LINES = 10_000

# Filter predicates for parsed lines. Headers, comments and empty lines match neither.
IS_ACCEPTED = "is_data AND readable"
IS_REJECTED = "is_data AND NOT readable"


def has_content(line: Column) -> Column:
    return (line != "") & ~line.startswith("#")


def get_result_deliveries(
    run_files_df: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Return result file deliveries, with ``kind``, ``chunk`` and ``phenotype`` parsed from the file path."""
    path = F.col("file_path")
    path_prefix = "results/" if len(kinds) > 1 else f"results/{kinds[0]}/"
    path_cols = {
        "kind": F.expr("split_part(file_path, '/', 2)"),
        "chunk": F.regexp_extract(path, _RESULT_PATH_PATTERN, 1),
        "phenotype": F.regexp_extract(path, _RESULT_PATH_PATTERN, 2),
    }
    results_df = run_files_df.where(
        path.startswith(path_prefix) & path.rlike(_RESULT_PATH_PATTERN)
    )
    return results_df.withColumns(path_cols).where(F.col("kind").isin(*kinds))


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, using only path and timestamp. Duplicates are retained."""
    latest_df = deliveries_df.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at")
    )
    return deliveries_df.join(latest_df, list(_DELIVERY_KEY), "left_semi")


def slice_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Split deliveries into deduplicated slices. The deduplication shuffle also spreads large files across tasks.

    The slice key must be a single column, otherwise Spark would skip that shuffle for input partitioned by file.
    """
    slices = f"transform(sequence(1, size(lines), {SLICE_LINES}), at -> struct(at, slice(lines, at, {SLICE_LINES})))"
    return (
        deliveries_df.withColumn("lines", F.split("content", "\n"))
        .withColumn("header", F.get(F.filter("lines", has_content), 0))
        .withColumn("header_no", F.expr("array_position(lines, header)"))
        .selectExpr(
            *_DELIVERY_KEY,
            "kind",
            "phenotype",
            "header",
            "header_no",
            f"inline({slices}) AS (first_no, lines)",
        )
        .withColumn("slice_key", F.struct(*_DELIVERY_KEY, "first_no"))
        .dropDuplicates(["slice_key"])
        .drop("slice_key")
    )


def parse_slices(slices_df: DataFrame) -> DataFrame:
    """Parse slices into one row per line, with its ``line_no``, raw text and harmonised columns.

    ``is_data`` is false for headers, comments and empty lines. A data line that is not ``readable`` is rejected,
    with the cause recorded in ``reason``.
    """
    names_sql = ", ".join(f"'{name}'" for name in FIELD_TYPES)
    expected_sql = f"slice(array({names_sql}), 1, if(kind = '{BINARY}', {len(FIELD_TYPES)}, {_N_SHARED_FIELDS}))"
    passthrough_cols = [
        name
        for name in slices_df.columns
        if name not in ("header", "header_no", "first_no", "lines")
    ]
    lines_df = (
        slices_df.withColumn("header", F.split("header", " "))
        .selectExpr(
            "*",
            f"transform({expected_sql}, name -> int(array_position(header, name)) - 1) AS places",
        )
        .selectExpr("*", "size(header) AS n_fields")
        .selectExpr("*", "posexplode(lines) AS (offset, line)")
        .withColumn("fields", evaluate_once(F.split("line", " ")))
    )

    def get_field(name: str) -> str:
        return f"get(fields, get(places, {list(FIELD_TYPES).index(name)}))"

    def build_type_check(data_type: str) -> str:
        """Build a SQL predicate that validates all fields of ``data_type`` with a single regex match."""
        fields = ", ".join(
            get_field(name) for name, dtype in FIELD_TYPES.items() if dtype == data_type
        )
        return rf"concat_ws(' ', {fields}, '') RLIKE r'^(?:(?:{_TYPE_PATTERNS[data_type]}|{MISSING}) )*+\z'"

    typed_df = lines_df.selectExpr(
        *passthrough_cols,
        "bigint(first_no + offset) AS line_no",
        "(line_no > header_no) IS TRUE AND line != '' AND NOT startswith(line, '#') AS is_data",
        f"size(fields) = n_fields AND {build_type_check('bigint')} AND {build_type_check('double')} AS readable",
        f"""CASE WHEN size(fields) != n_fields THEN 'wrong number of fields'
                 WHEN NOT {build_type_check("bigint")} THEN 'unreadable position or count'
                 WHEN NOT {build_type_check("double")} THEN 'unreadable number' END AS reason""",
        "line",
        *(
            f"try_cast(nullif({get_field(name)}, '{MISSING}') AS {dtype}) {name.lower()}"
            for name, dtype in FIELD_TYPES.items()
        ),
    )
    chrom = add_chr("chrom")
    identifier = F.when(F.col("kind") == GENE, F.col("id")).otherwise(
        result_id(chrom, "pos", "allele0", "allele1")
    )
    return typed_df.withColumnRenamed("genpos", "pos").withColumns(
        {"chrom": chrom, "id": identifier}
    )


def get_latest_slices(
    run_files_df: DataFrame, kinds: Sequence[str] = ALL_KINDS
) -> DataFrame:
    """Return the slices from the latest delivery of each result file of the given kinds."""
    return slice_deliveries(
        get_latest_deliveries(get_result_deliveries(run_files_df, kinds))
    )


def get_latest_results(run_files_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the accepted lines from the latest delivery of each result file of the given kinds."""
    return parse_slices(get_latest_slices(run_files_df, kinds)).where(IS_ACCEPTED)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(IS_REJECTED).select("file_path", "line_no", "reason", "line")


def audit_files(run_files_df: DataFrame) -> DataFrame:
    """Count each result file's deliveries and the accepted, rejected and untested lines in its latest delivery."""
    delivery_counts_df = (
        get_result_deliveries(run_files_df)
        .groupBy("file_path")
        .agg(F.count_distinct("landed_at").alias("n_deliveries"))
    )
    return (
        parse_slices(get_latest_slices(run_files_df))
        .groupBy("file_path", "kind", "phenotype", "landed_at")
        .agg(
            F.expr(f"count_if({IS_ACCEPTED}) AS n_accepted"),
            F.expr(f"count_if({IS_REJECTED}) AS n_rejected"),
            F.expr(f"count_if(log10p IS NULL AND {IS_ACCEPTED}) AS n_untested"),
        )
        .join(delivery_counts_df, "file_path")
        .select(
            "file_path",
            "kind",
            "phenotype",
            "n_deliveries",
            "landed_at",
            "n_accepted",
            "n_rejected",
            "n_untested",
        )
    )


def find_incomplete_chunks(run_files_df: DataFrame) -> DataFrame:
    """Return each (``kind``, ``phenotype``, ``chunk``) whose variant result file is missing, empty or truncated.

    If any trait has a file for a chunk, every trait is expected to have one.
    """
    deliveries_df = get_result_deliveries(run_files_df, VARIANT_KINDS).selectExpr(
        "chunk",
        "concat(kind, '/', phenotype) AS trait",
        "landed_at",
        r"CASE WHEN content = '' THEN 'empty' WHEN endswith(content, '\n') THEN 'none' ELSE 'cut_off' END AS problem",
    )
    latest_df, n_files = materialize_with_count(
        deliveries_df.groupBy("chunk", "trait").agg(
            F.max_by("problem", "landed_at").alias("problem")
        )
    )
    traits_df, n_traits = materialize_with_count(
        running_total(latest_df.select("trait").distinct(), [], ["trait"], n_files)
    )
    expected_df = (
        latest_df.select("chunk")
        .distinct()
        .withColumn("running", F.expr(f"explode(sequence(1L, {n_traits}L))"))
    )
    return (
        expected_df.join(traits_df, "running")
        .join(latest_df, ["chunk", "trait"], "left")
        .fillna("absent", ["problem"])
        .where("problem != 'none'")
        .selectExpr(
            "split_part(trait, '/', 1) AS kind",
            "split_part(trait, '/', 2) AS phenotype",
            "chunk",
            "problem",
        )
    )
