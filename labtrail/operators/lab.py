"""Typing and cleaning of the raw lab feed into Silver.

The raw feed holds every CSV cell as text.  Typing turns missing-value tokens
into nulls, parses numbers and ISO times leniently and derives the result
date.  Silver keeps, per result id, the first valid arrival; quarantine keeps
everything Silver drops, with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtrail.functions.parse import parse_number, parse_timestamp, written_date
from labtrail.functions.text import null_missing
from labtrail.operators.checks import require_columns, require_rows
from labtrail.operators.dedup import keep_first_by

# The eight data columns every lab CSV must carry, in header order.
LAB_COLUMNS = (
    "lab_result_id", "patient_id", "admission_id", "test_type",
    "result_value", "unit", "collected_time", "completed_time",
)
KEY_COLUMNS = ("lab_result_id", "patient_id", "test_type")
TYPED_COLUMNS = (
    "arrival_seq", "lab_result_id", "patient_id", "admission_id", "test_type",
    "result_value", "unit", "collected_time", "completed_time", "result_date",
    "remarks",
)


def _text(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


class HeaderCollisionError(ValueError):
    """Raised when two column names of one table normalise to the same name."""


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns: trimmed, lower-cased, each space turned into '_'.

    Two names that normalise alike would silently become one; that fails.
    """
    from labtrail.functions.text import normalize_header_name

    names = [normalize_header_name(c) for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise HeaderCollisionError(f"columns normalise to the same name: {', '.join(clashes)}")
    return df.toDF(*names)


def ensure_measures(df: DataFrame) -> DataFrame:
    """Add what the summaries need when a typed table lacks it.

    ``result_date`` is derived from ``collected_time`` only when absent (and
    the table fails if both are); a turnaround needs both time columns, so
    without one of them the times are treated as unknown.
    """
    from labtrail.operators.checks import MissingColumnsError

    out = df
    if "result_date" not in out.columns:
        if "collected_time" not in out.columns:
            raise MissingColumnsError("need result_date or collected_time")
        out = out.withColumn("result_date", F.to_date("collected_time"))
    for c in ("collected_time", "completed_time"):
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("timestamp"))
    return out


def type_lab_rows(raw: DataFrame, carry: Sequence[str] = (),
                  carry_raw: Sequence[str] = ()) -> DataFrame:
    """One typed row per raw line.

    Text cells lose their missing tokens; ``result_value`` becomes a double,
    the two times UTC instants, and ``result_date`` the date written at the
    start of the collection time.  ``carry`` names extra input columns to keep
    (lineage such as ``source_file``); ``carry_raw`` names lab columns whose
    untyped text is kept as ``raw_<name>``.
    """
    require_columns(raw, LAB_COLUMNS, "lab feed")
    collected_text = null_missing("collected_time")
    collected = parse_timestamp(collected_text)
    exprs = [
        F.col("arrival_seq"),
        null_missing("lab_result_id").alias("lab_result_id"),
        null_missing("patient_id").alias("patient_id"),
        null_missing("admission_id").alias("admission_id"),
        null_missing("test_type").alias("test_type"),
        parse_number(null_missing("result_value")).alias("result_value"),
        null_missing("unit").alias("unit"),
        collected.alias("collected_time"),
        parse_timestamp(null_missing("completed_time")).alias("completed_time"),
        written_date(collected_text, collected).alias("result_date"),
        null_missing(_text(raw, "remarks")).alias("remarks"),
    ]
    exprs += [F.col(name) for name in carry]
    exprs += [F.col(name).alias(f"raw_{name}") for name in carry_raw]
    return raw.select(*exprs)


def has_keys(df: DataFrame) -> Column:
    """True when the three key columns are all present."""
    cond = F.lit(True)
    for k in KEY_COLUMNS:
        cond = cond & F.col(k).isNotNull()
    return cond


def silver_from_typed(typed: DataFrame, order: Sequence[str] = ("arrival_seq",)) -> DataFrame:
    """Drop rows missing a key, then keep the first arrival per result id.

    Filtering before deduplicating lets a later valid copy beat an earlier
    invalid one.  Ids compare exactly.
    """
    valid = typed.where(has_keys(typed))
    return keep_first_by(valid, ["lab_result_id"], [F.col(c).asc() for c in order], few_repeats=True)


def silver_lab_results(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Silver lab results: typed, keyed rows, first arrival per result id.

    Fails when a lab column is absent or the input has no row.
    """
    require_columns(raw, LAB_COLUMNS, "lab feed")
    require_rows(raw, "lab feed")
    return silver_from_typed(type_lab_rows(raw, carry))


def quarantine_lab_rows(raw: DataFrame) -> DataFrame:
    """Every raw line that Silver drops, with the reason.

    'blank' when the eight typed lab columns are all null, else 'missing_key'
    when a key is null, else 'duplicate' of the earlier valid arrival named by
    ``kept_arrival_seq``.  Raw text is copied unchanged.
    """
    raw_keys = ("lab_result_id", "patient_id", "test_type")
    typed = type_lab_rows(raw, carry=("source_file", "line_no"), carry_raw=raw_keys)
    lineage = ["arrival_seq", "source_file", "line_no"] + [f"raw_{c}" for c in raw_keys]
    valid = has_keys(typed)
    dropped = typed.where(~valid).select(
        *lineage,
        F.when(blank_flag(LAB_COLUMNS), "blank").otherwise("missing_key").alias("reason"),
        F.lit(None).cast("bigint").alias("kept_arrival_seq"),
    )
    # Only keyed rows reach the window, so no null-key partition forms.
    w = Window.partitionBy("lab_result_id")
    duplicates = (
        typed.where(valid)
        .select(*lineage, F.min("arrival_seq").over(w).alias("kept_arrival_seq"))
        .where(F.col("arrival_seq") != F.col("kept_arrival_seq"))
        .select(*lineage, F.lit("duplicate").alias("reason"), "kept_arrival_seq")
    )
    out = dropped.unionByName(duplicates)
    return out.select(
        "arrival_seq", "source_file", "line_no",
        F.col("raw_lab_result_id").alias("lab_result_id"),
        F.col("raw_patient_id").alias("patient_id"),
        F.col("raw_test_type").alias("test_type"),
        "reason", "kept_arrival_seq",
    )


def duplicate_result_ids(raw: DataFrame) -> DataFrame:
    """Result ids arriving more than once, with copies and distinct versions.

    A version is a distinct combination of the other seven raw columns as
    text, null equal to null.  It is known by its SHA-256 digest, so that the
    distinct count holds 32 bytes a version instead of the cells.
    """
    require_columns(raw, LAB_COLUMNS, "lab feed")
    cells = [F.col(c).cast("string") for c in LAB_COLUMNS if c != "lab_result_id"]
    # each cell after its length, so that different cells never give the same text
    version = F.concat(*(F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in cells))
    return (
        raw.select(null_missing("lab_result_id").alias("lab_result_id"),
                   "arrival_seq", F.unhex(F.sha2(version, 256)).alias("version"))
        .where(F.col("lab_result_id").isNotNull())
        .groupBy("lab_result_id")
        .agg(F.count("*").alias("copies"),
             F.count_distinct("version").alias("versions"),
             F.min("arrival_seq").alias("first_arrival_seq"),
             F.max("arrival_seq").alias("last_arrival_seq"))
        .where(F.col("copies") >= 2)
    )


def blank_flag(columns: Sequence[str]) -> Column:
    """True when every listed column is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNull()
    return cond


def feed_file_row_counts(lab_rows: DataFrame, inventory_rows: DataFrame,
                         inventory_columns: Sequence[str]) -> DataFrame:
    """Data lines, blank lines and the line range per landed file of both feeds."""
    lab_cols = list(LAB_COLUMNS) + (["remarks"] if "remarks" in lab_rows.columns else [])
    lab = lab_rows.select(F.lit("lab_results").alias("feed"), "source_file", "line_no",
                          blank_flag(lab_cols).alias("blank"))
    api = inventory_rows.select(F.lit("api").alias("feed"), "source_file", "line_no",
                                blank_flag(inventory_columns).alias("blank"))
    return (
        lab.unionByName(api)
        .groupBy("feed", "source_file")
        .agg(F.count("*").alias("lines"),
             F.count_if("blank").alias("blank_lines"),
             F.min("line_no").alias("first_line"),
             F.max("line_no").alias("last_line"))
    )


def strict_per_file(raw: DataFrame, remarks_files: DataFrame) -> DataFrame:
    """Strict per-file cleaning: drop incomplete lines, then repeats within a file.

    ``remarks_files`` has ``source_file`` and a boolean ``has_remarks`` telling
    whether the file's header carries a Remarks column; those files also need
    a remarks cell.  Repeats compare every column of the file as exact text,
    so the first arrival of each distinct line survives.  The result of a file
    depends only on that file; repeats across files survive.
    """
    require_columns(raw, LAB_COLUMNS, "lab feed")
    data_cols = list(LAB_COLUMNS) + ["remarks"]
    rows = raw.join(remarks_files, "source_file", "left")
    cells = rows.select(
        "arrival_seq", "source_file",
        F.coalesce("has_remarks", F.lit(False)).alias("has_remarks"),
        *[null_missing(c).alias(c) for c in data_cols],
    )
    complete = F.lit(True)
    for c in LAB_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    complete = complete & (~F.col("has_remarks") | F.col("remarks").isNotNull())
    kept = (
        cells.where(complete)
        .withColumn("remarks", F.when(F.col("has_remarks"), F.col("remarks")))
        .groupBy("source_file", *data_cols)
        .agg(F.min("arrival_seq").alias("arrival_seq"))
    )
    return kept.select("arrival_seq", "source_file", *data_cols)


def file_quality(raw: DataFrame) -> DataFrame:
    """Per landed file: lines, and how many became Silver rows or were set aside, by reason.

    One pass: keyed lines are ranked per result id by arrival (the Silver
    rule); the rest are blank or missing a key.  For every file
    ``lines = silver_rows + blank + missing_key + duplicate``.
    """
    typed = type_lab_rows(raw, carry=("source_file",))
    keyed = typed.where(has_keys(typed))
    w = Window.partitionBy("lab_result_id").orderBy(F.col("arrival_seq"))
    ranked = keyed.select("source_file", F.when(F.row_number().over(w) == 1, "silver")
                          .otherwise("duplicate").alias("outcome"))
    unkeyed = typed.where(~has_keys(typed)).select(
        "source_file",
        F.when(blank_flag(LAB_COLUMNS), "blank").otherwise("missing_key").alias("outcome"))
    outcomes = ranked.unionByName(unkeyed)
    return outcomes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == "silver").alias("silver_rows"),
        F.count_if(F.col("outcome") == "blank").alias("blank"),
        F.count_if(F.col("outcome") == "missing_key").alias("missing_key"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
    ).orderBy("source_file")
