"""Cleaning and loading of landed order lines.

A landed file is *accepted* when its raw header holds the exact names
``Order Date`` and ``Sales``. Records of other files (or of files missing from
the manifest) are rejected as a whole. Within accepted files a record needs a
usable order date; an unusable amount only becomes 0.

All operators are narrow projections plus at most one shuffle:

* the file check is a projection of the manifest, joined to the records on the
  file name (Catalyst broadcasts the accepted-file list when its measured size
  allows, otherwise it sort-merge joins);
* the current-version upsert is one shuffle on ``row_id``, whose values are
  near-unique, so no key can be hot there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.functions.parsing import (
    REQUIRED_HEADER_NAMES,
    amount_or_zero,
    header_has,
    header_names,
    normalize_name,
    normalize_name_expr,
    parse_amount,
    parse_order_date,
)

# Columns of the clean fact table, in order, with their types.
CLEAN_COLUMNS = (
    ("row_id", "bigint"),
    ("order_id", "string"),
    ("order_date", "timestamp_ntz"),
    ("ship_date", "string"),
    ("ship_mode", "string"),
    ("customer_id", "string"),
    ("segment", "string"),
    ("city", "string"),
    ("state", "string"),
    ("postal_code", "string"),
    ("market", "string"),
    ("product_id", "string"),
    ("category", "string"),
    ("sub_category", "string"),
    ("product_name", "string"),
    ("sales", "double"),
    ("quantity", "int"),
    ("discount", "double"),
    ("profit", "double"),
    ("source_file", "string"),
    ("loaded_at", "timestamp_ntz"),
)

RAW_COLUMNS = (
    "row_id", "source_file", "loaded_at", "order_id", "order_date", "ship_date",
    "ship_mode", "customer_id", "segment", "city", "state", "postal_code", "market",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
)


class MissingColumnsError(ValueError):
    """A load was asked to run without a column it requires."""


def require_columns(df: DataFrame, names=REQUIRED_HEADER_NAMES) -> DataFrame:
    """Stop unless every name is a column of ``df`` (case-sensitive)."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"required columns missing: {missing}")
    return df


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns SQL-style; two columns mapping to one name is an error."""
    names = [normalize_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalize to {new!r}")
        seen[new] = raw
    return df.toDF(*names)


def validate_landed_files(files: DataFrame) -> DataFrame:
    """One row per landed file: which required header names it has."""
    checks = [header_has("header", n) for n in REQUIRED_HEADER_NAMES]
    missing = F.filter(
        F.array(*[F.lit(n) for n in REQUIRED_HEADER_NAMES]),
        lambda n: ~F.array_contains(header_names("header"), n),
    )
    return files.select(
        "file_name",
        checks[0].alias("has_order_date"),
        checks[1].alias("has_sales"),
        (checks[0] & checks[1]).alias("accepted"),
        missing.alias("missing"),
    )


def header_columns(files: DataFrame) -> DataFrame:
    """Each file's raw header names with their normalized names and clashes."""
    named = files.select(
        "file_name", F.posexplode(header_names("header")).alias("pos", "raw_name")
    ).select(
        "file_name",
        (F.col("pos") + 1).alias("position"),
        "raw_name",
        normalize_name_expr("raw_name").alias("column_name"),
    )
    same = Window.partitionBy("file_name", "column_name")
    return named.withColumn("collision", F.count(F.lit(1)).over(same) > 1)


def accepted_files(files: DataFrame) -> DataFrame:
    """File names whose header passes the check (a narrow, small relation)."""
    return validate_landed_files(files).where("accepted").select("file_name")


def tag_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Attach ``accepted`` (file passes the header check) to every record.

    A record whose file is missing from the manifest is not accepted.
    """
    flags = validate_landed_files(files).select(
        F.col("file_name").alias("_file"), F.col("accepted").alias("_accepted")
    )
    joined = lines.join(flags, lines["source_file"] == flags["_file"], "left")
    return joined.withColumn("file_accepted", F.coalesce(F.col("_accepted"), F.lit(False))).drop(
        "_file", "_accepted"
    )


def typed(lines: DataFrame) -> DataFrame:
    """Add ``order_ts`` and ``parsed_sales`` (nulls where the text is unusable)."""
    return lines.withColumns(
        {"order_ts": parse_order_date("order_date"), "parsed_sales": parse_amount("sales")}
    )


def to_clean_columns(df: DataFrame) -> DataFrame:
    """Project typed records onto the clean fact table's columns."""
    cols: list[Column] = []
    for name, dtype in CLEAN_COLUMNS:
        if name == "order_date":
            cols.append(F.col("order_ts").alias("order_date"))
        elif name == "sales":
            cols.append(F.coalesce(F.col("parsed_sales"), F.lit(0.0)).alias("sales"))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def accepted_typed(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Typed records of accepted files, before any date filter."""
    semi = lines.join(
        accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi"
    )
    return typed(semi)


def accepted_exports(files: DataFrame) -> DataFrame:
    """CSV texts (with their ``header``) that hold the required names and
    whose names stay distinct when normalized."""
    names = F.transform("header", normalize_name_expr)
    required = [F.array_contains("header", n) for n in REQUIRED_HEADER_NAMES]
    distinct = F.size(F.array_distinct(names)) == F.size(names)
    return files.where(required[0] & required[1] & distinct)


def export_lines(records: DataFrame) -> DataFrame:
    """Typed records from the ``header`` and ``fields`` of CSV texts.

    Each value goes to the column of its normalized header name; columns that
    a file lacks are null, names that the fact table lacks are ignored.
    """
    names = F.transform("header", normalize_name_expr)
    text = ("order_date", "sales")
    from_file = {"source_file": "file_name", "loaded_at": "landed_at"}
    cols = []
    for name, dtype in CLEAN_COLUMNS:
        if name in from_file:
            cols.append(F.col(from_file[name]).alias(name))
        else:
            value = F.get("fields", (F.array_position(names, F.lit(name)) - 1).cast("int"))
            cols.append((value if name in text else value.try_cast(dtype)).alias(name))
    return typed(records.select(*cols))


def clean_orders(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The clean fact table: accepted, dated records with amounts typed.

    Every usable record is kept, including repeats and re-sent versions.
    """
    return to_clean_columns(accepted_typed(lines, files).where(F.col("order_ts").isNotNull()))


def quarantined(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Records a clean load excludes, with the reason.

    ``bad_header`` for records of rejected or unknown files, otherwise
    ``bad_date``. A bad amount is not a reason to exclude.
    """
    tagged = tag_records(lines, files)
    reason = F.when(~F.col("file_accepted"), F.lit("bad_header")).when(
        parse_order_date("order_date").isNull(), F.lit("bad_date")
    )
    return (
        tagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*RAW_COLUMNS, "reason")
    )


def _file_counts(records: DataFrame) -> list[Column]:
    ts = parse_order_date("order_date")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("bad_dates"),
        F.count_if(ts.isNotNull() & parse_amount("sales").isNull()).alias("bad_amounts"),
    ]


def cleaning_report_by_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per accepted file with records: rows, bad dates, bad amounts, kept."""
    semi = lines.join(
        accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi"
    )
    return (
        semi.groupBy(F.col("source_file").alias("file_name"))
        .agg(*_file_counts(semi))
        .withColumn("kept", F.col("rows") - F.col("bad_dates"))
    )


def cleaning_report(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One-row summary of a clean load."""
    file_counts = validate_landed_files(files).agg(
        F.count_if("accepted").alias("files_accepted"),
        F.count_if(~F.col("accepted")).alias("files_rejected"),
    )
    semi = lines.join(
        accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi"
    )
    counts = semi.agg(*_file_counts(semi)).withColumn("kept", F.col("rows") - F.col("bad_dates"))
    return file_counts.crossJoin(counts).select(
        "files_accepted", "files_rejected", "rows", "bad_dates", "bad_amounts", "kept"
    )


def verify_load_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Declared, landed and loaded record counts of every landed file."""
    per_file = lines.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(parse_order_date("order_date").isNotNull()).alias("dated"),
    )
    accepted = header_has("header", REQUIRED_HEADER_NAMES[0]) & header_has(
        "header", REQUIRED_HEADER_NAMES[1]
    )
    manifest = files.select(
        "file_name", F.col("declared_rows").alias("declared"), accepted.alias("accepted")
    )
    out = manifest.join(per_file, "file_name", "left")
    landed = F.coalesce(F.col("landed"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        "declared",
        landed.alias("landed"),
        "accepted",
        F.when(F.col("accepted"), F.coalesce(F.col("dated"), F.lit(0))).otherwise(0)
        .cast("bigint").alias("loaded"),
        F.when(F.col("declared").isNotNull(), F.col("declared") == landed).alias("ok"),
    )


def repeated_records(lines: DataFrame) -> DataFrame:
    """row_ids found in more than one record: copies versus re-sent versions.

    A row_id has only a few files and amounts, so their distinct counts are
    sizes of small per-key sets: one hash aggregation with map-side
    combining, instead of the row expansion that several distinct
    aggregates need.
    """
    per_id = lines.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("source_file")).alias("files"),
        # null sales text counts as one more distinct value
        (F.size(F.collect_set("sales")) + F.max(F.col("sales").isNull().cast("int"))).alias(
            "sales_versions"
        ),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_id.where(F.col("records") > 1).select(
        "row_id",
        "records",
        F.col("files").cast("bigint").alias("files"),
        (F.col("records") - F.col("files")).alias("copies"),
        (F.col("files") - 1).cast("bigint").alias("resent"),
        F.col("sales_versions").cast("bigint").alias("sales_versions"),
        "first_loaded",
        "last_loaded",
    )


def latest_versions(records: DataFrame) -> DataFrame:
    """Keep one record per ``row_id``: latest ``loaded_at``, then greatest file.

    Records equal in ``row_id`` and ``source_file`` are copies, so whichever
    of them survives is the same record. One hash shuffle on ``row_id``; the
    ``row_number() == 1`` filter lets Spark keep only each partition's leader
    per key before the exchange.
    """
    newest = Window.partitionBy("row_id").orderBy(
        F.col("loaded_at").desc(), F.col("source_file").desc()
    )
    return records.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def current_facts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Current order facts: one row per ``row_id`` from accepted files.

    The current version decides: when its date is unusable the ``row_id`` is
    absent even if an earlier version was good. The result does not depend on
    the order in which files were merged.
    """
    semi = lines.join(
        accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi"
    )
    latest = typed(latest_versions(semi))
    return to_clean_columns(latest.where(F.col("order_ts").isNotNull()))


def versions_before_and_after(lines: DataFrame, files: DataFrame, cutoff: Column) -> DataFrame:
    """Each row_id's current version over all records and over those landed
    before ``cutoff``, from one shuffle on ``row_id``.

    Returns ``row_id, before, after``; each is a struct ``(order_date,
    sales)`` of the current version (null when that version's date is
    unusable or, for ``before``, when nothing landed before the cutoff).
    """
    semi = lines.join(
        accepted_files(files), lines["source_file"] == F.col("file_name"), "left_semi"
    )
    newest = Window.partitionBy("row_id").orderBy(
        F.col("loaded_at").desc(), F.col("source_file").desc()
    )
    whole = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    early = F.col("loaded_at") < cutoff
    version = F.struct(
        parse_order_date("order_date").alias("order_date"), amount_or_zero("sales").alias("sales")
    )
    # the newest early record's version, wrapped so an unusable date stays distinct
    # from "no early record"
    early_version = F.first(F.when(early, F.struct(version.alias("v"))), ignorenulls=True).over(whole)
    ranked = semi.select(
        "row_id",
        version.alias("_v"),
        early_version.alias("_early"),
        F.row_number().over(newest).alias("_rank"),
    ).where("_rank = 1")
    usable = lambda v: F.when(v["order_date"].isNotNull(), v)
    return ranked.select(
        "row_id", usable(F.col("_early.v")).alias("before"), usable(F.col("_v")).alias("after")
    )


def landed_versions(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted records as versions in the clean layout.

    A version whose date is unusable keeps a null ``order_date``: as a
    current version it removes its row_id from the facts.
    """
    return to_clean_columns(accepted_typed(lines, files))


def merge_versions(current: DataFrame, landed: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Fold newly landed versions into a table of current versions.

    Both inputs have the clean layout. Per row_id the version with the latest
    ``loaded_at`` (then the greater ``source_file``) wins, so a later landing
    replaces its row, an earlier or repeated one changes nothing, and merging
    files in any order gives the same table.

    Whole rows are large to sort. With ``n_tasks`` they are first dealt to so
    many tasks and sorted only there, in memory if the tasks are enough.
    """
    versions = current.unionByName(landed)
    return latest_versions(versions.repartition(n_tasks, "row_id") if n_tasks else versions)


def facts_of(versions: DataFrame) -> DataFrame:
    """Current facts: the current versions whose date is usable."""
    return versions.where(F.col("order_date").isNotNull())


def profile_table(df: DataFrame) -> DataFrame:
    """Per column: name, type, non-null count and the table's row count.

    One aggregation pass computes every count; ``stack`` turns the single
    result row into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    pieces = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields)
    )
    return counts.selectExpr(
        f"stack({len(fields)}, {pieces}) AS (column_name, data_type, non_null)", "_total"
    ).select(
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("_total").cast("bigint").alias("total_rows"),
    )


def parsed_dates(lines: DataFrame) -> DataFrame:
    """Every landed record's raw date text, its typed value and usability."""
    ts = parse_order_date("order_date")
    return lines.select(
        "row_id",
        "source_file",
        F.col("order_date").alias("order_date_raw"),
        ts.alias("order_ts"),
        ts.isNotNull().alias("usable"),
    )


def parsed_amounts(lines: DataFrame) -> DataFrame:
    """Every landed record's raw sales text, its typed value, and 0-filled."""
    return lines.select(
        "row_id",
        "source_file",
        F.col("sales").alias("sales_raw"),
        parse_amount("sales").alias("parsed"),
        amount_or_zero("sales").alias("sales"),
    )


def clean_csv_records(raw: DataFrame) -> DataFrame:
    """Clean load of raw CSV records that still carry their header names.

    Stops unless ``Order Date`` and ``Sales`` are columns (exact names),
    normalizes every name, types ``order_date`` and drops records without a
    usable date, and types ``sales`` with unusable amounts as 0. Other
    columns pass through as text.
    """
    named = normalize_columns(require_columns(raw))
    ts = parse_order_date("order_date")
    return (
        named.withColumn("order_date", ts)
        .where(F.col("order_date").isNotNull())
        .withColumn("sales", amount_or_zero("sales"))
    )
