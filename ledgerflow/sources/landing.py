"""The landing tree: which ledger files an ETL run reads, and which pass the gate.

A landing tree is laid out as ``Trimestres/<year>/<quarter>/<file>``; its listing
is a table with one row per file (``file_path``, ``year_folder``,
``quarter_folder``, ``file_name``, ``archive``, ``header``, ``modified_at``).
Archive members appear as ``<archive>!<member>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.text import matches_claims
from ledgerflow.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small

LEDGER_SUFFIXES = (".csv", ".txt", ".xlsx")


def _is_ledger_file() -> F.Column:
    name = F.col("file_name")
    return (
        F.col("year_folder").rlike(r"^[0-9]{4}\z")
        & F.col("quarter_folder").isNotNull()
        & F.col("header").isNotNull()
        & (name.endswith(LEDGER_SUFFIXES[0]) | name.endswith(LEDGER_SUFFIXES[1]) | name.endswith(LEDGER_SUFFIXES[2]))
    )


def mark_candidates(ledger_files: DataFrame) -> DataFrame:
    """Add ``candidato``: a ledger file under numeric year and quarter folders.

    Empty files (no header) and side folders such as ``2024-old`` never count.
    An archive member is dropped when the same file also lies extracted in the
    same folder, so each file counts once.
    """
    files = ledger_files.withColumn("_ledger", F.coalesce(_is_ledger_file(), F.lit(False)))
    # A window per (folder, file name) sees a member and its extracted twin
    # together; such groups hold one or two files.
    same_file = Window.partitionBy("year_folder", "quarter_folder", "file_name")
    twin = F.max(F.col("_ledger") & F.col("archive").isNull()).over(same_file)
    member_with_twin = F.col("archive").isNotNull() & F.coalesce(twin, F.lit(False))
    return files.withColumn("candidato", F.col("_ledger") & ~member_with_twin).drop("_ledger")


def candidate_files(ledger_files: DataFrame) -> DataFrame:
    """Candidate ledger files with their period: file_path, ano, trimestre, modified_at."""
    return (
        mark_candidates(ledger_files)
        .where("candidato")
        .select(
            "file_path",
            F.col("year_folder").alias("ano"),
            F.col("quarter_folder").alias("trimestre"),
            "modified_at",
        )
    )


def _newest_first() -> list:
    return [F.col("ano").cast("int").desc(), F.col("trimestre").desc(), F.col("file_path").asc()]


def latest_files(ledger_files: DataFrame, n: int | None = 3) -> DataFrame:
    """Manifest of the newest ``n`` candidate files: position, file_path, ano, trimestre.

    Newest means year descending as a number, then quarter label descending,
    then path ascending. ``n=None`` keeps every candidate. The manifest is one
    row per file, so the ordering runs on metadata only.
    """
    cands = candidate_files(ledger_files)
    if n is not None:
        cands = cands.orderBy(*_newest_first()).limit(n)
    w = Window.orderBy(*_newest_first())
    return cands.select(
        F.row_number().over(w).cast("int").alias("position"), "file_path", "ano", "trimestre"
    )


def gate_files(manifest: DataFrame, ledger_lines: DataFrame, small: bool | None = None) -> DataFrame:
    """One row per manifest file: file_path and passes.

    A file passes when at least one of its lines describes the claims account.
    A file with no lines fails. Only the file path and description columns are
    read, and the per-file flag is combined map-side, so a file holding a large
    share of all lines does not land in one task. ``small`` says whether the
    manifest is known to be small enough to broadcast; when None it is counted.
    """
    names = manifest.select("file_path").distinct()
    if small is None:
        files = broadcast_if_small(names)
    else:
        files = F.broadcast(names) if small else names
    flags = (
        ledger_lines.select("file_path", "descricao")
        .join(files, "file_path", "left_semi")
        .groupBy("file_path")
        .agg(F.max(matches_claims(F.col("descricao"))).alias("passes"))
    )
    return files.join(flags, "file_path", "left").select(
        "file_path", F.coalesce(F.col("passes"), F.lit(False)).alias("passes")
    )


def _is_small(manifest: DataFrame, max_rows: int) -> bool:
    return manifest.limit(max_rows + 1).count() <= max_rows


def gate_results(
    manifest: DataFrame, ledger_lines: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, small: bool | None = None
) -> DataFrame:
    """The gate's verdict per manifest file (file_path, passes), computed once.

    The verdicts are one row per file. When the manifest (a listing-derived
    table, cheap to count) is small they are collected into a local table, so
    every later use (the data load, a file log) reads them without running the
    gate again and the planner broadcasts them by their known size. A large
    manifest keeps the verdicts distributed.
    """
    small = small if small is not None else _is_small(manifest, max_rows)
    verdicts = gate_files(manifest, ledger_lines, small)
    if not small:
        return verdicts
    rows = [(r.file_path, r.passes) for r in verdicts.collect()]
    return manifest.sparkSession.createDataFrame(rows, "file_path string, passes boolean")


def passing_files(
    manifest: DataFrame,
    ledger_lines: DataFrame,
    verdicts: DataFrame | None = None,
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The manifest rows whose file passes the gate (``verdicts`` from :func:`gate_results`).

    The result is a subset of ``manifest``; when the manifest is small it is
    marked for broadcast, since the planner's size estimate for a derived
    listing (it contains joins) overstates it.
    """
    small = _is_small(manifest, max_rows)
    verdicts = verdicts if verdicts is not None else gate_results(manifest, ledger_lines, max_rows, small)
    passed = verdicts.where("passes").select("file_path")
    if not small:
        return manifest.join(passed, "file_path", "left_semi")
    return F.broadcast(manifest.join(F.broadcast(passed), "file_path", "left_semi"))
