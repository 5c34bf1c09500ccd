"""Keep the expense tables current as ledger files land.

The input is a stream of ledger lines (``file_path`` plus the six fields)
read from a landing folder where each ledger file arrives as one stream file,
so a file's lines always arrive whole in one micro-batch. Each micro-batch is
gated and enriched exactly as the batch ETL does (:mod:`ledgerflow.plans.etl`).

Exactly once across restarts: a micro-batch writes only partitions tagged with
its batch id (``lote``) using dynamic partition overwrite. Structured
Streaming replays an unfinished batch with the same files, so a replay
rewrites exactly the partitions it had started, and a finished batch is never
processed again. Readers drop ``lote``.

Running totals keep one row per (razao_social, ano, trimestre): each batch
adds its deltas to the latest value of every key it touches and writes the
updated rows under its own ``lote``; the current table is the latest row of
each key. No quarter is ever closed, so a late correction file updates its
old quarter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from ledgerflow.operators.joins import broadcast_if_small
from ledgerflow.plans import analyses, etl
from ledgerflow.plans.quality import money_parse_errors
from ledgerflow.schema import FACT_COLUMNS, LEDGER_FIELDS, SUM_TYPE, fact_schema
from ledgerflow.sinks.tables import path_exists
from ledgerflow.sources.landing import candidate_files, passing_files

LINE_SCHEMA = ", ".join(f"{c} string" for c in ["file_path", *LEDGER_FIELDS])
BATCH_COL = "lote"
TOTAL_KEYS = ["razao_social", "ano", "trimestre"]


def read_landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Stream the ledger lines of files landing under ``landing_dir`` (Parquet), oldest first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# The listing of landed files, or a function that reads it as it stands now. Each batch calls the function anew, so that
# files listed after the stream's start count too.
Listing = DataFrame | Callable[[], DataFrame]


def _current(listing: Listing) -> DataFrame:
    return listing() if callable(listing) else listing


def batch_fact(batch: DataFrame, ledger_files: DataFrame, registry: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The enriched fact rows of one micro-batch: candidate files that pass the gate."""
    candidates = candidate_files(ledger_files).select("file_path", "ano", "trimestre")
    # One row per ledger file of the batch, at most the trigger's file limit.
    arrived = candidates.join(F.broadcast(batch.select("file_path").distinct()), "file_path", "left_semi")
    passing = passing_files(arrived, batch)
    return etl.enrich_ledger(etl.consolidate_lines(batch, passing, keep=keep), registry, keep=keep)


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    (
        df.withColumn(BATCH_COL, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COL)
        .parquet(path)
    )


def start_fact_append(
    lines: DataFrame,
    ledger_files: Listing,
    operators_raw: DataFrame,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each landed, passing file's enriched lines to the fact, exactly once.

    The registry is deduplicated once and checkpointed, not per micro-batch.
    """
    registry = etl.registry_dedup(operators_raw).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch_fact(batch, _current(ledger_files), registry), table_path, batch_id, ["ano", "trimestre"])
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The appended fact, without the batch tag."""
    return spark.read.schema(fact_schema().add(BATCH_COL, LongType())).parquet(table_path).select(*FACT_COLUMNS)


STATE_SCHEMA = "razao_social string, despesa decimal(25,2), linhas bigint, ano string, trimestre string, lote bigint"
COMPACT_EVERY = 20


def _snapshot_before(batch_id: int, compact_every: int) -> int:
    """The newest snapshot batch strictly before ``batch_id`` (snapshots are multiples)."""
    return ((batch_id - 1) // compact_every) * compact_every


def _latest_totals(spark: SparkSession, state_path: str, since: int, before: int | None = None) -> DataFrame:
    """Latest stored row per key among batches ``since`` <= lote < ``before``."""
    if not path_exists(spark, state_path):
        return spark.createDataFrame([], STATE_SCHEMA).drop(BATCH_COL)
    state = spark.read.schema(STATE_SCHEMA).parquet(state_path).where(F.col(BATCH_COL) >= since)
    if before is not None:
        state = state.where(F.col(BATCH_COL) < before)
    latest = state.groupBy(*TOTAL_KEYS).agg(F.max_by(F.struct("despesa", "linhas"), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*TOTAL_KEYS, "_v.despesa", "_v.linhas")


def _add(a: F.Column, b: F.Column) -> F.Column:
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def start_period_totals(
    lines: DataFrame,
    ledger_files: Listing,
    operators_raw: DataFrame,
    state_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep expense totals per (razao_social, ano, trimestre) current as files land.

    Each batch aggregates its own lines per key (a partial aggregate, small),
    adds them to the latest stored value of those keys and writes the updated
    rows under its batch id. Every ``compact_every``-th batch writes the full
    state instead (a snapshot), and a batch reads only from the newest
    snapshot before it, so the state read stays bounded; partition pruning on
    the batch id skips older batches. Snapshot batches are fixed by their id,
    so a replayed batch computes the same rows again.
    """
    spark = lines.sparkSession
    registry = etl.registry_dedup(operators_raw).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        deltas = analyses.period_totals(batch_fact(batch, _current(ledger_files), registry))
        prior = _latest_totals(spark, state_path, since=_snapshot_before(batch_id, compact_every), before=batch_id)
        how = "full_outer" if batch_id % compact_every == 0 else "left"
        joined = deltas.alias("d").join(
            prior.alias("p"), [F.col(f"d.{k}").eqNullSafe(F.col(f"p.{k}")) for k in TOTAL_KEYS], how
        )
        updated = joined.select(
            *[F.coalesce(F.col(f"d.{k}"), F.col(f"p.{k}")).alias(k) for k in TOTAL_KEYS],
            _add(F.col("p.despesa"), F.col("d.despesa")).cast(SUM_TYPE).alias("despesa"),
            (F.coalesce(F.col("p.linhas"), F.lit(0)) + F.coalesce(F.col("d.linhas"), F.lit(0))).alias("linhas"),
        )
        _write_batch(updated, state_path, batch_id, ["ano", "trimestre"])
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def current_period_totals(spark: SparkSession, state_path: str, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """The current running totals: the latest row of each key since the newest snapshot."""
    if not path_exists(spark, state_path):
        return _latest_totals(spark, state_path, since=0)
    newest = spark.read.schema(STATE_SCHEMA).parquet(state_path).agg(F.max(BATCH_COL)).first()[0]
    since = (newest // compact_every) * compact_every if newest is not None else 0
    return _latest_totals(spark, state_path, since=since).select(*TOTAL_KEYS, "despesa", "linhas")


def start_suspicious_alerts(
    lines: DataFrame,
    ledger_files: Listing,
    operators_raw: DataFrame,
    alerts_path: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """One alert per suspicious (negative expense) line of each passing file, as it lands.

    ``recebido_em`` is the file's landing time from the listing.
    """
    registry = etl.registry_dedup(operators_raw).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        listed = _current(ledger_files)
        landed = listed.select("file_path", F.col("modified_at").alias("recebido_em"))
        tagged = batch.join(broadcast_if_small(landed), "file_path")
        fact = batch_fact(tagged, listed, registry, keep=["recebido_em"])
        alerts = fact.where(F.col("valor_suspeito"))
        _write_batch(alerts, alerts_path, batch_id, ["ano", "trimestre"])
        batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Alerts: recebido_em, ano, trimestre, reg_ans, razao_social, valor_despesas."""
    schema = (
        "recebido_em timestamp, reg_ans string, razao_social string, valor_despesas decimal(15,2), "
        "ano string, trimestre string"
    )
    return spark.read.schema(schema).parquet(alerts_path).select(
        "recebido_em",
        F.col("ano").cast("string"),
        F.col("trimestre").cast("string"),
        "reg_ans",
        "razao_social",
        "valor_despesas",
    )


def start_money_quarantine(
    lines: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute"
) -> StreamingQuery:
    """Write each malformed balance of every landed line (passing or not) once.

    The rule is per line, so this is a stateless stream into Spark's
    exactly-once Parquet file sink.
    """
    rejected = money_parse_errors(lines)
    writer = rejected.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, interval).start(quarantine_path)
