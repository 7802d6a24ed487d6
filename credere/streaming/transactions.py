"""Structured Streaming jobs over the card transaction feed.

The feed is a folder of Parquet files in arrival order. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off
without losing or repeating rows, and stores its result under a
``TableStore``. Runs here use ``availableNow`` triggers (process what has
arrived, then stop); a long-running deployment uses a processing-time
trigger on the same query.

Exact-copy removal keeps the rows already seen as streaming state (no
watermark, because a copy may arrive any time later). On a cluster, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so
that state lives on local disk of executors rather than in JVM memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credere.functions.joins import broadcast_if_small
from credere.functions.windows import spread
from credere.operators import fraud as FR
from credere.operators import transactions as TX
from credere.sources.schema import CARD_TRANSACTIONS
from credere.sources.store import TableStore
from credere.sources.tables import checkpoint_dir, new_store, table_path

TX_COLUMNS = [f.name for f in CARD_TRANSACTIONS.fields]


def read_feed(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """The transaction table as a stream, in batches of at most ``files_per_batch`` files (all new ones
    if not set), in arrival order.

    A table stored as a folder of files is watched as that folder; a table
    stored as one file is watched through its parent folder, filtered to the
    file's name.
    """
    path = table_path(root, "card_transactions")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(CARD_TRANSACTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", jpath.getName()).parquet(str(jpath.getParent()))


def _checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- ingest

def ingest_transactions(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Append each distinct transaction row once to ``<store>/card_transactions``.

    The file sink and the checkpoint together make each micro-batch commit
    exactly once, and the deduplication state survives a restart.
    """
    distinct = read_feed(spark, root).dropDuplicates(TX_COLUMNS)
    sink = f"{store.table_dir('card_transactions')}/stream"
    _run(distinct.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(CARD_TRANSACTIONS).parquet(sink)


def stream_transaction_ingest(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "stream_ingest"))
    return ingest_transactions(spark, root, store, _checkpoint(spark, store.root.rsplit("/", 1)[-1]))


# ---------------------------------------------------------------- daily spend

DAILY_KEY = ["transaction_date", "category"]


def maintain_daily_category_spend(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep ``daily_category_spend`` current: each micro-batch's updated groups replace their old rows.

    No watermark: a row arriving weeks late still updates its day. Exact
    copies are removed before aggregating.
    """
    distinct = read_feed(spark, root).dropDuplicates(TX_COLUMNS)
    daily = TX.daily_category_spend(distinct)

    def merge(updated: DataFrame, epoch: int) -> None:
        # The micro-batch is read twice below; keep it rather than recompute the stateful plan.
        updated = updated.persist()
        if store.exists("daily_category_spend"):
            old = store.read("daily_category_spend")
            cond = reduce(lambda a, b: a & b, [old[c].eqNullSafe(updated[c]) for c in DAILY_KEY])
            kept = old.join(updated, cond, "left_anti")
            merged = kept.unionByName(updated)
        else:
            merged = updated
        store.replace("daily_category_spend", merged)
        updated.unpersist()

    _run(daily.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    if not store.exists("daily_category_spend"):
        return spark.createDataFrame([], daily.schema)
    return store.read("daily_category_spend")


def stream_daily_category_spend(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "stream_daily_spend"))
    return maintain_daily_category_spend(spark, root, store, _checkpoint(spark, store.root.rsplit("/", 1)[-1]))


# ---------------------------------------------------------------- fraud scoring

SCORE_COLUMNS = ["rolling_avg", "rolling_stddev", "anomaly_flag"]


def score_transactions(spark: SparkSession, root: str, store: TableStore, checkpoint: str) -> DataFrame:
    """Score transactions as they arrive; late rows re-score the rows after them.

    Each micro-batch stores its distinct rows as a history segment, then
    re-scores the whole history of every account it touched and stores
    those scores as a score segment named after the batch. The current score
    of a row is the one from the latest batch that scored it; a replayed
    batch rewrites the same segments.
    """
    history_schema = CARD_TRANSACTIONS

    def process(batch: DataFrame, epoch: int) -> None:
        segment = f"epoch-{epoch:012d}"
        arrived = spread(batch.select(*TX_COLUMNS), batch.count(), *TX_COLUMNS)
        store.write_segment("history", segment, FR.dedupe_transactions(arrived))
        history = store.read_segments("history", history_schema)
        touched = spark.read.schema(history_schema).parquet(
            store.segment_path("history", segment)
        ).select("account_id").distinct()
        affected = history.join(touched, history["account_id"].eqNullSafe(touched["account_id"]), "left_semi")
        scored = FR.rolling_anomalies(affected).withColumn("epoch", F.lit(epoch).cast("long"))
        store.write_segment("scores", segment, scored)

    _run(read_feed(spark, root).writeStream.foreachBatch(process), checkpoint)
    return current_scores(store)


def current_scores(store: TableStore) -> DataFrame:
    schema = T.StructType(
        CARD_TRANSACTIONS.fields
        + [
            T.StructField("rolling_avg", T.DecimalType(18, 6)),
            T.StructField("rolling_stddev", T.DoubleType()),
            T.StructField("anomaly_flag", T.IntegerType()),
            T.StructField("epoch", T.LongType()),
        ]
    )
    scores = store.read_segments("scores", schema)
    if len(store.segments("scores")) > 1:
        # A batch scores all rows of an account or none, so an account's latest batch has its current scores.
        latest = broadcast_if_small(scores.groupBy("account_id").agg(F.max("epoch").alias("epoch")))
        scores = scores.join(
            latest, scores["account_id"].eqNullSafe(latest["account_id"]) & (scores["epoch"] == latest["epoch"]), "left_semi")
    return scores.select("transaction_id", "account_id", "transaction_date", "amount", *SCORE_COLUMNS)


def stream_fraud_scoring(spark: SparkSession, root: str) -> DataFrame:
    store = TableStore(spark, new_store(spark, "stream_scoring"))
    return score_transactions(spark, root, store, _checkpoint(spark, store.root.rsplit("/", 1)[-1]))
