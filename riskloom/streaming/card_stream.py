"""Structured Streaming over the card feed: ingest, per-card velocity and live scoring.

The feed is read as a file stream in arrival order (all files that have arrived, or a
given number per micro-batch). Event time is the payment timestamp; the watermark trails
the largest event time by ``LATENESS`` (4 days), so payments delivered up to three days
late are still accepted. Every query writes through a checkpoint in the run folder, so a
restart resumes from the last committed micro-batch without losing or repeating rows.

Velocity is a custom stateful operator (``applyInPandasWithState`` keyed by day and shard
of cards): the state holds the payments of that day and the day before, until the
watermark has passed the day. A late payment updates the features of the later payments
it belongs to, which are emitted again with a higher version; the final table keeps the
latest version of every payment, which equals the batch result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..session import output_dir
from ..sources import tables

# Ship this module's state function inside the tasks, so executors need only NumPy and pandas.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
LATENESS = "4 days"


def feed_stream(spark: SparkSession, base_dir: str, name: str = "card_transactions",
                files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a stream of its files in arrival order, with a declared schema.

    A micro-batch takes all files that have arrived, or at most ``files_per_trigger``.
    """
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    return (spark.readStream.schema(tables.SCHEMAS[name]).options(**limit)
            .option("basePath", base_dir).parquet(f"{base_dir.rstrip('/')}/{name}*.parquet"))


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", F.col("timestamp").cast("timestamp"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_transaction_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a clean, de-duplicated transaction table plus a quarantine sink.

    Runs until the available input is consumed (``availableNow``); rerunning with the same
    ``out_dir`` resumes from the checkpoints. Returns the clean table read back.
    """
    from ..plans.sink_jobs import _nan_to_null, _reasons, transaction_checks

    out_dir = out_dir or output_dir(spark, "stream_transaction_ingest")
    raw = _event_time(_nan_to_null(feed_stream(spark, base_dir, files_per_trigger=files_per_trigger)))
    tagged = raw.withColumn("reason", _reasons(transaction_checks()))
    clean = (tagged.where(F.col("reason").isNull()).drop("reason")
             .withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["transaction_id"])
             .drop("event_time"))
    bad = tagged.where(F.col("reason").isNotNull()).drop("event_time")
    q1 = (clean.writeStream.format("parquet").option("path", f"{out_dir}/transactions")
          .option("checkpointLocation", f"{out_dir}/checkpoints/transactions").trigger(availableNow=True).start())
    q2 = (bad.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
          .option("checkpointLocation", f"{out_dir}/checkpoints/quarantine").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)
    return spark.read.schema(tables.CARD_TRANSACTIONS).parquet(f"{out_dir}/transactions")


VELOCITY_OUT = T.StructType([
    T.StructField("transaction_id", T.StringType()), T.StructField("customer_id", T.LongType()),
    T.StructField("t_us", T.LongType()), T.StructField("amount", T.DoubleType()),
    T.StructField("carried", T.StringType()), T.StructField("txn_count_1h", T.LongType()),
    T.StructField("txn_count_24h", T.LongType()), T.StructField("amount_sum_24h", T.DoubleType()),
    T.StructField("version", T.LongType())])

#: What the state holds of each payment; ``own`` marks those of the day itself.
HELD = ["transaction_id", "customer_id", "t_us", "amount", "own", "carried"]
VELOCITY_STATE = T.StructType([
    T.StructField("ids", T.ArrayType(T.StringType())), T.StructField("cards", T.ArrayType(T.LongType())),
    T.StructField("ts", T.ArrayType(T.LongType())), T.StructField("amounts", T.ArrayType(T.DoubleType())),
    T.StructField("own", T.ArrayType(T.BooleanType())), T.StructField("carried", T.ArrayType(T.StringType())),
    T.StructField("version", T.LongType())])


def velocity_state(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Velocity of some cards on one day: merge new payments, emit every payment whose windows changed.

    The state goes once the watermark has passed the day; payments that arrive later still are too
    late to count.
    """
    day = int(key[1])
    day_ends_ms = (day + 1) * DAY_US // 1000
    if state.hasTimedOut or day_ends_ms <= state.getCurrentWatermarkMs():
        if state.exists:
            state.remove()
        return
    new = pd.concat(list(batches), ignore_index=True)
    rows, known, version = [new[c].to_numpy() for c in HELD], 0, 1
    if state.exists:
        *held, version = state.get
        known, version = len(held[0]), version + 1
        rows = [np.concatenate([np.array(h, dtype=r.dtype), r]) for h, r in zip(held, rows)]
    # Of copies the first stays, so a payment that is held already is not new.
    first = np.flatnonzero(~pd.Series(rows[0]).duplicated().to_numpy())
    # One time line for all cards: each card's two days lie four days after those of the card before.
    line = np.unique(rows[1], return_inverse=True)[1] * 4 * DAY_US + rows[2] - day * DAY_US
    first = first[np.argsort(line[first], kind="stable")]
    line, (ids, cards, ts, amounts, own, carried) = line[first], [r[first] for r in rows]
    fresh = line[first >= known]
    if not len(fresh):
        return
    changed = own & (np.searchsorted(fresh, line, "right") > np.searchsorted(fresh, line - DAY_US))
    if changed.any():
        at, total = line[changed], np.concatenate([[0.0], np.cumsum(amounts)])
        now, hour_ago, day_ago = (np.searchsorted(line, at - back) for back in (0, HOUR_US, DAY_US))
        yield pd.DataFrame({"transaction_id": ids[changed], "customer_id": cards[changed], "t_us": ts[changed],
                            "amount": amounts[changed], "carried": carried[changed], "txn_count_1h": now - hour_ago,
                            "txn_count_24h": now - day_ago, "amount_sum_24h": total[now] - total[day_ago],
                            "version": version})
    state.update((*(c.tolist() for c in (ids, cards, ts, amounts, own, carried)), version))
    state.setTimeoutTimestamp(day_ends_ms)


def velocity_stream(stream: DataFrame, carry: Sequence[str] = (), shards: int | None = None) -> DataFrame:
    """Velocity emissions (with versions) from a stream of payments.

    Each day has its own states, and a payment also goes to the next day, whose windows it may fall in; so
    even a card with a large share of all payments is spread over tasks. The cards of a day are dealt over
    ``shards`` states, by default as many as the session has shuffle partitions; a restarted stream needs
    the same number. The columns ``carry`` of a payment come out again beside its features. Payments
    without card or time have no history and are left out.
    """
    shards = shards or int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = T.StructType([stream.schema[c] for c in carry])
    carried = F.to_json(F.struct(*carry)) if carry else F.lit(None).cast("string")
    t_us = F.unix_micros("event_time")
    day = F.floor(t_us / F.lit(DAY_US))
    days = F.array(*[F.struct((day + i).alias("day"), F.lit(i == 0).alias("own")) for i in (0, 1)])
    payments = (_event_time(stream).where("customer_id IS NOT NULL AND event_time IS NOT NULL")
                .withWatermark("event_time", LATENESS)
                .select("transaction_id", "customer_id", "event_time", t_us.alias("t_us"), "amount",
                        carried.alias("carried"), F.pmod(F.xxhash64("customer_id"), F.lit(shards)).alias("shard"),
                        F.explode(days).alias("__d"))
                .select("*", "__d.day", "__d.own").drop("__d"))
    found = payments.groupBy("shard", "day").applyInPandasWithState(
        velocity_state, VELOCITY_OUT, VELOCITY_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    fields = F.from_json("carried", kept)
    return found.select("*", *[fields[c].alias(c) for c in carry]).drop("carried")


def latest_versions(emitted: DataFrame) -> DataFrame:
    """The last emitted version of every payment (a keyed max, no window)."""
    best = F.max(F.struct("version", "txn_count_1h", "txn_count_24h", "amount_sum_24h", "customer_id", "t_us"))
    return (emitted.groupBy("transaction_id").agg(best.alias("b"))
            .select("transaction_id", "b.customer_id", "b.t_us", "b.txn_count_1h", "b.txn_count_24h",
                    "b.amount_sum_24h"))


def stream_velocity_features(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             files_per_trigger: int | None = None) -> DataFrame:
    """Per-card velocity computed over the transaction stream; late payments update later ones."""
    out_dir = out_dir or output_dir(spark, "stream_velocity_features")
    emitted = velocity_stream(feed_stream(spark, base_dir, files_per_trigger=files_per_trigger))
    q = (emitted.writeStream.format("parquet").option("path", f"{out_dir}/velocity")
         .option("checkpointLocation", f"{out_dir}/checkpoints/velocity").trigger(availableNow=True).start())
    _run(q)
    final = latest_versions(spark.read.schema(emitted.schema).parquet(f"{out_dir}/velocity"))
    return final.select("transaction_id", "customer_id",
                        F.timestamp_micros("t_us").cast("timestamp_ntz").alias("timestamp"),
                        "txn_count_1h", "txn_count_24h", "amount_sum_24h")
