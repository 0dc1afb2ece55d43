"""Timer events as a stream: finished entries emitted once, across restarts and late arrivals.

Events are read with their declared schema, parsed by the entry grammar (stream-static
joins with the keyed dimension rows) and paired per owner by
:class:`timeledger.streaming.timer_state.TimerProcessor`.  An event is applied only once its
owner has another that is ``allowed_lateness`` newer, so late arrivals still pair in
``(ts, seq)`` order.  What became of each stop and cancel goes to a Parquet file sink, which with
the checkpoint is exactly-once.  Open timers never expire.

No event is lost for coming later than that.  The sink records it, and
:func:`read_timer_entries` pairs all events of its owner anew, unless it is only a second
delivery of an event that was applied before.  That function also adds the entries of the events
still waiting, as the checkpoint has them at the time, so it can be called at any time and
the stream resumed after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.model import TIMER_EVENTS, Policy
from timeledger.operators.timers import (
    close_timers, distinct_events, finish_pairs, join_pairs, pair_timers, parse_timer_args,
)
from timeledger.sources.sinks import write_and_reload
from timeledger.streaming import timer_state

# The state machine is shipped to executors by value, so they don't need this package.
cloudpickle.register_pickle_by_value(timer_state)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ENTRIES = (
    "owner_id long, start_seq long, stop_seq long, start_ts timestamp_ntz, end_ts timestamp_ntz, date date, "
    "duration double, category int, task string, comment string"
)
ENTRY_COLUMNS = [c.split()[0] for c in ENTRIES.split(", ")]
DEFAULT_LATENESS = dt.timedelta(days=7)
PAIRS = timer_state.SETTLED.replace("start_us long, end_us long", "start_ts timestamp_ntz, end_ts timestamp_ntz")


def micros(ts: str) -> Column:
    """A time without a zone as microseconds since 1970."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {ts})")


def from_micros(us: str) -> Column:
    """The inverse of :func:`micros`."""
    days = f"timestampadd(DAY, int({us} div 86400000000), TIMESTAMP_NTZ'1970-01-01')"
    seconds = f"timestampadd(SECOND, int({us} % 86400000000 div 1000000), {days})"
    return F.expr(f"timestampadd(MICROSECOND, int({us} % 1000000), {seconds})")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which reads and writes single entries."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def timer_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Timer events arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(TIMER_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def timer_pairs_stream(
    events: DataFrame, categories: DataFrame, tasks: DataFrame, allowed_lateness: dt.timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """What became of each settled stop and cancel, and events that came too late."""
    parsed = parse_timer_args(events, categories, tasks).withColumn("us", micros("ts"))
    lateness = allowed_lateness // dt.timedelta(microseconds=1)
    settled = parsed.select("owner_id", "us", "seq", "action", *timer_state.DETAILS).groupBy("owner_id").transformWithState(
        timer_state.TimerProcessor(lateness), timer_state.SETTLED, "Append", "None"
    )
    times = {"start_ts": from_micros("start_us"), "end_ts": from_micros("end_us")}
    return settled.withColumns(times).select(*(c.split()[0] for c in PAIRS.split(", ")))


def start_timer_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    categories: DataFrame,
    tasks: DataFrame,
    allowed_lateness: dt.timedelta = DEFAULT_LATENESS,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start the stream from ``source`` appending to ``output``; read the entries with :func:`read_timer_entries`.

    A batch sorts each owner's new events in memory; ``max_files_per_trigger`` bounds how many it takes.
    """
    events = timer_event_stream(spark, source, max_files_per_trigger)
    writer = (
        timer_pairs_stream(events, categories, tasks, allowed_lateness).writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with rocksdb_state(spark):
        return writer.start()


def unsettled_events(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Timers that are open and events that wait, from the checkpointed state of the stream."""
    state = lambda name: spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    columns = ["owner_id", "seq", "ts", "action", *timer_state.DETAILS]
    owner = F.col("key.owner_id").alias("owner_id")
    opened = state("open").select(owner, "user_map_value.*").withColumn("action", F.lit("start"))
    waiting = state("waiting").select(owner, "user_map_key.seq", "user_map_value.*")
    return opened.withColumn("ts", from_micros("us")).select(*columns).union(
        waiting.withColumn("ts", from_micros("us")).select(*columns)
    )


def late_owners(settled: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Owners with an event that came too late to be applied; second deliveries of applied events don't count."""
    late = settled.where("kind = 'late'").select("owner_id", F.col("stop_seq").alias("seq")).distinct()
    applied = settled.where("kind != 'late'").select("owner_id", F.explode(F.array("start_seq", "stop_seq")).alias("seq"))
    applied = applied.union(unsettled.select("owner_id", "seq"))
    return late.join(applied, ["owner_id", "seq"], "left_anti").select("owner_id").distinct()


def read_timer_entries(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    categories: DataFrame,
    tasks: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """All finished entries of the events that the stream has read, each once."""
    settled = spark.read.schema(PAIRS).parquet(output)
    # Open timers are older than all waiting events, so the rest pairs on its own.
    unsettled = write_and_reload(spark, unsettled_events(spark, checkpoint), "unsettled")
    late = write_and_reload(spark, late_owners(settled, unsettled), "late-owners")
    waiting = join_pairs(pair_timers(unsettled), unsettled)
    in_time = settled.where("kind = 'stop'").select(*waiting.columns).unionByName(waiting)
    in_time = finish_pairs(in_time.join(late, "owner_id", "left_anti"), policy)
    events = distinct_events(spark.read.schema(TIMER_EVENTS).parquet(source).join(late, "owner_id", "left_semi"))
    again = close_timers(pair_timers(events), events, categories, tasks, policy)
    return in_time.select(*ENTRY_COLUMNS).unionByName(again.select(*ENTRY_COLUMNS))


def replay_timer_events(
    spark: SparkSession,
    events: DataFrame,
    run_dir: str,
    categories: DataFrame,
    tasks: DataFrame,
    increments: int = 4,
    policy: Policy = Policy(),
    allowed_lateness: dt.timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Replay a table of timer events through the stream in arrival (``seq``) order.

    The events arrive in ``increments`` slices of the ``seq`` range; the query is stopped
    and restarted from its checkpoint after each slice.  Returns the finished entries; none
    without events.
    """
    source, checkpoint, output = f"{run_dir}/source", f"{run_dir}/checkpoint", f"{run_dir}/entries"
    bounds = events.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], ENTRIES)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    width = (hi - lo) // increments + 1
    for i in range(increments):
        part = events.where((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        part.write.mode("append").parquet(source)
        query = start_timer_stream(spark, source, output, checkpoint, categories, tasks, allowed_lateness)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"timer stream failed: {query.exception()}")
    return read_timer_entries(spark, source, output, checkpoint, categories, tasks, policy)
