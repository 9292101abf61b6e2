"""Starting, draining, fanning out and snapshotting streaming queries."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value) -> Iterator[None]:
    """Set a session setting for the duration of the block, then restore it."""
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    drain: bool = False,
    state_partitions: int | None = None,
    rocksdb: bool = False,
) -> StreamingQuery:
    """Start a query on ``checkpoint``.

    ``drain`` processes what is available now and stops. ``state_partitions`` sets the
    number of state partitions of a new stateful query (the checkpoint keeps it on restart),
    and ``rocksdb`` keeps state in RocksDB, off the JVM heap, for many keys.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if drain:
        writer = writer.trigger(availableNow=True)
    provider = ROCKSDB if rocksdb else None
    with session_setting(spark, "spark.sql.shuffle.partitions", state_partitions), session_setting(
        spark, "spark.sql.streaming.stateStore.providerClass", provider
    ):
        return writer.start()


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    *,
    drain: bool = False,
    timeout: float | None = None,
    state_partitions: int | None = None,
    rocksdb: bool = False,
) -> StreamingQuery:
    """Run a query until it stops (``drain``), fails, or ``timeout`` seconds pass.

    After a restart on the same checkpoint it resumes at the first unprocessed input, and
    state carries on, so nothing is counted twice. Without ``drain`` and ``timeout`` it runs
    until stopped from elsewhere.
    """
    query = start(spark, writer, checkpoint, drain=drain, state_partitions=state_partitions, rocksdb=rocksdb)
    try:
        if timeout is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout):
            query.stop()
    except BaseException:
        query.stop()
        raise
    return query


def fan_out(stream: DataFrame, branches: dict[str, Callable[[DataFrame], object]]) -> dict[str, object]:
    """Start one query per branch over the same stream definition; each keeps its own progress."""
    started: dict[str, StreamingQuery] = {}
    try:
        for name, branch in branches.items():
            started[name] = branch(stream)
    except BaseException:
        stop_all(started.values())
        raise
    return started


def stop_all(queries) -> None:
    """Stop every query (or live table's query), ignoring ones already stopped."""
    for q in list(queries):
        with contextlib.suppress(Exception):
            getattr(q, "query", q).stop()


def catch_up(queries) -> None:
    """Wait until every query has processed all input available now.

    Built on ``processAllAvailable``: input that appears while a trigger is finding no new
    data may be picked up only by the next trigger, so a caller that has just added input
    should check the progress it expects (for example the source offsets) and call again.
    """
    for q in queries:
        q.processAllAvailable()


def snapshot(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL over live tables and freeze the answer before more input arrives.

    The result is checkpointed to the shared checkpoint folder, so later batches of the
    running queries do not change it.
    """
    return spark.sql(text).checkpoint(eager=True)
