"""Keyed running counters on streams, kept in Structured Streaming state.

The counters live in the state store (checkpointed with the query), so a
restarted query continues from the stored counts. Many keys share one group,
because a call of the state function costs far more than counting a few rows.
Within a micro-batch a key's rows are numbered in arrival order; rows reach the
state function in several Arrow batches and in no particular order, so they are
concatenated and sorted first. Only the counts are stored, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trafficlens.operators.ordering import ARRIVAL_ORDER

#: The counts of a group's keys, as an Arrow table.
STATE_SCHEMA = T.StructType([T.StructField("counts", T.BinaryType())])


def _packed(table: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(table, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def running_count_stream(events: DataFrame, keys: Sequence[str], carry: Sequence[str],
                         out: str = "running_count",
                         order_cols: Sequence[str] = ARRIVAL_ORDER, groups: int = 512) -> DataFrame:
    """One output row per event with the number of events of its key so far.

    ``carry`` columns are passed through; ``order_cols`` order events within a
    micro-batch (the source delivers batches in arrival order). The keys are dealt
    to ``groups`` groups, a number that has to stay the same when the query restarts.
    """
    keys, carry, order_cols = list(keys), list(carry), list(order_cols)
    in_schema = events.schema
    fields = [in_schema[c] for c in dict.fromkeys(carry + keys)]
    out_schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields]
                              + [T.StructField(out, T.LongType())])
    columns = [f.name for f in out_schema.fields]

    def count(group: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
              ) -> Iterator[pd.DataFrame]:
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = pd.concat(frames).sort_values(order_cols, kind="stable", ignore_index=True)
        rows[out] = rows.groupby(keys, dropna=False).cumcount() + 1
        counts = rows[[*keys, out]]
        if state.exists:
            before = pa.ipc.open_stream(state.get[0]).read_pandas()
            rows[out] += rows[keys].merge(before, "left", keys)[out].fillna(0).astype("int64")
            counts = pd.concat([before, rows[[*keys, out]]])
        state.update((_packed(counts.groupby(keys, dropna=False, as_index=False)[out].max()),))
        yield rows[columns]

    needed = list(dict.fromkeys(carry + keys + order_cols))
    group = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("__group")
    return events.select(*needed, group).groupBy("__group").applyInPandasWithState(
        count, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def behavior_count_stream(events: DataFrame) -> DataFrame:
    """Running count per (user, behaviour) of an access-event stream."""
    rows = events.where(events.user_id.isNotNull())
    return running_count_stream(rows, ["user_id", "action"],
                                ["kafka_partition", "kafka_offset", "user_id", "action"])


def run_to_parquet(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                   name: str | None = None) -> None:
    """Process everything available now into a Parquet sink, then stop.

    The sink's commit log and the checkpoint make the run exactly-once: a
    restart with the same folders continues after the last committed batch.
    """
    writer = (stream.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append")
              .trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


TRIGGER_STATE = T.StructType([
    T.StructField("firing", T.LongType()),
    T.StructField("pending_rows", T.LongType()),
    T.StructField("pending_sum", T.LongType()),
    T.StructField("pending_has_sum", T.BooleanType()),
])


def count_or_time_trigger_stream(events: DataFrame, *, every: int = 3, window_seconds: int = 5,
                                 key: str = "domain", value: str = "traffic",
                                 time_col: str = "kafka_ts") -> DataFrame:
    """Per key and processing-time window: a firing after every ``every`` rows,
    and one for the remainder when the window's end passes the watermark.

    State per (key, window) holds the firing number and the pending count and
    sum; an event-time timeout at the window end flushes the remainder. Run in
    ``append`` mode.
    """
    size_us = window_seconds * 1_000_000
    rows = (events.withWatermark(time_col, "0 seconds")
                  .withColumn("window_start", F.timestamp_micros(
                      F.unix_micros(time_col) - F.pmod(F.unix_micros(time_col), F.lit(size_us)))))
    out_schema = T.StructType([
        T.StructField(key, events.schema[key].dataType),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("firing_no", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("traffic_sum", T.LongType()),
    ])
    order = list(ARRIVAL_ORDER)

    def fire(group_key, pdfs, state: GroupState):
        k, start = group_key
        firing, n, total, has = state.get if state.exists else (0, 0, 0, False)
        out = []
        if state.hasTimedOut:
            if n:
                out.append((k, start, firing + 1, n, total if has else None))
            state.remove()
        else:
            frames = [p for p in pdfs if len(p)]
            if frames:
                batch = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
                for v in batch[value].tolist():
                    n += 1
                    if v is not None and not pd.isna(v):
                        total, has = total + int(v), True
                    if n == every:
                        firing += 1
                        out.append((k, start, firing, n, total if has else None))
                        n, total, has = 0, 0, False
            state.update((firing, n, total, has))
            end_ms = int(pd.Timestamp(start).timestamp() * 1000) + window_seconds * 1000
            state.setTimeoutTimestamp(end_ms)
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in out_schema.fields])

    return rows.select(key, "window_start", value, *order).groupBy(key, "window_start") \
        .applyInPandasWithState(fire, out_schema, TRIGGER_STATE, "append",
                                GroupStateTimeout.EventTimeTimeout)
