"""Incremental sessionisation of product views that may arrive out of order."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.functions.times import timestamp_literal
from tillsight.operators.frames import skew_aware_join
from tillsight.operators.sessions import (
    SESSION_KEY_COLS,
    SESSION_GAP,
    sessionise,
    aggregate_visits,
)
from tillsight.session import checkpoint_dataframe
from tillsight.sources.increments import AppendTable, KeyedTable
from tillsight.sources.store import Workspace
from tillsight.streaming.views import start_batches


class LiveSessions:
    """A persisted table of browsing sessions, including open ones.

    Spark's session windows need a watermark, which would drop late views, and emit nothing while
    a session is open. Instead, each micro-batch is aggregated into an append-only visit log, and the
    sessions it may have extended or merged are recomputed from that log.
    """

    def __init__(
        self, workspace: Workspace, products: DataFrame, gap: timedelta = SESSION_GAP
    ):
        self._products, self._gap = products, gap
        self._checkpoint_dir = workspace.folder("sessions_checkpoint")
        self._visits = AppendTable(
            workspace.spark, workspace.folder("visits"), "customer_id", ["first_at"]
        )
        self._sessions = KeyedTable(
            workspace.spark, workspace.folder("sessions"), SESSION_KEY_COLS
        )

    def start(
        self, views: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_batches(
            views, self.apply_batch, self._checkpoint_dir, trigger_interval
        )

    def read(self) -> DataFrame:
        return self._sessions.read()

    def apply_batch(self, views: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Each table records the batch ID, so a replay performs only the missing writes."""
        if self._sessions.progress(default=-1) >= batch_id:
            return
        min_viewed_at, max_viewed_at = views.agg(
            F.min("viewed_at"), F.max("viewed_at")
        ).first()
        new_visits = self._log(views, batch_id, max_viewed_at)
        if self._sessions.latest() is None or min_viewed_at is None:
            self._sessions.upsert(sessionise(new_visits, self._gap), batch_id)
            return

        time_ranges = checkpoint_dataframe(
            _get_customer_time_ranges(new_visits, "first_at", "last_at")
        )
        gap = F.lit(self._gap)
        existing_sessions = self._sessions.read(time_ranges.select("customer_id"))
        is_within_gap = (F.col("session_end") + gap >= F.col("since")) & (
            F.col("session_start") - gap <= F.col("until")
        )
        recent_sessions = existing_sessions.filter(
            F.col("session_end") >= timestamp_literal(min_viewed_at) - gap
        )
        affected_sessions = checkpoint_dataframe(
            recent_sessions.join(time_ranges, "customer_id")
            .filter(is_within_gap)
            .select(*SESSION_KEY_COLS, "session_end")
        )
        visits = checkpoint_dataframe(
            self._visits_around(time_ranges.union(affected_sessions))
        )
        self._sessions.upsert(
            sessionise(visits, self._gap), batch_id, deleted=affected_sessions
        )

    def _log(
        self, views: DataFrame, batch_id: int, max_viewed_at: datetime | None
    ) -> DataFrame:
        """Append a batch's visits to the log and return them, recording the maximum event time seen so far."""
        last_batch_id, high_water_mark = self._visits.progress(default=(-1, ""))
        if last_batch_id < batch_id:
            high_water_mark = (
                max(high_water_mark, max_viewed_at.isoformat())
                if max_viewed_at
                else high_water_mark
            )
            self._visits.append(
                aggregate_visits(views, self._products, self._gap),
                progress=(batch_id, high_water_mark),
            )
        return self._visits.read_last()

    def _visits_around(self, time_ranges: DataFrame) -> DataFrame:
        """Return each customer's logged visits from the start of their first time range to the end of their last.

        File listing skips parts whose high-water mark precedes the earliest range, and other customers' buckets.
        Visits are sorted by time within a bucket, so Parquet predicate pushdown skips the older ones.
        """
        earliest_start = time_ranges.agg(F.min("since")).first()[0]
        first_at = F.col("first_at")
        customer_ids = time_ranges.select("customer_id")
        visits = self._visits.read(
            customer_ids, lambda progress: progress[1] >= earliest_start.isoformat()
        )
        recent_visits = visits.filter(first_at >= timestamp_literal(earliest_start))
        visits_with_ranges = skew_aware_join(
            recent_visits,
            _get_customer_time_ranges(time_ranges, "since", "until"),
            "customer_id",
            "inner",
        )
        return visits_with_ranges.filter(
            first_at.between(F.col("since"), F.col("until"))
        ).select(*visits.columns)


def _get_customer_time_ranges(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return each customer's earliest start (``since``) and latest end (``until``)."""
    return df.groupBy("customer_id").agg(
        F.min(start_col).alias("since"), F.max(end_col).alias("until")
    )
