"""Structured Streaming jobs that update tables incrementally as feeds and files arrive.

Each job owns one folder for its tables and checkpoints. `start` or `run` it on a stream, and read
`result()` at any time. A job restarted on the same folder resumes without data loss or duplicates.

Rows may arrive months late and must still be counted, so no job sets a watermark. State is stored
in RocksDB and is always an aggregate, so hot pincodes are pre-aggregated before the shuffle.
"""

from pinwatch.streaming.alerts import AlertStream, OffenderStream, SlidingGapStream
from pinwatch.streaming.intake import DeliveryStream, DistinctReportStream
from pinwatch.streaming.job import StreamJob, stream_rows
from pinwatch.streaming.panel import MonthCloseStream, PanelStream
from pinwatch.streaming.silences import SilenceStream

__all__ = [
    "AlertStream",
    "DeliveryStream",
    "DistinctReportStream",
    "MonthCloseStream",
    "OffenderStream",
    "PanelStream",
    "SilenceStream",
    "SlidingGapStream",
    "StreamJob",
    "stream_rows",
]
