"""Structured Streaming jobs that incrementally update tables as files arrive.

Each ``start_*`` function takes streams from :func:`read_arrivals` and a directory for its output
(``table``) and checkpoint (``progress``), and returns the running query. When restarted with the
same directory, a job resumes from its checkpoint without data loss or duplicates. Corrections can
arrive years late and must still be processed, so no job sets a watermark.
"""

from patentloom.streaming.arrivals import read_arrivals, table_path
from patentloom.streaming.links import (
    inventor_tiers_table,
    start_bridge,
    start_inventor_tiers,
    start_link_validation,
)
from patentloom.streaming.patents import (
    start_topic_extract,
    start_weekly_delivery_check,
    start_yearly_trends,
    weekly_deliveries_table,
    yearly_trends_table,
)

__all__ = [
    "inventor_tiers_table",
    "read_arrivals",
    "start_bridge",
    "start_inventor_tiers",
    "start_link_validation",
    "start_topic_extract",
    "start_weekly_delivery_check",
    "start_yearly_trends",
    "table_path",
    "weekly_deliveries_table",
    "yearly_trends_table",
]
