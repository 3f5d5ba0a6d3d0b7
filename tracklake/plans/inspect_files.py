"""Inspect the inbox's XML files without importing them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tracklake.sources.inbox import read_inbox
from tracklake.sources.plist import file_headers, file_tags, parse_library_files
from tracklake.sources.scratch import checkpoint

log = logging.getLogger(__name__)


def unnest_inbox(spark: SparkSession, inbox: str, report_dir: str) -> DataFrame:
    """Flatten each readable file into one row per track and key.

    Unreadable files are written, each with its ``problem``, to a new table at ``report_dir``.
    """
    parsed = checkpoint(parse_library_files(read_inbox(spark, inbox)))
    file_headers(parsed).filter("problem IS NOT NULL").write.parquet(report_dir)
    log.info("unreadable files are listed in %s", report_dir)
    return file_tags(parsed)
