"""Intake of all raw file feeds."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from callflow.functions.errors import apply_policy
from callflow.operators import intake
from callflow.plans.outputs import write_and_read
from callflow.sources.tables import read_table


def feed_intake_report(spark: SparkSession, base: str, path: str | None = None, on_error: str = "keep") -> DataFrame:
    """For each file of the five raw feeds: records, good and bad ones, and the first bad line.

    Every feed is read once. What each record was found to be goes to ``path``, split into good and bad, so the
    folder ``bad=true`` there is the quarantine: feed, file, line, reason and the record itself. ``on_error``: ``keep`` reports bad
    records, ``drop`` leaves them out of the report, ``fail`` ends the job at the first.
    """
    checked = functools.reduce(DataFrame.unionByName, [intake.check_feed(read_table(spark, base, feed), feed) for feed in intake.CHECKS])
    if on_error == "fail":
        checked = apply_policy(checked, on_error).selectExpr("*", "CAST(NULL AS string) AS error")
    stored = write_and_read(checked.selectExpr("*", "error IS NOT NULL AS bad"), "feed-intake", path, partition_by=["bad"])
    return intake.file_report(stored.where("NOT bad") if on_error == "drop" else stored)
