"""Helpers to log job findings and write report tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flowsift.runtime import files
from flowsift.runtime.frames import materialize_summary
from flowsift.runtime.session import run_concurrently

log = logging.getLogger("flowsift")

_PREVIEW_ROWS = 20


def report_findings(
    title: str, findings: DataFrame, path: str, level: int = logging.WARNING
) -> int:
    """Write all findings as JSON Lines, overwriting previous output, and return the row count.

    If there are any findings, log the count, the output path and a preview.
    """
    findings = materialize_summary(findings)
    _write_report(findings, path)
    preview = findings.take(_PREVIEW_ROWS)
    count = len(preview) if len(preview) < _PREVIEW_ROWS else findings.count()
    if count:
        lines = (
            ", ".join(f"{k}={v!r}" for k, v in row.asDict().items()) for row in preview
        )
        log.log(
            level,
            "%s: %d, all listed in %s\n  %s",
            title,
            count,
            path,
            "\n  ".join(lines),
        )
    return count


def save_reports(
    spark: SparkSession, out_dir: str, reports: Mapping[str, DataFrame]
) -> None:
    """Write each report as JSON Lines to `<out_dir>/<name>`, overwriting previous output."""
    jobs = [
        partial(_write_report, report, files.join(out_dir, name))
        for name, report in reports.items()
    ]
    run_concurrently(spark, jobs)


def _write_report(report: DataFrame, path: str) -> None:
    compacted = report.coalesce(1) if report.isLocal() else report.hint("rebalance")
    compacted.write.mode("overwrite").json(path)
