"""Text report sink for rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.operators.reports import ReportStyle, render_reports
from footfall.sinks.console import print_rows
from footfall.sinks.text import write_lines


def publish_reports(
    ranking: DataFrame,
    key: str,
    style: ReportStyle,
    path: str | None = None,
    versions: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with one text report per window in time order, or print the reports if no path is given.

    The ``versions`` columns distinguish multiple rankings of the same window.
    """
    sort_columns = ["window_end_ms", *versions]
    if path:
        reports = render_reports(
            ranking.repartitionByRange(*sort_columns), key, style, versions
        )
        write_lines(reports.sortWithinPartitions(sort_columns).select("report"), path)
    else:
        print_rows(
            render_reports(ranking, key, style, versions)
            .orderBy(sort_columns)
            .select("report")
        )
