"""Format rankings as human-readable text reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import floor_div, report_time


@dataclass(frozen=True)
class ReportStyle:
    """Labels that prefix a report's time, keys and counts, and its closing separator line (``rule``)."""

    time_label: str
    key_label: str
    count_label: str
    rule: str


def render_reports(
    ranking: DataFrame,
    key: str,
    style: ReportStyle,
    version_cols: Sequence[str] = (),
    score: str = "view_count",
) -> DataFrame:
    """Render one ``report`` per window and version of a top-N ranking: end time, one line per rank and a separator."""
    line = F.format_string(
        "No.%s: %s%s %s%s",
        "rank",
        F.lit(style.key_label),
        key,
        F.lit(style.count_label),
        score,
    )
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    header = F.concat(
        F.lit(style.time_label), report_time(floor_div("window_end_ms", 1000))
    )
    report = F.concat_ws("\n", header, lines, F.lit(style.rule))
    return ranking.groupBy("window_end_ms", *version_cols).agg(report.alias("report"))
