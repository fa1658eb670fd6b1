"""Main text extraction for web pages, using a wrapper (page template) inferred for each host from all of its pages."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.articles import extract_article_text
from footfall.llm.corpus import (
    pack_row,
    read_corpus,
    unpack_row,
    url_host,
    configure_arrow_batch_size,
    clean_text,
)
from footfall.llm.wrappers import TemplateNode
from footfall.operators.joins import lookup_join
from footfall.settings import get_parallelism

# Pre-aggregate each host's page structures in this many groups, so a host with many structures does not skew one task.
SHAPE_GROUPS = 64

# Cap on the nodes in a wrapper, which would otherwise grow unbounded for a host with no common template. The cap is
# raised to the node count of the largest page, so a template of any size fits. Above the cap, the least frequent
# nodes are pruned. Their text is still extracted, but is classified using only its own page.
WRAPPER_PARTS = 2000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper`` as JSON and a human-readable ``expression``.

    Pages with the same structure are merged map-side, so no HTML is shuffled. The structures are then merged in a
    deterministic order, which makes the wrappers independent of the input partitioning.
    """
    configure_arrow_batch_size(pages.sparkSession)
    num_partitions = get_parallelism(pages.sparkSession)
    host_pages = pages.select(
        url_host(clean_text("url")).alias("host"), clean_text("html").alias("html")
    )
    templates = host_pages.mapInArrow(
        _merge_equal_shapes, "host string, group int, step bigint, wrapper string"
    )
    wrapper_schema = "host string, group int, wrapper string, expression string"
    groups = templates.repartition(
        num_partitions, "host", "group"
    ).sortWithinPartitions("host", "group", "step")
    groups = groups.mapInArrow(_merge_group_wrappers, wrapper_schema)
    partial_wrappers = groups.select(
        "host", F.lit(0).alias("group"), F.col("group").alias("step"), "wrapper"
    )
    return (
        partial_wrappers.repartition("host")
        .sortWithinPartitions("host", "step")
        .mapInArrow(_merge_group_wrappers, wrapper_schema)
        .drop("group")
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the article in each row's ``html``, one block per line, or empty if there is none.

    ``wrappers`` is the output of ``infer_wrappers`` and is inferred from ``pages`` by default. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments are removed. If a page's host has no wrapper
    or no other pages, extraction relies on that page's markup alone.

    Null HTML is treated as empty, and unclosed or truncated markup is closed. Pages without a host in their ``url``
    share one wrapper. Duplicate rows get the same text. Other columns are preserved; an existing ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, host_wrappers: pa.Array) -> pa.Array:
        load_wrapper = lru_cache(maxsize=128)(TemplateNode.from_json)
        texts = (
            extract_article_text(
                TemplateNode.of_page(html.as_py()),
                load_wrapper(wrapper.as_py()) if wrapper.is_valid else None,
            )
            for html, wrapper in zip(htmls, host_wrappers)
        )
        return pa.array(texts, pa.string(), size=len(htmls))

    configure_arrow_batch_size(pages.sparkSession)
    wrappers = (infer_wrappers(pages) if wrappers is None else wrappers).select(
        "host", "wrapper"
    )
    pages_with_wrapper = lookup_join(
        pack_row(pages, host=url_host(clean_text("url"))), wrappers, ["host"], "left"
    )
    return unpack_row(
        pages_with_wrapper.withColumn(
            "text", extract_text(clean_text("row.html"), "wrapper")
        ),
        "text",
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates: dict[tuple[str, int], TemplateNode] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = TemplateNode.of_page(html.as_py()).sketched()
            template = templates.setdefault(
                (host, xxhash.xxh3_64_intdigest(page.shape().encode()) >> 1), page
            )
            if template is not page:
                template.absorb(page)
        yield pa.record_batch(
            {
                "host": pa.array([host for host, _ in templates], pa.string()),
                "group": pa.array(
                    [shape_hash % SHAPE_GROUPS for _, shape_hash in templates],
                    pa.int32(),
                ),
                "step": pa.array(
                    [shape_hash for _, shape_hash in templates], pa.int64()
                ),
                "wrapper": pa.array(
                    [root.to_json() for root in templates.values()], pa.string()
                ),
            }
        )


def _merge_group_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted (host, group, step, wrapper) rows into one wrapper per host and group, in step order."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (host, group), group_rows in groupby(rows, itemgetter(0, 1)):
        steps = groupby(group_rows, itemgetter(2))
        wrapper = _merge_wrappers(
            _merge_wrappers(TemplateNode.from_json(row[3]) for row in step_rows)
            for _, step_rows in steps
        )
        columns = [
            [host],
            pa.array([group], pa.int32()),
            [wrapper.to_json()],
            [wrapper.expression()],
        ]
        yield pa.record_batch(columns, ["host", "group", "wrapper", "expression"])


def _merge_wrappers(parts: Iterable[TemplateNode]) -> TemplateNode:
    wrapper, max_nodes = None, WRAPPER_PARTS
    for template in parts:
        max_nodes = max(max_nodes, len(template.walk()))
        if wrapper is None:
            wrapper = template
        else:
            wrapper.absorb(template)
            _prune_wrapper(wrapper, max_nodes)
    return wrapper


def _prune_wrapper(wrapper: TemplateNode, max_nodes: int) -> None:
    """Keep the ``max_nodes`` most frequent nodes. Ties prefer the longest contained text, then outer and earlier nodes.

    A node's count is capped at its parent's, so a node is never retained without its parent.
    """
    nodes = wrapper.walk()
    if len(nodes) <= max_nodes:
        return
    counts, max_chars = {wrapper: wrapper.seen}, {}
    for parent in nodes:
        for child in parent.parts:
            counts[child] = min(child.seen, counts[parent])
    for node in reversed(nodes):
        max_chars[node] = max(
            (max_chars[child] for child in node.parts), default=node.chars
        )
    retained_nodes = set(
        sorted(nodes, key=lambda node: (-counts[node], -max_chars[node]))[:max_nodes]
    )
    for parent in retained_nodes:
        parent.parts = [child for child in parent.parts if child in retained_nodes]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    texts = extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
