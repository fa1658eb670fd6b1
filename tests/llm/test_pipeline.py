"""Tests that each pipeline stage is applied to the previous stage's output, using a synthetic corpus."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm.corpus import SCHEMAS
from footfall.llm.tokens import read_vocabulary
from tests.llm.support import create_stored_df, generate_text, add_conflicting_columns

BENCHMARK_ITEM = generate_text("test item", 40)


def write_tables(
    spark,
    output_dir,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    documents = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in texts
    ]
    for name, rows in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark_items,
    }.items():
        add_conflicting_columns(
            create_stored_df(spark, rows, SCHEMAS[name])
        ).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_packs_only_clean_deduplicated_redacted_documents(spark, tmp_path):
    clean_texts = {i: generate_text(i, 60) for i in range(200)} | {
        200: generate_text("long", 20_000),
        201: "",
        None: "no id",
    }
    toxic_texts = {
        i: f"{generate_text(i, 30)} you idiot {generate_text(-i, 30)}"
        for i in range(300, 380)
    }
    dirty_rows = [
        (400, clean_texts[200] + " edited"),
        (401, clean_texts[7]),
        (7, clean_texts[7]),
        (402, None),
        (403, f"{generate_text(403, 50)} {BENCHMARK_ITEM}"),
        (404, f"{generate_text(404, 20)} kim@post.example"),
    ]
    labels = [
        (doc_id, None, int(doc_id in toxic_texts))
        for doc_id in [*range(150), *range(300, 360)]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        [*clean_texts.items(), *toxic_texts.items(), *dirty_rows],
        labels,
        [(1, BENCHMARK_ITEM)],
    )

    token_ids_by_doc: dict[int, list[int]] = {}
    for segment in sorted(
        corpus_pipeline.run(spark, data_dir).collect(),
        key=lambda segment: segment.start,
    ):
        token_ids_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_texts | {404: f"{generate_text(404, 20)} [EMAIL]"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema(spark, tmp_path, name, stage):
    docs_df = add_conflicting_columns(create_stored_df(spark, [], SCHEMAS["documents"]))
    result_df = stage(spark, docs_df, write_tables(spark, tmp_path, [], [], []))
    assert result_df.collect() == []
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
