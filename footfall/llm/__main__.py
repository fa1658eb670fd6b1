"""CLI entry point for the corpus jobs: ``python -m footfall.llm COMMAND DATA_DIR``."""

from footfall.cli import main
from footfall.llm.decontamination import benchmark_leaks
from footfall.llm.extraction import page_texts
from footfall.llm.packing import packing_manifest
from footfall.llm.sanitising import personal_data_report
from footfall.llm.search import nearest_embeddings
from footfall.llm.sharding import shard_manifest
from footfall.llm.simhash import simhash_components
from footfall.llm.toxicity import toxicity_scores
from footfall.llm.url_filter import url_verdicts

JOBS = (
    benchmark_leaks,
    nearest_embeddings,
    packing_manifest,
    page_texts,
    personal_data_report,
    shard_manifest,
    simhash_components,
    toxicity_scores,
    url_verdicts,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
