"""Command line: ``python -m orbitgauge.llm JOB DATA_DIR [name=value ...]``."""

from orbitgauge.cli import main
from orbitgauge.llm import queries

JOBS = (
    queries.secret_findings,
    queries.benchmark_overlap,
    queries.language_scores,
    queries.packed_tokens,
    queries.personal_data_findings,
    queries.document_shards,
    queries.embedding_neighbours,
    queries.toxicity_scores,
    queries.sentence_piece_ids,
    queries.near_duplicates,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
