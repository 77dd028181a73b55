"""Reference DuckDB SQL that defines the expected output of corpus jobs. Written for clarity, not scale."""

from importlib.resources import files

BENCHMARK_OVERLAP_SQL = (
    files("orbitgauge.llm") / "sql" / "benchmark_overlap.sql"
).read_text(encoding="utf-8")
