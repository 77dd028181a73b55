"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

# Names that collide with the operators' output and intermediate columns.
CLASHING_NAMES = (
    "arc",
    "contaminated",
    "count",
    "group",
    "ids",
    "label",
    "n_words",
    "personal_data",
    "position",
    "rank",
    "row",
    "score",
    "secrets",
    "shard",
    "size",
    "slot",
    "_salt",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "one",
    "Ünï çödé 😀 K İ x\x00y",
    "a" * 300_000,
    "long text " * 150_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_prose(seed, n_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(n_words)]


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table, filling missing fields with null and adding a string column per clashing name."""
    arrow_table = pa.Table.from_pylist(rows, SCHEMAS[name])
    for col_name in CLASHING_NAMES:
        arrow_table = arrow_table.append_column(
            col_name, pa.array(["extra"] * len(rows), pa.string())
        )
    return arrow_table


def documents(spark, texts, ids=None, partitions: int = 3):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in zip(ids or range(len(texts)), texts)
    ]
    return spark.createDataFrame(table("documents", rows)).repartition(partitions)


def write_corpus(out_dir: Path, **tables: list[dict]) -> str:
    """Write the tables as Parquet and return the data directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), out_dir / f"{name}.parquet")
    return str(out_dir)


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.drop("text").collect()}
