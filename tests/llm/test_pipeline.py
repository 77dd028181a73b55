"""The email address and the toxicity trigger word are synthetic test data."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from orbitgauge.llm import queries
from orbitgauge.llm.tasks import checkpoint_to_storage
from orbitgauge.llm.word_cache import read_tokenizer
from tests.llm.corpus import CLASHING_NAMES, random_prose, write_corpus
from tests.support import values

JOBS = [
    queries.secret_findings,
    queries.benchmark_overlap,
    queries.language_scores,
    queries.packed_tokens,
    queries.document_shards,
    queries.embedding_neighbours,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    benchmark_text = " ".join(random_prose("item", 20))
    texts = {
        doc_id: " ".join(random_prose(doc_id, 60)) + " grub" * (doc_id % 5 == 0)
        for doc_id in range(300)
    }
    texts |= {
        300: texts[1],
        301: texts[2] + " w1",
        302: f"w2 w3 {benchmark_text}",
        303: "write to ann@example.org",
        304: None,
        305: "",
        306: "w1 w2 " * 200_000,
        307: texts[5].removesuffix(" grub"),
    }
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "text": text}
            for doc_id, text in [*texts.items(), (3, texts[3]), (None, "w9")]
        ],
        labels=[
            {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)} for doc_id in range(250)
        ],
        benchmark=[{"item_id": 0, "text": benchmark_text}],
    )
    removed_by_stage = {
        "toxicity": set(range(0, 300, 5)),
        "near_duplicates": {300, 301},
        "decontamination": {302},
    }

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    schema, expected_ids = docs.schema, [None, *sorted([*texts, 3])]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_storage(stage(spark, docs, corpus_dir))
        expected_ids = [
            doc_id
            for doc_id in expected_ids
            if doc_id not in removed_by_stage.get(name, ())
        ]
        assert (
            docs.schema == schema
            and [doc_id for (doc_id,) in values(docs, "doc_id")] == expected_ids
        ), name
    assert values(docs.select(*CLASHING_NAMES).distinct()) == [
        ("extra",) * len(CLASHING_NAMES)
    ]
    assert values(docs.filter("doc_id IN (303, 304)"), "text", "n_chars") == [
        (None, None),
        ("write to [EMAIL]", 16),
    ]

    tokenizer = SentencePieceProcessor(model_proto=read_tokenizer(queries.PIECE_MODEL))
    texts |= {303: "write to [EMAIL]", 304: "", None: "w9"}
    encoded = checkpoint_to_storage(
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    )
    assert values(encoded, "doc_id", "ids") == [
        (doc_id, tokenizer.encode(texts[doc_id])) for doc_id in expected_ids
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
