"""Pipeline integration tests and empty-input tests for all corpus reports. The email is fake."""

import random
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from aerotally.llm.corpus import read_corpus
from aerotally.llm.decontamination import benchmark_overlap
from aerotally.llm.extraction import page_texts
from aerotally.llm.language import document_languages
from aerotally.llm.mixing import source_mix
from aerotally.llm.neighbours import embedding_neighbours
from aerotally.llm.passages import deduplicated_passages
from aerotally.llm.pseudonyms import pseudonymized_documents
from aerotally.llm.quality import document_quality
from aerotally.llm.secret_scan import secret_spans
from aerotally.llm.simhash import simhash_groups
from aerotally.workspace import materialize_columnar
from tests.llm.support import random_words, write_corpus
from tests.support import rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 40)) for _ in range(9)]
    texts[1] = " ".join([*random_words(rng, 39), "someone@example.com"])
    docs = [(n, text, "en", "a" if n < 2 else "b") for n, text in enumerate(texts[:8])]
    docs += [
        (8, texts[0].replace(" ", "\n"), "en", "b"),
        (9, "12345", "en", "b"),
        (10,),
    ]
    corpus = write_corpus(
        tmp_path, documents=docs, benchmark=[(1, texts[7]), (2, texts[8])]
    )

    docs_df = input_df = read_corpus(spark, corpus)
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES[:4], (9, 8, 7, 7)):
        docs_df = materialize_columnar(stage(spark, docs_df, corpus))
        assert docs_df.dtypes == input_df.dtypes
        assert rows(docs_df.select("doc_id")) == [(n,) for n in range(expected_count)]
    changed = [
        doc_id
        for doc_id, text in rows(docs_df["doc_id", "text"])
        if text != texts[doc_id]
    ]
    assert changed == [1]

    mixed_df = corpus_pipeline.STAGES[4][1](spark, docs_df, corpus)
    assert rows(mixed_df.groupBy("source").count()) == [("a", 5), ("b", 2)]


def test_empty_tables_produce_empty_results(spark, tmp_path):
    corpus = write_corpus(tmp_path)
    reports = [
        *(
            corpus_pipeline.run,
            embedding_neighbours,
            deduplicated_passages,
            simhash_groups,
        ),
        *(
            source_mix,
            page_texts,
            pseudonymized_documents,
            benchmark_overlap,
            secret_spans,
        ),
        *(document_quality, document_languages),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda report: rows(report(spark, corpus)), reports))
            == [[]] * 11
        )
