"""End-to-end tests of the corpus pipeline, where each stage consumes the previous stage's output."""

import random

import pytest

import corpus_pipeline
from broadsheet.llm.frames import stored
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
)

COLUMNS = ", lang string, source string, n_chars long"
CLEAN_IDS = range(60)
NO_LETTERS, OTHER_SCRIPT, COPY, REFLOWED = range(100, 104)


@pytest.fixture(scope="module")
def corpus():
    """Build clean documents with a shared footer and a dominant source, plus a document for each stage to drop."""
    rng = random.Random(0)
    footer = generate_text(rng, 8)
    languages = {doc_id: ["en", "de"][doc_id % 2] for doc_id in CLEAN_IDS}
    bodies = {
        doc_id: f"{generate_text(rng, 40, language)}\n{generate_text(rng, 40, language)}"
        for doc_id, language in languages.items()
    }
    texts = {doc_id: f"{body}\n{footer}" for doc_id, body in bodies.items()}
    texts |= {
        NO_LETTERS: "1 2 3",
        OTHER_SCRIPT: "漢字 かな",
        COPY: texts[5],
        REFLOWED: bodies[6].replace("\n", " "),
    }
    sources = dict.fromkeys(range(45), "hot")
    rows = [*texts.items(), *make_edge_case_rows(200)]
    return [
        (doc_id, text, languages.get(doc_id), sources.get(doc_id), None)
        for doc_id, text in rows
    ]


def test_each_stage_drops_only_expected_documents(spark, corpus, tmp_path, monkeypatch):
    docs = documents(spark, corpus, COLUMNS)
    outputs = []
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    def capture_output(df):
        outputs.append(stored(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stored", capture_output)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [output.dtypes for output in outputs[:-1]] == [docs.dtypes] * 4
    filtered, line_deduped, doc_deduped, mixed = (
        output.collect() for output in outputs[:-1]
    )

    def get_dropped_ids(before, after):
        return {row[0] for row in before} - {row[0] for row in after}

    assert get_dropped_ids(corpus, filtered) == {
        NO_LETTERS,
        OTHER_SCRIPT,
        200,
        201,
        202,
        203,
        204,
    }
    assert get_dropped_ids(filtered, line_deduped) == {COPY} and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert [row.doc_id for row in line_deduped if row.text.count("\n") == 2] == [0]
    assert (
        get_dropped_ids(line_deduped, doc_deduped) == {REFLOWED}
        and len(doc_deduped) == len(line_deduped) - 2
    )
    assert set() < get_dropped_ids(doc_deduped, mixed) < set(range(45))
    assert to_sorted_tuples(
        row[:1] for row in packed if row.piece == 0
    ) == to_sorted_tuples(row[:1] for row in mixed)


def test_empty_table(spark, tmp_path):
    documents(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
