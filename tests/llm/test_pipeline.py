from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfscore.sources.scratch import stage
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text


@pytest.fixture
def corpus(tmp_path):
    labels = pa.table({"doc_id": [100, 101, 200], "toxic": [0, None, 1]})
    pq.write_table(labels, tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    # The insults and the password are synthetic test data.
    rows = [*EDGE_CASE_DOCS, *((n, generate_text(n, 100)) for n in range(100, 140))]
    rows += [(n, generate_text(n, 50) + " stupid idiot") for n in range(200, 208)]
    rows += [
        (300, generate_text(100, 100)),
        (301, "log in with password = made-up-1 today"),
    ]
    docs, outputs = documents(spark, rows), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = stage(transform(spark, docs, corpus), name)
        assert docs.dtypes == input_df.dtypes
        outputs.append(Counter(map(tuple, docs.select("doc_id", "text").collect())))

    def get_doc_ids(row_counts):
        return sorted(doc_id for doc_id, _ in row_counts.elements())

    assert outputs[1] <= outputs[0] <= Counter(rows)
    assert get_doc_ids(Counter(rows) - outputs[0]) == list(range(200, 208))
    assert get_doc_ids(outputs[0] - outputs[1]) == [1, 2, 3, 50, 300]
    # The long runs of "a" and "b" in document 12 are detected as hexadecimal keys.
    assert (
        get_doc_ids(outputs[1] - outputs[2])
        == get_doc_ids(outputs[2] - outputs[1])
        == [12, 301]
    )
    assert outputs[2][301, "log in with password = [REDACTED] today"] == 1
    first_pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus).filter("piece = 0").collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        n for n, _ in outputs[2].elements()
    )


def test_run_deletes_intermediate_files_but_preserves_input(spark, corpus, monkeypatch):
    input_files = []

    def record_input_file(spark, docs, data_dir):
        input_files.append(Path(docs.inputFiles()[0].removeprefix("file://")))
        return docs

    documents(spark, [(1, "text")]).write.parquet(f"{corpus}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("noted", record_input_file)] * 3)
    assert corpus_pipeline.run(spark, corpus).count() == 1
    assert [file.exists() for file in input_files] == [True, False, False]


def test_run_handles_empty_corpus(spark, corpus):
    documents(spark, []).write.parquet(f"{corpus}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus).count() == 0


def test_cli_writes_sequences(spark, corpus):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(3)])
    docs.write.parquet(f"{corpus}/documents.parquet")
    corpus_pipeline.main(["--data", corpus, "--output", f"{corpus}/sequences"])
    (sequence,) = pq.read_table(f"{corpus}/sequences").to_pylist()
    assert sorted(sequence["doc_ids"]) == [0, 1, 2]
