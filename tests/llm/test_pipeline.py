"""Test the five pipeline stages end to end on a synthetic corpus with injected test cases."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.builders import tuples
from tests.llm.corpus import replace_words, make_edge_case_rows, make_random_text

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "n_chars": "int64",
        "score": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_input_tables(input_dir, documents, **tables):
    tables["documents"] = [
        (doc_id, text, len(text or ""), "mine") for doc_id, text in documents
    ]
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_docs = {n: make_random_text(150 + n, n) for n in range(40)}
    low_quality_docs = {n: f"{make_random_text(2, n)}!!! " * n for n in range(100, 130)}
    passage = " ".join(clean_docs[3].split()[20:90])
    benchmark_text = make_random_text(30, 999)
    injected_docs = {
        50: clean_docs[1],
        51: replace_words(clean_docs[2], 1, 0),
        52: f"{make_random_text(80, 52)} {passage} {make_random_text(20, 152)}",
        53: f"{make_random_text(120, 53)} {benchmark_text}",
        54: " ".join(clean_docs[4].split()[:60]),
    }
    labels = [(n, int(n in clean_docs)) for n in (*clean_docs, *low_quality_docs)]
    input_dir = write_input_tables(
        tmp_path,
        (clean_docs | low_quality_docs | injected_docs).items(),
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )
    pieces_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    docs_by_stage = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert docs_df.columns == list(TABLE_SCHEMAS["documents"])
        assert docs_df.where("n_chars != length(text) or score != 'mine'").isEmpty()
        docs_by_stage[name] = dict(tuples(docs_df, "doc_id", "text"))
        assert clean_docs.items() <= docs_by_stage[name].items()
    assert docs_by_stage["quality_classifier"] == clean_docs | injected_docs
    assert set(docs_by_stage["jaccard_join"]) == {*clean_docs, 52, 53, 54}
    assert (
        passage not in docs_by_stage["substring_dedup"][52]
        and len(docs_by_stage["substring_dedup"][54]) < 100
    )
    assert set(docs_by_stage["decontamination"]) == {*clean_docs, 52, 54}
    assert {doc_id for (doc_id,) in tuples(pieces_df, "doc_id")} == {
        *clean_docs,
        52,
        54,
    }


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, make_edge_case_rows())
    )
    assert pieces_df.where("start = 0").count() == len(set(make_edge_case_rows()))


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [])).collect() == []
