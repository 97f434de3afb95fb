"""End-to-end corpus pipeline tests on synthetic documents with one type of defect per stage."""

import pytest

import corpus_pipeline
from tallyhouse.llm.tables import SCHEMAS, read_table, store
from tests.compare import assert_rows_equal
from tests.llm.corpus import by_id, lines, generate_text, with_extra_columns, words

ITEM = generate_text(30, 900)
PASSAGE = "\n".join(lines(20, 901))
CLEAN_DOCS = {doc_id: generate_text(60 + doc_id, doc_id) for doc_id in range(40)} | {
    40: f"{generate_text(50, 40)}\n{PASSAGE}",
    41: generate_text(30_000, 41),
    42: "Short.",
    43: generate_text(50, 44),
    None: generate_text(50, 43),
}
# The documents that each stage should drop.
REJECTED_DOCS_BY_STAGE = {
    "quality_filter": {100 + n: "### ".join(words(80, n)) for n in range(8)}
    | {110: None, 111: ""},
    "line_dedup": {120: CLEAN_DOCS[40], 121: CLEAN_DOCS[30]},
    "near_duplicates": {130: CLEAN_DOCS[43], 131: f"{CLEAN_DOCS[31]} and more"},
    "decontamination": {140: f"{generate_text(90, 140)} {ITEM}"},
}
DOCS_WITH_DUPLICATE_PASSAGE = {150: f"{PASSAGE}\n{generate_text(70, 150)}"}


@pytest.fixture
def folder(frame, tmp_path):
    def write_input_tables(texts: dict) -> str:
        rows = [
            (n, text, None, "web", text and len(text) or None)
            for n, text in texts.items()
        ]
        frame(SCHEMAS["documents"], *rows, *rows[:1]).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame(SCHEMAS["benchmark"], (1, ITEM)).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_each_stage_drops_only_expected_documents(spark, folder):
    remaining_docs = (
        CLEAN_DOCS
        | DOCS_WITH_DUPLICATE_PASSAGE
        | {
            n: text
            for rejected_docs in REJECTED_DOCS_BY_STAGE.values()
            for n, text in rejected_docs.items()
        }
    )
    data_dir = folder(remaining_docs)
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = with_extra_columns(
        docs_df, "keep", "removed_lines", "component_id", "coverage", "length"
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir), name)
        remaining_docs = {
            doc_id: text
            for doc_id, text in remaining_docs.items()
            if doc_id not in REJECTED_DOCS_BY_STAGE[name]
        }
        assert by_id(docs_df, "text").keys() == remaining_docs.keys(), name
        assert docs_df.dtypes == expected_dtypes

    assert by_id(docs_df, "text") == CLEAN_DOCS | {150: generate_text(70, 150)}
    assert by_id(docs_df, "n_chars")[150] == len(generate_text(70, 150))
    assert docs_df.filter("doc_id = 0").count() == 2
    assert (
        by_id(corpus_pipeline.packing(spark, docs_df, data_dir), "ids").keys()
        == remaining_docs.keys()
    )


def test_empty_input(spark, folder, tmp_path):
    corpus_pipeline.main([folder({}), f"{tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert sequences_df.columns == ["sequence_id", "ids", "doc_ids", "lengths"]
    assert_rows_equal(sequences_df, [])
