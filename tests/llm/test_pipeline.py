import zlib
from collections import Counter
from itertools import pairwise

import pytest

from corpus_pipeline import STAGES, main, run
from entrylens.runtime import materialise
from tests.checking import rows_of
from tests.llm.corpora import generate_text, table, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(500, 60)

CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 120, "bb" if doc_id % 2 else "aa")
    for doc_id in range(40)
}
JUNK_DOCS = {
    100 + index: generate_text(100 + index, 60).replace(" ", "### ")
    for index in range(12)
}
EDGE_CASE_DOCS = {
    200: None,
    201: "",
    202: " ".join(map(str, range(1000, 1100))),
    203: CLEAN_DOCS[0],
    204: CLEAN_DOCS[2] + " kalo",
    205: f"{generate_text(205, 50)}\n{PASSAGE}",
    206: f"{PASSAGE}\n{generate_text(206, 50)}",
    207: generate_text(207, 5000),
    None: generate_text(208, 50),
}


def write_tables(spark, folder, texts):
    rows = [
        (
            doc_id,
            text,
            ("bb" if doc_id % 2 else "aa") if doc_id in CLEAN_DOCS else None,
            None,
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK_DOCS))
        for doc_id, _ in texts
        if doc_id in {*CLEAN_DOCS, *JUNK_DOCS, 202}
    ]
    with_clashing_columns(table(spark, rows, SCHEMA)).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture
def scratch(monkeypatch, tmp_path):
    """Return a per-test directory for intermediate tables, as other jobs may write to the session's shared folder."""
    monkeypatch.setattr(
        "entrylens.runtime.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared" / "entrylens"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*(CLEAN_DOCS | JUNK_DOCS | EDGE_CASE_DOCS).items(), (5, CLEAN_DOCS[5])],
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the stages in sequence and return the input DataFrame followed by each stage's output."""
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage_fn in STAGES:
        stage_dfs.append(materialise(stage_fn(spark, stage_dfs[-1], folder), name))
    return stage_dfs


def test_filter_stages_drop_expected_documents_and_preserve_columns(results):
    ids_by_stage = [[row[0] for row in rows_of(df, "doc_id")] for df in results[:-1]]
    assert [
        set(before) - set(after)
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{*JUNK_DOCS, 200, 201}, {202}, {203}, {204}]
    assert [doc_ids.count(5) for doc_ids in ids_by_stage] == [2, 2, 2, 2, 1]
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])
    assert set(rows_of(results[-2], "kept", "score", "row")) == {("mine",) * 3}


def test_only_duplicate_lines_are_removed_and_all_remaining_documents_are_packed(
    results,
):
    remaining_rows = rows_of(results[-2], "doc_id", "text", "n_chars")
    expected = CLEAN_DOCS | EDGE_CASE_DOCS | {206: generate_text(206, 50)}
    assert all(
        (text, n_chars) == (expected[doc_id], len(text))
        for doc_id, text, n_chars in remaining_rows
    )
    assert rows_of(results[-1].filter("piece = 0"), "doc_id") == [
        row[:1] for row in remaining_rows
    ]


def test_cli_writes_tokens_of_all_pieces_and_cleans_up_scratch(
    spark, folder, results, scratch, tmp_path
):
    arguments = ["--source", folder, "--target", str(tmp_path / "sequences")]
    main(arguments)
    sequences = spark.read.parquet(arguments[-1]).collect()
    pieces = Counter(
        (doc_id, end - start, zlib.crc32(row.ids[4 * start : 4 * end]))
        for row in sequences
        for doc_id, (start, end) in zip(
            row.piece_documents, pairwise([*row.piece_offsets, row.length])
        )
    )
    assert pieces == Counter(rows_of(results[-1], "doc_id", "length", "ids_crc32"))
    assert all(len(row.ids) == 4 * row.length <= 4 * 2048 for row in sequences)
    assert list(scratch.iterdir()) == []
    with pytest.raises(SystemExit):
        main(arguments)


def test_pipeline_handles_empty_corpus_and_retains_only_stage_outputs(
    spark, scratch, tmp_path
):
    assert run(spark, write_tables(spark, tmp_path, [])).count() == 0
    assert sorted(path.name.partition("-")[0] for path in scratch.iterdir()) == sorted(
        dict(STAGES)
    )
