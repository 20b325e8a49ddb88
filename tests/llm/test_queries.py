"""The text queries and the pipeline over tables with nulls, repeats and extra columns, and over empty ones."""

import pytest
from sentiflow.llm import queries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders of made-up tables: one with odd rows, one without rows."""
    texts = [None, "", " ", "the same text of seven words here", "the same text of seven words here", "call +1 (555) 010-2000 now", "x" * 50_000, "word " * 30_000, "1 2 3"]
    docs = [(i, t, ["en", None][i % 2], [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(texts * 3)]
    pages = [(i, None if i % 4 == 0 else f"http://x/{i}", [None, "", "short", "<p>long</p>" * 200][i % 4]) for i in range(16)]
    labels = [(i, [0, 1, None][i % 3], [1, 0, None][i % 3]) for i in range(20)]
    folders = []
    for name, cut in (("odd", None), ("empty", 0)):
        folder = tmp_path_factory.mktemp(name)
        for table, rows, schema in (
            ("documents", [*docs, docs[3]], "doc_id long, text string, lang string, source string, n_chars long"),
            ("pages", pages, "page_id long, url string, html string"),
            ("labels", labels, "doc_id long, quality int, toxic int"),
        ):
            df = spark.createDataFrame(rows[:cut], schema).selectExpr("*", "1 as line", "'y' as score", "2 as at")
            df.write.parquet(str(folder / f"{table}.parquet"))
        folders.append(str(folder))
    return folders


def test_archives(spark, tables):
    odd, empty = tables
    rows = {r.page_id: r for r in queries.warc_archives(spark, odd).collect()}
    assert len(rows) == 16 and queries.warc_archives(spark, empty).count() == 0
    assert {k: r.refers_to for k, r in rows.items() if r.record_type == "revisit"} == {3: 15, 7: 15, 11: 15}
    assert rows[3].payload_digest == rows[15].payload_digest and rows[3].payload_bytes == 2200 and rows[0].payload_bytes == 0
