import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, size int, rank int, mark int, family int, "
           "text_key int, keep_id int, target double, copy int, label int, score double, kept_id int, similar_id int, taken_id int, "
           "row int, runs int, places int, other_doc_id int, text_sha256 int, component_id int")


@pytest.fixture
def documents(spark):
    """Makes documents from (doc_id, text) or (doc_id, text, source), with more columns named like inner ones."""

    def make(rows):
        filled = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), *range(1, 7), 0.5, 1, 1, 0.5, *range(1, 10)) for r in rows]
        return spark.createDataFrame(filled, COLUMNS).repartition(3)

    return make


@pytest.fixture
def odd_rows():
    """Missing ids, texts and sources, blank, very short and very long texts, and repeated rows; made up for the tests."""
    long_text = " ".join(f"word{i % 7919}" for i in range(60_000))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long_text), (5, long_text), (6, "a b c d e f", None),
            (7, "A  b c\nd e F"), (None, "a b c d e f"), (None, None), (8, "x" * 50_000), (9, "Ünï ­çødé 🙂 \x1c z")]
