import pytest

ODD_TEXTS = [None, "", " \n\t ", "one", "One two three four.", "é ü 日本語 ́", "same same same same same same same same same same",
             "a\x00b \x1c c", "x" * 5000, "long word list " * 4000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null, empty, tiny and long texts, repeated rows, null ids, extra and oddly named columns."""
    rows = [(i, t, "en", None if i % 3 else "s", i, "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, "no id here at all", None, None, None, None)]
    return spark.createDataFrame(
        [(*r, 1, 0.5) for r in rows],
        "doc_id bigint, text string, lang string, source string, id bigint, words string, label int, rate double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
