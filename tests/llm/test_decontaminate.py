from callflow.llm import decontaminate, jobs
from support import table_dir

# Made-up questions and texts.
ITEMS = [(1, "Once Tom has 12 apples and gives 5 apples to his friend Mary. How many apples does Tom have after that day?"),
         (2, "Which river is the longest?"), (3, None), (4, "")]


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = decontaminate.find_leaks(docs, spark.createDataFrame(ITEMS, "item_id int, text string")).collect()
    return {(r.doc_id, r.item_id): r.changed > 0 for r in rows}


def test_copies_and_new_parameters(spark):
    other = "Now Ann has 30 apples and gives 7 apples to his friend Bill. How many apples does Ann have after that day? Well."
    mixed = "Now Ann has 30 apples and gives 7 apples to his friend Bill. How many apples does Zoe have after that day? Well."
    clean = "He has apples and gives them to his friend. How many apples are left over in the end is not said at all."
    got = found(spark, ["Some words. " + ITEMS[0][1] + " More.", other, clean, "so which river is the longest? the nile", None, ""])
    assert got == {(0, 1): False, (1, 1): True, (3, 2): False}
    strict = decontaminate.find_leaks(
        spark.createDataFrame([(1, other), (2, mixed)], "doc_id int, text string"),
        spark.createDataFrame(ITEMS[:1], "item_id int, text string"), least_consistency=0.99).collect()
    assert [r.doc_id for r in strict] == [1]


def test_all_verbatim_copies_and_nothing_else(spark):
    folder = table_dir("sf0.1")
    flat = lambda t: " ".join((t or "").lower().split())
    items = [(r.item_id, flat(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = {(r.doc_id, i) for r in spark.read.parquet(f"{folder}/documents.parquet").collect() for i, t in items if t in flat(r.text)}
    assert {(r.doc_id, r.item_id) for r in jobs.benchmark_leaks(spark, folder).collect()} == want


def test_names_that_begin_sentences(spark):
    item = "Tom has 3 apples. Tom eats 2 apples. How many apples does Tom have?"
    docs = [(1, item.replace("Tom", "Ann")), (2, item), (3, "Ann has 3 apples. Bob eats 2 apples. How many apples does Cat have?")]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                   spark.createDataFrame([(7, item)], "item_id int, text string"), least_consistency=0.99).collect()
    assert {r.doc_id: (r.coverage, r.changed > 0) for r in got} == {1: (1.0, True), 2: (1.0, False)}


def test_copy_after_like_phrases(spark):
    """The document says much the same about somebody else before it copies the question."""
    item = "Tom has red apples and Tom has green apples. How many apples does Tom have in all?"
    docs = [(1, "Then Bob has red apples and Bob has green apples. " + item), (2, item + " " + item), (3, "Then Bob has red apples and Bob has.")]
    got = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id int, text string"),
                                   spark.createDataFrame([(7, item)], "item_id int, text string")).collect()
    assert {r.doc_id: (r.coverage, r.consistency, r.changed) for r in got} == {1: (1.0, 1.0, 0), 2: (1.0, 1.0, 0)}


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert decontaminate.without_leaks(odd_docs, items).count() == odd_docs.count()
    assert decontaminate.find_leaks(no_docs, items).count() == 0
    assert decontaminate.find_leaks(odd_docs, items.where("false")).count() == 0


def test_texts_are_read_together(spark, monkeypatch):
    """Pieces of few words, borders at any text: each text keeps its own windows, and each distinct word is looked at once."""
    looked_at, template = spark.sparkContext.accumulator(0), decontaminate._template

    def counted(word):
        looked_at.add(1)
        return template(word)

    monkeypatch.setattr(decontaminate, "_template", counted)
    monkeypatch.setattr(decontaminate, "PIECE", 40)
    item = ITEMS[0][1]
    texts = [item, item.replace("Mary", "Ann"), None, "...", item[:60], item[60:], "which river is the longest?", "which river is", "the longest?", ""]
    docs = spark.createDataFrame(list(enumerate(texts * 20)), "doc_id int, text string").coalesce(1)
    rows = decontaminate.find_leaks(docs, spark.createDataFrame(ITEMS, "item_id int, text string")).collect()
    whole = {(r.doc_id, r.item_id, r.changed > 0) for r in rows if r.coverage == 1}
    assert whole == {(10 * k + i, j, c) for k in range(20) for i, j, c in [(0, 1, False), (1, 1, True), (6, 2, False)]}
    assert looked_at.value < 100  # some 30 distinct words in documents and items, 1,200 in all
