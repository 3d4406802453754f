import os

from roadpulse.llm.decontamination import find_leaks, remove_leaks
from roadpulse.llm.jobs import read

ITEM = ("A farmer sells 12 baskets of apples to Maria for 3 dollars each, then buys 12 more for 1,500 cents. "
        "How much money does he have left after 2 weeks of trading?")
CHANGED = ("A farmer sells 40 baskets of apples to Joan for 7 euros each, then buys 40 more for 9.5 pounds. "
           "How much money does he have left after 5 days of trading?")
MIXED = CHANGED.replace("buys 40", "buys 41")
ITEMS = [(1, ITEM), (1, ITEM), (2, "too short to tell"), (3, None), (4, "Of the 5 km and the 7 km: 1 2 3 4 5 6 7 8 9")]

DOCUMENTS = [
    (10, "Before. " + ITEM + " After."), (11, CHANGED), (12, MIXED), (13, ITEM.upper()), (14, "A farmer sells 12 baskets."),
    (15, None), (16, ""), (17, "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16"), (18, "word " * 50_000 + CHANGED), (None, ITEM),
    (None, "clean"), (10, "another text of the same id"), (11, CHANGED),
]


def tables(spark, rows):
    return (spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string"),
            spark.createDataFrame(ITEMS, "item_id long, text string"))


def test_copies_and_changed_parameters_are_found(spark):
    found = {(r.doc_id, r.item_id): r for r in find_leaks(*tables(spark, DOCUMENTS)).collect()}
    assert set(found) == {(10, 1), (11, 1), (13, 1), (18, 1), (None, 1)}
    assert found[10, 1].changed_slots == 0 and found[10, 1].windows == found[10, 1].item_windows
    assert found[11, 1].changed_slots == 8


def leaks(spark, documents, items):
    rows = find_leaks(spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string"),
                      spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return {(r.doc_id, r.item_id): r.changed_slots for r in rows}


def test_names_at_the_start_of_sentences(spark):
    question = "{0} has 5 apples. {0} buys 3 more apples. {0} eats 2 apples. How many apples does {0} have?"
    no_middle = "{0} has 5 red apples in a bag. {0} buys 3 more of them at the market and goes home."
    documents = [question.format("Ana"), "It goes on: " + no_middle.format("Ana"), no_middle.format("Tom").upper()]
    assert leaks(spark, documents, [question.format("Tom"), no_middle.format("Tom")]) == {(0, 0): 1, (1, 1): 1, (2, 1): 0}


def test_short_and_number_heavy_items(spark):
    items = ["What is the sum of 12 and 30?", "Who wrote Emma?", "7 8 9 10 11 12 13 14 15 16 is what?",
             "Add 1 2 3 4 5 to the sum of 6 7 8 9"]
    documents = ["running text follows " + item + " and goes on" for item in items]
    documents += ["What is the sum of 12 or 30?", "Who wrote Ulysses?", "7 8 9 10 11 12 13 14 15 17 is what?",
                  "Add 1 2 3 4 5 to the sum of 6 7 8"]
    assert leaks(spark, documents, items) == {(i, i): 0 for i in range(4)}


def test_only_leaks_are_removed(spark):
    documents, items = tables(spark, DOCUMENTS)
    kept = remove_leaks(documents, items)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["10", "12", "14", "15", "16", "17", "None"]


def test_empty_tables(spark):
    documents, items = tables(spark, DOCUMENTS)
    assert find_leaks(documents.limit(0), items).count() == 0
    assert find_leaks(documents, items.limit(0)).count() == 0


def test_leaks_match_a_plain_search_for_whole_items(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    documents, items = read(spark, folder, "documents"), read(spark, folder, "benchmark")
    plain = {(d.doc_id, i.item_id) for d in documents.collect() for i in items.collect() if i.text in (d.text or "")}
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, items).collect()}
    assert plain and plain <= found


def test_a_shared_instruction_is_no_leak(spark):
    instruction = "Answer the following multiple choice question by giving only the letter of the correct option below. "
    questions = [f"What do {a} people usually {b} when the {c} begins early in their small village?" for a, b, c in zip(
        "brave calm eager fancy gentle happy jolly kind lively merry nice odd proud quick rude shy tired upset vain wise".split(),
        "bake carve draw eat fetch grind hang iron join knit lift mend nail open paint quilt read sing trade unpack".split(),
        "storm feast game dance harvest market parade race sermon trial vote war winter spring summer autumn flood frost drought thaw".split())]
    items = spark.createDataFrame([(i, instruction + q) for i, q in enumerate(questions)]
                                  + [(100 + n, f"Tom buys {n} red apples and sells them to his neighbour for {n + 1} dollars in the evening.") for n in range(9)],
                                  "item_id long, text string")
    texts = [instruction + "Which planet of the solar system is the largest one by far?", instruction, "Before. " + instruction + questions[7] + " After.",
             "Before. " + questions[8], "Ana buys 55 red apples and sells them to his neighbour for 70 euros in the evening."]
    leaks = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(2, 7), (3, 8)} | {(4, 100 + n) for n in range(9)}
