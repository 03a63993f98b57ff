"""Leaked items against a search of every window, on texts built here."""

import random
from collections import Counter

from dimweave.llm.decontamination import find_leaks


def bag(words):
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def every_window(text, item):
    words, wanted = (text or "").lower().split(), item.lower().split()
    own, best = bag(wanted), 0
    for start in range(max(1, len(words) - 4)):
        window = bag(words[start : start + len(wanted)])
        common = sum((own & window).values())
        best = max(best, common / max(1, sum((own | window).values())))
    return best


def test_leaks_equal_a_search_of_every_window(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)]
    items = [" ".join(draw.choices(vocabulary, k=draw.randint(12, 70))) for _ in range(20)]
    items += ["x y x y x y x y x y x y", "too short", items[0]]
    texts = [None, "", " ", "w1", items[3], items[3].upper() + "!", "x y " * 30]
    for item in items[:20] * 2:
        words = item.split()
        for _ in range(draw.choice([0, 0, 1, 2])):
            words[draw.randrange(len(words))] = "changed"
        around = draw.choices(vocabulary, k=80)
        texts.append("\n".join([" ".join(around[:40]), " ".join(words), " ".join(around[40:])]))
        texts.append(" ".join(around + words[: len(words) // 2]))
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    known = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(docs, known).collect()}
    want = {
        (d, i): every_window(text, item)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if every_window(text, item) >= 0.8
    }
    assert got.keys() == want.keys() and len(got) >= 30
    assert all(abs(got[key] - want[key]) < 1e-9 for key in got)


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert find_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_and_documents_without_an_id(spark):
    draw = random.Random(8)
    vocabulary = [f"w{k}" for k in range(5000)]
    items = {k: draw.sample(vocabulary, 9) for k in range(120)}
    # Made-up texts that end just before the last word of a nine-word item.
    texts = [(k, " ".join(draw.sample(vocabulary, 20) + words[:8])) for k, words in items.items()]
    texts += [(None, "It ends Here and now"), (None, "here it ends"), (500, "ends  here"), (501, None)]
    known = [(k, " ".join(words)) for k, words in items.items()] + [(900, "ends here"), (901, "Now"), (902, " "), (903, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame(known, "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.item_id) for r in got) == sorted(
        [(0, 900), (0, 901), (500, 900), *((k, k) for k in items)]
    )
