import hashlib
import random
import re

from eventide.llm import decontamination, jobs
from eventide.llm.decontamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = split(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    sizes = {len(x) for x in windows}
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                held = windows.get(tuple(words[i : i + size]))
                if held:
                    hit.update(range(i, i + size))
                    found |= held
        out.append((doc_id, len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    return sorted(out, key=str)


def test_contamination_agrees_with_brute_force(spark, tables):
    docs = [(r["doc_id"], r["text"]) for r in jobs.read(spark, tables, "documents").collect()]
    items = [(r["item_id"], r["text"]) for r in jobs.read(spark, tables, "benchmark").collect()]
    want = [
        (i, n, h, len(x), hashlib.sha256(",".join(x).encode()).hexdigest(), h > 0) for i, n, h, x in brute_force(docs, items)
    ]
    assert any(row[5] for row in want)
    assert sorted(map(tuple, jobs.benchmark_contamination(spark, tables).collect()), key=str) == sorted(want, key=str)


def test_every_window_is_found(spark, documents):
    """Few different words, so that windows overlap and repeat; items shorter than a window, and odd rows."""
    draw = random.Random(5)
    items = [(i % 7, " ".join(draw.choices("abc", k=draw.choice([1, 2, 3, 5, 9, 10, 12, 30])))) for i in range(12, 24)]
    items = [x for x in items if len(split(x[1])) > 4] + [(70, "Q r"), (71, "!?"), (72, None), (None, "z z z"), (70, "Q r")]
    texts = [" ".join(draw.choices("abc", k=draw.randint(0, 80))) for _ in range(40)]
    texts += [None, "", "x, Q... R! x", "z z z z", "q", " ".join(x or "" for _, x in items)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(list(enumerate(texts)), items)
    for limit in (10**6, 0):  # fingerprints broadcast, and joined by a shuffle
        found = find_contamination(documents(texts), benchmark, broadcast_rows=limit).collect()
        got = [(r["doc_id"], *(r["contamination"][x] for x in ("n_words", "n_hit", "items"))) for r in found]
        assert sorted(got, key=str) == want


def test_spans_clashing_names_and_empty_tables(spark, documents):
    benchmark = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = documents(["say alpha, beta gamma now", "clean"]).withColumnRenamed("lang", "seeds").withColumnRenamed("source", "seeded")
    out = {r["doc_id"]: r["contamination"] for r in find_contamination(docs, benchmark).collect()}
    assert [tuple(x) for x in out[0]["spans"]] == [(1, 4)] and out[1]["spans"] == []
    assert find_contamination(docs, benchmark.limit(0)).where("contamination.n_hit > 0").count() == 0
    assert find_contamination(documents([]), benchmark).count() == 0


def test_long_runs_of_one_word(spark, documents):
    """20,000 repeated words on both sides share every window with each other."""
    import time

    text = "again " * 20_000
    began = time.monotonic()
    benchmark = spark.createDataFrame([(1, text), (2, "again and " * 9_000)], "item_id long, text string")
    out = {r["doc_id"]: r["contamination"] for r in find_contamination(documents([text + "and then", "again " * 9]), benchmark).collect()}
    assert (out[0]["n_words"], out[0]["n_hit"], out[0]["items"]) == (20_002, 20_000, ["1"])
    assert [tuple(x) for x in out[0]["spans"]] == [(0, 20_000)] and out[1]["n_hit"] == 0
    assert time.monotonic() - began < 60


def test_each_text_is_fingerprinted_once(spark, documents, monkeypatch):
    """Doing it again to filter by the result would double the Python processes of every task."""
    calls, winnow = spark.sparkContext.accumulator(0), decontamination.winnow

    def counted(hashes, window):
        calls.add(int(len(hashes) == 12))
        return winnow(hashes, window)

    monkeypatch.setattr(decontamination, "winnow", counted)
    benchmark = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    docs = documents([f"a b c d e f g h i j k {i}" for i in range(20)])
    assert find_contamination(docs, benchmark).where("contamination.n_hit = 10").count() == 20
    assert calls.value == 20
