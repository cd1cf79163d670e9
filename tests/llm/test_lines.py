import hashlib
from collections import defaultdict

from eventide.llm import jobs
from eventide.llm.lines import drop_repeated_lines

BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def brute_force(rows):
    where = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            where[ascii_lower(line.strip(BLANKS))].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = ascii_lower(line.strip(BLANKS))
            if len(key) < 20 or len(where[key]) < 3 or doc_id == max(where[key]):
                kept.append(line)
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_lines_agree_with_brute_force(spark, tables):
    docs = jobs.read(spark, tables, "documents")
    want = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in want]
    assert sorted(map(tuple, jobs.repeated_lines(spark, tables).collect())) == want


def test_shared_lines_stay_in_the_last_document_only(documents):
    shared = "Subscribe to our newsletter today"
    texts = [f"{shared}\nfirst", f"  {shared.upper()}\t\nsecond\n{shared}", None, "", f"third\n{shared}\n{shared}"]
    out = {r["doc_id"]: r["deduped"] for r in drop_repeated_lines(documents(texts)).collect()}
    assert [tuple(out[i]) for i in range(5)] == [
        ("first", 2, 1), ("second", 3, 2), ("", 1, 0), ("", 1, 0), (f"third\n{shared}\n{shared}", 3, 0),
    ]


def test_only_a_to_z_lose_their_case_and_short_lines_stay(documents):
    texts = ["ÉTÉ à la plage avec des amis\nshort line"] * 2 + ["été à la plage avec des amis\nshort line"]
    assert {r["deduped"]["n_dropped"] for r in drop_repeated_lines(documents(texts)).collect()} == {0}


def test_clashing_names_missing_ids_and_empty_tables(spark, documents):
    line = "this line is found in several documents"
    docs = documents([(None, line), (None, line), (1, line), (2, line)]).withColumnRenamed("lang", "losER")
    out = drop_repeated_lines(docs.withColumnRenamed("source", "lost_hashes"))
    assert out.columns == ["doc_id", "text", "losER", "lost_hashes", "n_chars", "deduped"]
    assert {(r["doc_id"], r["deduped"]["n_dropped"]) for r in out.collect()} == {(None, 1), (1, 1), (2, 0)}
    assert drop_repeated_lines(documents([])).count() == 0
