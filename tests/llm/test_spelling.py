import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from eventide.llm import jobs, spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def candidates(words):
    """Pairs that could be one apart: the same text after losing at most one character each."""
    places = defaultdict(set)
    for word in words:
        for key in {word} | {word[:i] + word[i + 1 :] for i in range(len(word))}:
            places[key].add(word)
    return {(a, b) for group in places.values() for a in group for b in group if a != b}


def brute_force(counts):
    near = defaultdict(list)
    for a, b in candidates(counts):
        if one_apart(a, b):
            near[a].append(b)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x))
        if counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return sorted((w, form.get(w) or "", root(w), n, len(near[w]), counts[form[w]] if w in form else 0) for w, n in counts.items())


def found(frame):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in frame.collect())


def test_variants_agree_with_brute_force(spark, tables):
    counts = Counter()
    for row in jobs.read(spark, tables, "documents").collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", row["text"] or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            check = zlib.crc32(f"{row['doc_id']}:{run}".encode())
            if check % 31 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    assert found(jobs.spelling_variants(spark, tables)) == brute_force(counts)


def test_words_of_few_letters_in_many_parts(spark):
    """Random words of three letters have runs, many neighbours and prefixes that span parts."""
    rng = random.Random(5)
    words = {"".join(rng.choice("aéz") for _ in range(rng.randint(1, 7))): 10 ** rng.randint(0, 5) for _ in range(700)}
    words |= {"a" * 3000: 5, "a" * 3001: 50, "a" * 1500 + "b" + "a" * 1500: 1}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    numbered = spelling.group_variants(table.repartition(3))
    assert found(numbered) == brute_force(words)
    near = spelling.find_neighbours(table, words_per_part=20).collect()
    want = {w: n_near for w, _, _, _, n_near, _ in brute_force(words)}
    assert {r["word"]: r["n_near"] for r in near} == want


def test_nodes_are_the_same_whatever_the_parts():
    words = sorted({"ab", "abc", "abcd", "abd", "b", "ba", "bab", "c"})
    whole = spelling.number_prefixes(words, 0)
    starts = [words[0], words[3], words[6]]
    paths = spelling.number_prefixes(starts, 0)
    parts = [
        *spelling.number_prefixes(words[:3], 100, paths[0], starts[1], paths[1]),
        *spelling.number_prefixes(words[3:6], 200, paths[1], starts[2], paths[2]),
        *spelling.number_prefixes(words[6:], 300, paths[2]),
    ]
    same = {}
    for word, a, b in zip(words, whole, parts):
        assert len(a) == len(b) == len(word) + 1
        for x, y in zip(a, b):
            assert same.setdefault(int(x), int(y)) == int(y)
    assert len(set(same.values())) == len(same)


def test_missing_texts_and_empty_tables(documents):
    counted = spelling.count_words(documents([None, "", "Straße STRASSEN straßen", (None, "Strassen ÉTÉÉTÉÉ étéétéé")]))
    assert {r["word"]: r["n"] for r in counted.collect()} == {"strassen": 2, "straßen": 1, "ÉtÉÉtÉÉ": 1, "étéétéé": 1}
    assert spelling.group_variants(spelling.count_words(documents([]))).collect() == []


def test_a_small_ratio_is_refused(documents):
    with pytest.raises(ValueError):
        spelling.group_variants(spelling.count_words(documents([])), min_ratio=1)
