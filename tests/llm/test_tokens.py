import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import jobs, tokens

ODD_TEXTS = [
    None, "", " ", "<|endoftext|>a  <|endoftext|>  ", "x" * 5000, "ab" * 3000 + " " * 700, "aaaaaaa aaaaaa aaaaa",
    "it's I'LL  we've\r\n\t x", "日本語テキスト１２３ ½ é　x", "\x1c\x1d a\x85b", "🙂🙃" * 40, "\x00\x7f",
]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(jobs.default_tokenizer())


def ids_of(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_documents_encode_as_the_tokenizers_library_does(spark, tables, reference):
    want = []
    for row in jobs.read(spark, tables, "documents").collect():
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        text = reference.decode(ids, skip_special_tokens=False)
        packed = np.array(ids, dtype="<u4").tobytes()
        want.append((row["doc_id"], len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, jobs.document_tokens(spark, tables).collect())) == sorted(want)


def test_odd_texts_and_random_letters(documents, reference):
    draw = random.Random(1)
    texts = ODD_TEXTS + ["".join(draw.choices("abcdefghijkl' ", k=draw.choice([5, 20, 1500]))) for _ in range(60)]
    encoded = tokens.encode(documents(texts), jobs.default_tokenizer())
    out = {r["doc_id"]: r for r in tokens.decode(encoded.select("doc_id", "encoded.tokens"), jobs.default_tokenizer(), "tokens").collect()}
    for place, text in enumerate(texts):
        assert ids_of(out[place]["tokens"]) == reference.encode(text or "", add_special_tokens=False).ids
        assert out[place]["decoded"] == (text or "")


def test_split_agrees_on_every_character(reference):
    # Beyond these, no character is assigned.
    points = [*range(0xD800), *range(0xE000, 0x33500), *range(0xE0000, 0xE0200)]
    for start in range(0, len(points), 4000):
        text = "".join(f"a{chr(x)}1{chr(x)}!{chr(x)} " for x in points[start : start + 4000])
        spans = [span for _, span in reference.pre_tokenizer.pre_tokenize_str(text)]
        assert [text[a:b] for a, b in spans] == tokens.split_words(text)


def test_pieces_between_spaces_hold_the_words_of_the_text():
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choices(" \n\ta1'.é\u3000", weights=[5, 1, 1, 4, 1, 1, 1, 1, 1], k=draw.randrange(12)))
        first, pieces = tokens.cut_at_spaces(text)
        words = tokens.split_words(first) + [word for piece in pieces for word in tokens.split_words(" " + piece)]
        assert words == tokens.split_words(text)


def test_frequent_words_are_counted_in_all_texts(spark, documents):
    counts = Counter(word for text in ODD_TEXTS for word in tokens.split_words(text or "") if len(word.encode()) <= tokens.LEXICON_BYTES)
    assert set(tokens.frequent_words(documents(ODD_TEXTS), "text")) == {word.encode() for word, n in counts.items() if n > 1}
    # Each number stands in two of the 60,000 texts only, so none may be left unread.
    texts = spark.range(60_000).selectExpr("string(id % 30000) AS text")
    assert len(tokens.frequent_words(texts, "text")) == 30_000


def test_lexicon_holds_its_words_and_shares_their_endings():
    with open(jobs.default_tokenizer(), encoding="utf-8") as file:
        vocabulary = tokens.Vocabulary(file.read())
    words = [start + end for start in (b"walk", b"talk", b"jump", b"w") for end in (b"", b"s", b"ed", b"ing")]
    lexicon = tokens.Lexicon(tokens.compile_lexicon(words, vocabulary))
    assert lexicon.find(words) == vocabulary.merge(words)
    assert lexicon.find([b"", b"wal", b"walks ", b"zoo"]) == [None] * 4
    assert len(lexicon.ends) < len({word[:i] for word in words for i in range(len(word) + 1)})
    assert tokens.Lexicon(tokens.compile_lexicon([], vocabulary)).find([b"a", b""]) == [None, None]


def test_empty_table_and_replaced_column(documents):
    docs = documents([]).withColumnRenamed("lang", "encoded")
    assert tokens.encode(docs, jobs.default_tokenizer()).count() == 0
