"""Byte-level BPE encoding and decoding of whole tables.

The corpus's most frequent words are encoded once and compiled into a minimal
acyclic transducer: an automaton that shares prefixes and suffixes, whose arc
outputs add up to a word's number, which leads to its token ids. The file is
memory-mapped by every Python worker. Other words are merged pair by pair.
"""

from __future__ import annotations

import json
import mmap
import re
import sys
import unicodedata
import uuid
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.storage import ensure_checkpoint_dir, shared_dir

#: Words in the lexicon, and the longest of them in bytes.
LEXICON_WORDS = 100_000
LEXICON_BYTES = 64
#: Pieces of text whose ids a worker remembers, and the most characters that they may have together.
_REMEMBERED = 200_000
_REMEMBERED_CHARS = 4_000_000
#: Characters of text that are split into words at a time.
_AT_ONCE = 1_000_000
#: Rows that are taken out of a batch at a time.
_ROWS_AT_ONCE = 500
#: Words longer than this many bytes are merged one at a time.
_LONG = 1_024
#: White space, as the split pattern counts it.
_BLANKS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: Letters and numbers that came with Unicode 16: tokenizers count them, while Python before 3.14 does not know them.
_NEWER = {
    "L": (
        r"\u1c89\u1c8a\ua7cb-\ua7cd\ua7da-\ua7dc\U000105c0-\U000105f3\U00010d4a-\U00010d65\U00010d6f-\U00010d85"
        r"\U00010ec2-\U00010ec4\U00011380-\U00011389\U0001138b\U0001138e\U00011390-\U000113b5\U000113b7\U000113d1"
        r"\U000113d3\U00011bc0-\U00011be0\U00013460-\U000143fa\U00016100-\U0001611d\U00016d40-\U00016d6c"
        r"\U00018cff\U0001e5d0-\U0001e5ed\U0001e5f0"
    ),
    "N": (
        r"\U00010d40-\U00010d49\U000116d0-\U000116e3\U00011bf0-\U00011bf9\U00016130-\U00016139"
        r"\U00016d70-\U00016d79\U0001ccf0-\U0001ccf9\U0001e5f1-\U0001e5fa"
    ),
}


@cache
def _category(letter: str) -> str:
    """Ranges of all code points whose Unicode category begins with ``letter``."""
    ranges, start = [], None
    for point in range(sys.maxunicode + 2):
        inside = point <= sys.maxunicode and unicodedata.category(chr(point))[0] == letter
        if inside and start is None:
            start = point
        elif not inside and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{point - 1:08x}")
            start = None
    return "".join(ranges) + _NEWER[letter]


def _splitter(letters: str, numbers: str) -> str:
    """Words of byte-level BPE: contractions, letters, numbers or signs after at most one space, and blanks."""
    return (
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{_BLANKS}{letters}{numbers}]+"
        rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
    )


_ASCII = re.compile(_splitter("A-Za-z", "0-9"))
#: The same pattern for Spark's own functions, which know all letters and numbers by class.
_SQL_WORDS = _splitter(r"\p{L}", r"\p{N}")


@cache
def _unicode() -> re.Pattern:
    return re.compile(_splitter(_category("L"), _category("N")))


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(byte): byte for byte in printable}
    others = [byte for byte in range(256) if byte not in printable]
    return letters | {chr(256 + place): byte for place, byte in enumerate(others)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of a tokenizer's JSON file."""

    def __init__(self, text: str):
        content = json.loads(text)
        ids = content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = _byte_letters()
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, place in ids.items():
            self.tokens[place] = token.encode() if token in self.special else bytes(letters[x] for x in token)
        for token, place in self.special.items():
            self.tokens[place] = token.encode()
        self.single = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            self.single[byte] = ids[letter]
        pairs = [x if isinstance(x, list) else x.split(" ") for x in content["model"]["merges"]]
        made = np.array([ids[left + right] for left, right in pairs], dtype=np.int64)
        if len(set(made.tolist())) < len(made):
            raise ValueError("two merges of this vocabulary make the same token")
        keys = np.array([ids[left] << 32 | ids[right] for left, right in pairs], dtype=np.int64)
        self._ranks = np.argsort(keys, kind="stable")
        self._keys, self._made = keys[self._ranks], made[self._ranks]

    def _merges(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's place among the merges, and its rank; the rank is large if the pair is not merged."""
        key = left << 32 | right
        place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return place, np.where(self._keys[place] == key, self._ranks[place], len(self._keys))

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of each word. In each, the pair learned first is merged wherever it stands, again and again."""
        out: list[list[int]] = [[]] * len(words)
        for place, word in enumerate(words):
            if len(word) > _LONG:
                out[place] = self._merge_long(word)
        short = np.array([place for place, word in enumerate(words) if 0 < len(word) <= _LONG], dtype=np.int64)
        ids = self.single[np.frombuffer(b"".join([words[x] for x in short]), dtype=np.uint8)]
        word = np.repeat(short, [len(words[x]) for x in short])
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[first, len(ids)])
            place, rank = self._merges(ids, np.r_[ids[1:], 0])
            rank[first + sizes - 1] = len(self._keys)
            best = np.minimum.reduceat(rank, first)
            done = best == len(self._keys)
            ended = ids[np.repeat(done, sizes)].tolist()
            at = 0
            for owner, size in zip(word[first[done]].tolist(), sizes[done].tolist()):
                out[owner] = ended[at : at + size]
                at += size
            chosen = (rank == np.repeat(best, sizes)) & (rank < len(self._keys))
            # Of pairs that overlap, as in "aaa", every other one is merged, from the left.
            index = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(chosen, -1, index))
            chosen &= (index - run) % 2 == 1
            ids = np.where(chosen, self._made[place], ids)
            left = np.repeat(~done, sizes) & ~np.r_[False, chosen[:-1]]
            ids, word = ids[left], word[left]
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges through a queue, so that a very long word takes no quadratic time."""
        ids = self.single[np.frombuffer(word, dtype=np.uint8)]
        place, rank = self._merges(ids[:-1], ids[1:])
        ids = ids.tolist()
        queue = [(r, at, ids[at], ids[at + 1], p) for at, (r, p) in enumerate(zip(rank.tolist(), place.tolist())) if r < len(self._keys)]
        heapify(queue)
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        while queue:
            _, at, left, right, place = heappop(queue)
            other = after[at]
            if ids[at] != left or other < 0 or ids[other] != right:
                continue
            ids[at], ids[other] = int(self._made[place]), -1
            after[at] = after[other]
            if after[at] >= 0:
                before[after[at]] = at
            for start in (before[at], at):
                if start >= 0 and after[start] >= 0:
                    pair = ids[start], ids[after[start]]
                    place, rank = (int(x[0]) for x in self._merges(np.array(pair[:1]), np.array(pair[1:])))
                    if rank < len(self._keys):
                        heappush(queue, (rank, start, *pair, place))
        return [x for x in ids if x >= 0]


def compile_lexicon(words: list[bytes], vocabulary: Vocabulary) -> bytes:
    """The transducer of ``words`` as one block of integers.

    States are shared by all words that can end alike from there on: each
    word's path is entered in sorted order, and a branch that no later word can
    change is replaced by an equal one made before.
    """
    words = sorted(set(words))
    made: dict[tuple, int] = {}
    arcs: list[list[tuple[int, int]]] = []
    ends: list[bool] = []

    def shared(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in made:
            made[key] = len(arcs)
            ends.append(node[0])
            arcs.append(node[1])
        return made[key]

    path: list[list] = [[False, []]]  # whether a word ends here, and the finished arcs
    previous = b""
    for word in [*words, None]:
        same = 0
        while word is not None and same < min(len(word), len(previous)) and word[same] == previous[same]:
            same += 1
        for depth in range(len(previous), same, -1):
            path[depth - 1][1].append((previous[depth - 1], shared(path.pop())))
        if word is not None:
            path.extend([False, []] for _ in range(len(word) - same))
            path[-1][0] = True
            previous = word
    root = shared(path[0])
    counts = []
    keys, targets, outputs = [], [], []
    for state, own in enumerate(arcs):
        total = int(ends[state])
        for byte, target in own:
            keys.append(state * 256 + byte)
            targets.append(target)
            outputs.append(total)
            total += counts[target]
        counts.append(total)
    ids = vocabulary.merge(words)
    starts = np.cumsum([0, *map(len, ids)])
    parts = [keys, targets, outputs, ends, starts, [x for own in ids for x in own]]
    header = [root, *map(len, parts)]
    return np.concatenate([np.asarray(x, dtype="<i8") for x in (header, *parts)]).tobytes()


class Lexicon:
    """Looks words up in a compiled transducer, many at a time."""

    def __init__(self, content: bytes | mmap.mmap):
        numbers = np.frombuffer(content, dtype="<i8")
        self.root, parts, at = int(numbers[0]), [], 7
        for size in numbers[1:7]:
            parts.append(numbers[at : at + size])
            at += size
        self.keys, self.targets, self.outputs, self.ends, self.starts, self.ids = parts

    def find(self, words: list[bytes]) -> list[list[int] | None]:
        """Token ids of each word, or None if the lexicon lacks it; all words advance together, byte by byte."""
        found: list[list[int] | None] = [None] * len(words)
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        active = np.arange(len(words))
        state, number = np.full(len(words), self.root), np.zeros(len(words), dtype=np.int64)
        depth = 0
        while len(active) and len(self.starts) > 1:
            over = lengths[active] == depth
            for word in active[over & (self.ends[state[active]] == 1)]:
                place = number[word]
                found[word] = self.ids[self.starts[place] : self.starts[place + 1]].tolist()
            active = active[~over]
            if not len(active):
                break
            key = state[active] * 256 + text[starts[active] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            active, arc = active[known], arc[known]
            state[active] = self.targets[arc]
            number[active] += self.outputs[arc]
            depth += 1
        return found


def split_words(text: str) -> list[str]:
    """The words that BPE encodes one by one."""
    return (_ASCII if text.isascii() else _unicode()).findall(text)


#: A space that ends or splits a run of blanks; every other space begins a word.
_INNER_SPACE = re.compile(rf"[{_BLANKS}] (?:[{_BLANKS}]|\Z)")


def cut_at_spaces(text: str) -> tuple[str, list[str]]:
    """The text up to its first space, and the pieces after each space.

    The words of the text are those of the first part and then of each piece
    with its space put back, so a piece that returns need not be split again.
    Texts with runs of blanks that this would tear apart stay in one part.
    """
    if _INNER_SPACE.search(text):
        return text, []
    first, *pieces = text.split(" ")
    return first, pieces


def few_rows(batch: pa.Array) -> Iterator[list]:
    """The batch's values, some rows at a time, so that Python never holds a copy of the whole batch."""
    for start in range(0, max(len(batch), 1), _ROWS_AT_ONCE):
        yield batch.slice(start, _ROWS_AT_ONCE).to_pylist()


def in_pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in order, a few at a time, so that a batch's words are never all in memory; null is empty."""
    piece, size = [], 0
    for text in texts:
        piece.append(text or "")
        size += len(piece[-1])
        if size >= _AT_ONCE:
            yield piece
            piece, size = [], 0
    if piece or not len(texts):
        yield piece


class Encoder:
    """Encodes batches of texts with a vocabulary and a lexicon."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        #: Packed ids of pieces that follow a space; only those made of the lexicon's words are worth remembering.
        self.pieces: dict[str, bytes] = {}
        self.chars = 0
        names = sorted(map(re.escape, vocabulary.special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(names)})") if names else None
        self.special_ids = {token: place.to_bytes(4, "little") for token, place in vocabulary.special.items()}

    def _pack(self, words: list[str]) -> tuple[dict[str, bytes], set[str]]:
        """The packed ids of words, and the words that the lexicon lacks, which are merged."""
        raw = [word.encode("utf-8") for word in words]
        ids = self.lexicon.find(raw)
        rare = [place for place, own in enumerate(ids) if own is None]
        for place, own in zip(rare, self.vocabulary.merge([raw[place] for place in rare])):
            ids[place] = own
        sizes = list(accumulate(map(len, ids), initial=0))
        packed = np.fromiter(chain.from_iterable(ids), dtype="<u4", count=sizes[-1]).tobytes()
        return {word: packed[4 * a : 4 * b] for word, a, b in zip(words, sizes, sizes[1:])}, {words[place] for place in rare}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text; special tokens written in a text become their ids."""
        if len(self.pieces) > _REMEMBERED or self.chars > _REMEMBERED_CHARS:
            self.pieces.clear()
            self.chars = 0
        # For each text, its parts as words up to the first space and the pieces after it.
        cuts: list[list[tuple[list[str], list[str]]]] = []
        for text in texts:
            cuts.append([])
            for place, part in enumerate(self.special.split(text) if self.special else [text]):
                first, pieces = ([part], []) if place % 2 else cut_at_spaces(part)
                cuts[-1].append((first if place % 2 else split_words(first), pieces))
        new: set[str] = set()
        words: set[str] = set()
        for first, pieces in chain.from_iterable(cuts):
            words.update(first)
            new.update(pieces)
        # Letters alone are one word.
        split = {x: [" " + x] if x.isalpha() else split_words(" " + x) for x in new.difference(self.pieces)}
        words.update(chain.from_iterable(split.values()))
        packed, rare = self._pack(list(words.difference(self.special_ids)))
        packed |= self.special_ids
        of_word, of_piece = packed.__getitem__, self.pieces.__getitem__
        self.pieces.update((piece, b"".join(map(of_word, own))) for piece, own in split.items())
        encoded = [
            b"".join([x for first, pieces in parts for x in (*map(of_word, first), *map(of_piece, pieces))]) for parts in cuts
        ]
        for piece, own in split.items():
            if rare.isdisjoint(own):
                self.chars += len(piece)
            else:
                del self.pieces[piece]
        return encoded


def _vocabulary_text(spark: SparkSession, path: str) -> str:
    """The tokenizer's JSON file, read on the driver where the path says."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def frequent_words(docs: DataFrame, text_col: str, count: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts, at most ``count``.

    Words are counted in steps of a fifth of their frequency. The last step that
    would exceed ``count`` is left out whole, so that only chosen words reach the driver.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    words = (
        docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(_SQL_WORDS), F.lit(0))).alias("word"))
        .where(F.octet_length("word") <= LEXICON_BYTES)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select("word", F.floor(F.log(1.2, "n")).alias("step"))
        .checkpoint()
    )
    total, least = 0, None
    for row in sorted(words.groupBy("step").count().collect(), key=lambda x: -x["step"]):
        total += row["count"]
        if total > count:
            break
        least = row["step"]
    if least is None:
        return []
    return [row["word"].encode("utf-8") for row in words.where(F.col("step") >= least).select("word").collect()]


def _share_lexicon(spark: SparkSession, content: bytes) -> str:
    """Write the lexicon to the shared folder and hand it to all executors; its name among Spark's files."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{shared_dir(spark)}/eventide/lexicons/{name}")
    file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(content))
    file.close()
    spark.sparkContext.addFile(path.toString())
    return name


_encoders: dict[str, Encoder] = {}


def _encoder(name: str, vocabulary_text: str) -> Encoder:
    """This worker's encoder; the lexicon stays mapped as long as the worker lives."""
    if name not in _encoders:
        with open(SparkFiles.get(name), "rb") as file:
            content = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        _encoders.clear()
        _encoders[name] = Encoder(Vocabulary(vocabulary_text), Lexicon(content))
    return _encoders[name]


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", out: str = "encoded") -> DataFrame:
    """``docs`` with a struct column ``out`` of ``n_tokens`` and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the form
    that training reads. ``tokenizer`` is the path of a byte-level BPE file in
    JSON. Null and empty texts have no tokens; texts of any length are encoded
    whole. A column already named ``out`` is replaced.
    """
    spark = docs.sparkSession
    text = _vocabulary_text(spark, tokenizer)
    lexicon = compile_lexicon(frequent_words(docs, text_col), Vocabulary(text))
    name, shared = _share_lexicon(spark, lexicon), spark.sparkContext.broadcast(text)

    @F.arrow_udf("n_tokens long, tokens binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(name, shared.value)
        for texts in chain.from_iterable(map(few_rows, batches)):
            for piece in in_pieces(texts):
                packed = encoder.encode(piece)
                sizes = pa.array([len(x) // 4 for x in packed], pa.int64())
                yield pa.StructArray.from_arrays([sizes, pa.array(packed, pa.binary())], ["n_tokens", "tokens"])

    return docs.withColumn(out, encoded(F.col(text_col)))


def decode(docs: DataFrame, tokenizer: str, tokens_col: str, out: str = "decoded") -> DataFrame:
    """``docs`` with the texts of packed token ids in column ``out``.

    Bytes that are not UTF-8 become U+FFFD, ids outside the vocabulary nothing,
    and null the empty text. A column already named ``out`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Vocabulary(_vocabulary_text(spark, tokenizer)).tokens)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = shared.value

        def text(content: bytes | None) -> str:
            ids = np.frombuffer(content or b"", dtype="<u4")
            return b"".join(map(tokens.__getitem__, ids[ids < len(tokens)].tolist())).decode("utf-8", "replace")

        for packed in chain.from_iterable(map(few_rows, batches)):
            yield pa.array(map(text, packed), pa.string())

    return docs.withColumn(out, decoded(F.col(tokens_col)))
