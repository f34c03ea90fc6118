"""Byte-pair encoding with a compiled lexicon of frequent words.

Most words of a corpus are frequent ones. They are compiled, with their token
ids, into a minimal acyclic transducer: words share the states of equal
beginnings and of equal endings, and the numbers along a word's path add up to
its place in the list of ids. The automaton is a flat file that every task maps
into memory. Words outside it are merged exactly, pair by pair, many words at a
time. Both give the ids that the tokenizer's own merge rules define.

The tokenizer is a file of the public `tokenizers` format of this kind: lower
case, white space dropped, words split by a pattern, byte-level symbols, an
end-of-word mark on the last one, no decoder.
"""

from __future__ import annotations

import json
import os
import re
import sys
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from ledgerlake.llm.words import text_blocks

#: The lexicon's words: so many of the corpus, the most frequent ones.
LEXICON_WORDS = 50_000
END_OF_WORD = "</w>"
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@lru_cache(maxsize=2)
def _words(last: int) -> re.Pattern:
    """Words of characters up to the last: contractions, runs of letters, single digits, runs of anything else but white space."""
    ranges: dict[str, list[list[int]]] = {"L": [], "N": []}
    for code in range(last + 1):
        kind = ranges.get(unicodedata.category(chr(code))[0])
        if kind is not None:
            if kind and kind[-1][1] == code - 1:
                kind[-1][1] = code
            else:
                kind.append([code, code])
    letters, numbers = ("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in x) for x in ranges.values())
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{WHITE_SPACE}{letters}{numbers}]+")


@lru_cache(maxsize=1)
def _library_steps() -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
    """The tokenizers library's own steps, whose Unicode tables may be newer than Python's."""
    pattern = Regex(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
    return (normalizers.Sequence([normalizers.NFC(), normalizers.Replace(Regex(r"\s+"), " "), normalizers.Lowercase()]),
            pre_tokenizers.Split(pattern, "removed", invert=True))


def split_words(text: str) -> list[str]:
    """The words of a text as the tokenizer sees them: composed characters, in lower case."""
    last = 0xFFFF
    if text.isascii():
        text = text.lower()
    else:
        if any(unicodedata.category(c) == "Cn" for c in set(text)):
            normalizer, splitter = _library_steps()
            return [word for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if max(set(text)) > "\uffff":
            last = sys.maxunicode  # these patterns are many times slower, and few texts need them
    return _words(last).findall(text)


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def _packed_table(left: np.ndarray, right: np.ndarray, value: np.ndarray) -> list[np.ndarray]:
    """A table from pairs of numbers to values as flat arrays: each left number's row is shifted to free cells."""
    size = 1 << max(10, int(np.ceil(np.log2(8 * max(1, len(left))))))
    owner = np.full(size + int(right.max(initial=0)) + 1, -1, np.int32)
    values, shift = np.zeros(len(owner), np.int32), np.zeros(int(max(left.max(initial=0), right.max(initial=0))) + 1, np.int32)
    order = np.argsort(left, kind="stable")
    rows = np.split(order, np.flatnonzero(np.diff(left[order])) + 1) if len(order) else []
    rng = np.random.default_rng(7)
    for row in sorted(rows, key=len, reverse=True):
        at = int(rng.integers(size))
        while (owner[at + right[row]] >= 0).any():
            at = int(rng.integers(size))
        owner[at + right[row]], values[at + right[row]], shift[left[row[0]]] = left[row[0]], value[row], at
    return [shift, owner, values]


def _find(table: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The value of each pair, -1 where the table has none."""
    shift, owner, values = table
    at = np.minimum(shift[np.minimum(left, len(shift) - 1)] + right, len(owner) - 1)
    return np.where(owner[at] == left, values[at], -1)


def minimal_automaton(words: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, int]:
    """Shared-suffix automaton of sorted distinct words: arcs, whether each state ends a word, the first state.

    An arc is (state, byte, next state, output). The outputs along a word's path
    add up to its place in the sorted list.
    """
    numbers: dict[tuple, int] = {}
    below: list[int] = []

    def settle(node: tuple[list, list]) -> int:
        """The state equal to a finished node, new or known."""
        key = (node[0][0], tuple(node[1]))
        if key not in numbers:
            numbers[key] = len(below)
            below.append(key[0] + sum(below[target] for _, target in key[1]))
        return numbers[key]

    path: list[tuple[list, list]] = [([0], [])]

    def shorten(depth: int) -> None:
        while len(path) > depth + 1:
            target = settle(path.pop())
            path[-1][1][-1] = (path[-1][1][-1][0], target)

    previous = b""
    for word in words:
        shorten(len(os.path.commonprefix([previous, word])))
        for byte in word[len(path) - 1:]:
            path[-1][1].append((byte, -1))
            path.append(([0], []))
        path[-1][0][0] = 1
        previous = word
    shorten(0)
    first = settle(path[0])
    arcs = []
    for (end, targets), state in numbers.items():
        output = end
        for byte, target in targets:
            arcs.append((state, byte, target, output))
            output += below[target]
    return np.array(arcs, np.int32).reshape(-1, 4), np.array([end for end, _ in numbers], np.int32), first


class Tokens:
    """The tokenizer's symbols, merges and special tokens, and a lexicon of words with their ids.

    arrays are, in this order: the id of each byte within a word and at its end;
    the merge table from id pairs to ranks (3 arrays) and the id each rank makes;
    the automaton's table from state and byte to arcs (3), each arc's next state
    and output, the states that end a word, the first state; where each word's
    ids start, and the ids.
    """

    def __init__(self, arrays: list[np.ndarray], names: list[str], special: dict[str, int]):
        self.inner, self.last = arrays[:2]
        self.ranks, self.made = arrays[2:5], arrays[5]
        self.arcs, self.next_state, self.output, self.ends, self.first = arrays[6:9], *arrays[9:13]
        self.id_starts, self.ids = arrays[13:]
        self.names, self.special = names, special
        self.any_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place of each word (a byte range of data) in the lexicon, -1 for words outside it."""
        state, place = np.full(len(starts), self.first[0]), np.zeros(len(starts), np.int64)
        going, step = np.arange(len(starts)), 0
        while len(going):
            arc = _find(self.arcs, state[going], data[starts[going] + step])
            state[going] = np.where(arc >= 0, self.next_state[arc], -1)
            place[going] += self.output[arc]
            step += 1
            going = going[(arc >= 0) & (ends[going] > starts[going] + step)]
        return np.where((state >= 0) & (self.ends[state] == 1), place, -1)

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words by the merge rules alone: the number of ids of each word, and all ids in order.

        In every round each word joins all places of its lowest-ranked pair, from
        the left; words without a pair that may merge are done.
        """
        sizes = ends - starts
        word = np.repeat(np.arange(len(starts)), sizes)
        offsets = np.append(0, np.cumsum(sizes))
        symbols = self.inner[data[np.arange(len(word)) + np.repeat(starts - offsets[:-1], sizes)]]
        symbols[offsets[1:] - 1] = self.last[data[ends - 1]]
        done = []
        never = np.int32(2**31 - 1)
        while len(word):
            rank = np.full(len(word), never)
            inside = np.flatnonzero(word[1:] == word[:-1])
            found = _find(self.ranks, symbols[inside], symbols[inside + 1])
            rank[inside] = np.where(found >= 0, found, never)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(begins, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            finished = lowest == never
            done.append((word[finished], symbols[finished]))
            joins = (rank == lowest) & ~finished
            # Of pairs that overlap, as in a run of one letter, every other one counts.
            at = np.arange(len(word))
            odd = (at - np.maximum.accumulate(np.where(joins, -1, at))) % 2 == 1
            joins &= odd
            symbols = np.where(joins, self.made[np.where(joins, rank, 0)], symbols)
            stays = ~finished & ~np.append(False, joins[:-1])
            word, symbols = word[stays], symbols[stays]
        word, symbols = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*done)) if done else (word, symbols)
        return np.bincount(word, minlength=len(starts)), symbols[np.argsort(word, kind="stable")]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several texts in a row, and where each text's ids start (one entry more than texts)."""
        words: list[str] = []
        bounds = [0]
        for text in texts:
            if self.any_special is not None and any(token in text for token in self.special):
                for part in self.any_special.split(text):
                    words += [part] if part in self.special else split_words(part)
            else:
                words += split_words(text)
            bounds.append(len(words))
        number = {word: k for k, word in enumerate(dict.fromkeys(words))}
        data = np.frombuffer("\n".join([*number, ""]).encode(), np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.append(0, ends[:-1] + 1)[:len(ends)]
        place = self.places(data, starts, ends)
        new = np.flatnonzero(place < 0)
        sizes, merged = self.merge(data, starts[new], ends[new])
        ids = np.concatenate([self.ids, merged, list(self.special.values())]).astype(np.uint32)
        begin, size = self.id_starts[place].astype(np.int64), self.id_starts[place + 1] - self.id_starts[place]
        begin[new], size[new] = len(self.ids) + np.cumsum(sizes) - sizes, sizes
        for k, token in enumerate(self.special):
            if token in number:
                begin[number[token]], size[number[token]] = len(self.ids) + len(merged) + k, 1
        order = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        sizes = size[order]
        total = np.append(0, np.cumsum(sizes))
        return ids[np.arange(total[-1]) + np.repeat(begin[order] - total[:-1], sizes)], total[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: without a decoder of its own, the tokenizer shows its tokens with blanks between them."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


def compile_tokens(tokenizer_file: str, words: Iterable[str] = ()) -> Tokens:
    """Read the tokenizer's rules and compile words (as split_words gives them) with their ids into its lexicon."""
    with open(tokenizer_file, encoding="utf-8") as file:
        rules = json.load(file)
    vocabulary, merges = rules["model"]["vocab"], rules["model"]["merges"]
    if rules["model"].get("end_of_word_suffix") != END_OF_WORD or rules.get("decoder"):
        raise ValueError("the tokenizer must mark the ends of words and have no decoder")
    pairs = np.array([[vocabulary[a], vocabulary[b], vocabulary[a + b]] for a, b in merges], np.int32).reshape(-1, 3)
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    names = [""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for name, k in [*vocabulary.items(), *special.items()]:
        names[k] = name
    inner, last = (np.array([vocabulary[x + end] for x in byte_symbols()], np.int32) for end in ("", END_OF_WORD))
    base = [inner, last, *_packed_table(pairs[:, 0], pairs[:, 1], np.arange(len(pairs))), pairs[:, 2].copy()]

    def with_lexicon(sorted_words: list[bytes], id_counts: np.ndarray, ids: np.ndarray) -> Tokens:
        arcs, ends, first = minimal_automaton(sorted_words)
        one_more = np.append(arcs, np.zeros((1, 4), np.int32), 0)  # what a missing arc, -1, points to
        return Tokens([*base, *_packed_table(arcs[:, 0], arcs[:, 1], np.arange(len(arcs))), one_more[:, 2].copy(), one_more[:, 3].copy(),
                       ends, np.array([first]), np.append(0, np.cumsum(id_counts)), ids], names, special)

    plain = with_lexicon([], np.zeros(1, np.int64), np.zeros(0, np.int32))
    listed = sorted({word.encode() for word in words if word})
    if not listed:
        return plain
    sizes = np.array([len(word) for word in listed])
    ends = np.cumsum(sizes)
    return with_lexicon(listed, *plain.merge(np.frombuffer(b"".join(listed), np.uint8), ends - sizes, ends))


def save_tokens(tokens: Tokens, path: str) -> None:
    """One flat file of 32-bit numbers: how many arrays, their lengths, the arrays."""
    arrays = [tokens.inner, tokens.last, *tokens.ranks, tokens.made, *tokens.arcs, tokens.next_state, tokens.output, tokens.ends,
              tokens.first, tokens.id_starts, tokens.ids]
    np.concatenate([[len(arrays)], [len(a) for a in arrays], *arrays]).astype(np.int32).tofile(path)


def map_tokens(path: str, names: list[str], special: dict[str, int]) -> Tokens:
    """Map a saved file into memory; tasks on one machine share its pages."""
    flat = np.memmap(path, np.int32, "r")
    count = int(flat[0])
    bounds = 1 + count + np.append(0, np.cumsum(flat[1:1 + count]))
    return Tokens([np.asarray(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], names, special)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        for first, end, _, _ in text_blocks(texts):
            counts = Counter(w for t in texts.slice(first, end - first).to_pylist() for w in split_words(t or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])


def frequent_words(docs: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all docs (doc_id, text).

    They decide how fast texts are encoded, not what ids come out.
    """
    counted = docs.select("text").mapInArrow(_count_words, "word string, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return [row.word for row in top.select("word").collect()]


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids and decoded text of every row of docs (doc_id, text): doc_id, ids, decoded.

    ids holds 32-bit little-endian numbers, as the tokenizer gives them without
    adding special tokens. A null text is encoded as an empty one.
    """
    tokens = compile_tokens(tokenizer_file, frequent_words(docs))
    folder = tempfile.mkdtemp(prefix="lexicon-")
    name = f"{os.path.basename(folder)}.tokens"
    save_tokens(tokens, os.path.join(folder, name))
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, name))  # Spark hands each executor its copy
    names, special = tokens.names, tokens.special

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapped = map_tokens(SparkFiles.get(name), names, special)
        for batch in batches:
            texts = batch.column("text")
            for first, end, _, _ in text_blocks(texts):
                rows = [t or "" for t in texts.slice(first, end - first).to_pylist()]
                ids, bounds = mapped.encode(rows)
                parts = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary()),
                     pa.array([mapped.decode(p) for p in parts], pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
