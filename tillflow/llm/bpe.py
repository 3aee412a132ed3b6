"""Encode documents with a byte-pair vocabulary and decode them again.

The vocabulary marks the ends of words and drops white space.  A task gathers
the distinct words it has not met, lays their symbols out in one array, and
keeps an index from each mergeable pair to all positions where it stands.  Pairs
are merged from the lowest rank up, everywhere at once; a merge updates only the
positions beside it.  A document's ids are then the ids of its words.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.token_pieces import BYTE_SYMBOLS, as_symbols, parse_tokenizer, read_text, slices, tokenizer_path

END = "</w>"
# str.split() takes these for white space too, the tokenizer's patterns don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORD = regex.compile(r"\S+")
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Up to here texts are in composed form already unless they hold combining marks,
# and lower case is the same with and without context.
BEYOND_LATIN = re.compile("[^\x00-ɏ]")
# Distinct words whose ids a task remembers at a time.
REMEMBERED = 250_000


def words(text: str) -> list[str]:
    return WORD.findall(text) if SEPARATORS.search(text) else text.split()


class MergeTable:
    """Merges of a vocabulary as sorted arrays: pair to rank, rank to the merged symbol."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.base = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self.same = np.array([a == b for a, b in pairs])
        # Ids of single characters, inside a word and at its end.
        self.inside = np.zeros(512, np.int32)
        self.final = np.zeros(512, np.int32)
        for symbol in BYTE_SYMBOLS.values():
            self.inside[ord(symbol)] = vocabulary[symbol]
            self.final[ord(symbol)] = vocabulary[symbol + END]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 where the vocabulary has no such merge."""
        keys = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def encode(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, given as byte symbols."""
        if not pieces:
            return []
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        n = len(codes)
        symbols = self.inside[codes]
        symbols[ends - 1] = self.final[codes[ends - 1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[(ends - lengths)] = -1
        rank = np.full(n, -1, np.int64)
        index: dict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def record(starts: np.ndarray) -> None:
            """Look up the pairs that now start at these positions and add them to the index."""
            starts = starts[after[starts] >= 0]
            found = self.ranks(symbols[starts], symbols[after[starts]])
            rank[starts] = found
            starts, found = starts[found >= 0], found[found >= 0]
            if len(starts):
                order = np.argsort(found, kind="stable")
                starts, found = starts[order], found[order]
                cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
                for r, at in zip(found[np.r_[0, cuts]].tolist(), np.split(starts, cuts), strict=True):
                    if r not in index:
                        heapq.heappush(active, r)
                    index[r].append(at)

        record(np.arange(n))
        while active:
            r = heapq.heappop(active)
            at = np.unique(np.concatenate(index.pop(r)))
            at = at[rank[at] == r]
            if self.same[r] and len(at) > 1:
                # In a run such as "aaa" the pairs overlap: take every other one from the left.
                place = np.arange(len(at))
                follows = np.r_[False, at[1:] == after[at[:-1]]]
                at = at[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[r], -1
            rank[at] = rank[gone] = -1
            beyond = after[gone]
            after[at] = beyond
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            record(np.concatenate([left[left >= 0], at]))
        kept = symbols >= 0
        to = 4 * np.cumsum(np.add.reduceat(kept, ends - lengths, dtype=np.int64))
        ids = symbols[kept].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *to[:-1].tolist()], to.tolist(), strict=True)]


class WordCoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_text: str):
        tokenizer = parse_tokenizer(tokenizer_text)
        model = json.loads(tokenizer_text)["model"]
        self.normalizer, self.pre_tokenizer = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.table = MergeTable(model["vocab"], model["merges"])
        self.tokens = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = dict(self.special)

    def pieces(self, word: str) -> list[str]:
        if word.isascii() and word.isalpha():
            return [word.lower()]
        if BEYOND_LATIN.search(word):
            return [p for p, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(word))]
        return list(map(as_symbols, PIECE.findall(word.lower())))

    def learn(self, new: list[str]) -> None:
        """Encode new words together, each distinct piece once."""
        split = [self.pieces(word) for word in new]
        distinct = list({p: None for parts in split for p in parts if p})
        ids = dict(zip(distinct, self.table.encode(distinct), strict=True))
        self.words.update((word, b"".join([ids[p] for p in parts if p])) for word, parts in zip(new, split, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; special tokens written out in a text keep their own ids."""
        parts = []
        for text in texts:
            if self.split and self.split.search(text):
                part = [w for x in self.split.split(text) for w in ([x] if x in self.special else words(x))]
            else:
                part = words(text)
            parts.append(part)
        if len(self.words) > REMEMBERED:
            self.words = dict(self.special)
        self.learn(list({w for part in parts for w in part if w not in self.words}))
        return [b"".join(map(self.words.__getitem__, part)) for part in parts]

    def decode(self, ids: bytes) -> str:
        """The tokens of the ids, special ones included, with a blank between them."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _coded(docs: DataFrame, tokenizer_file: str | None, columns: str, outputs) -> DataFrame:
    """Encode every text and append what ``outputs(coder, ids)`` gives for it."""
    path = tokenizer_file or tokenizer_path("word_bpe_49k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_text(path))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *(c.split()[0] for c in columns.split(", "))]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = WordCoder(vocabulary.value)
        for batch in batches:
            rows = [outputs(coder, ids) for run in slices(batch.column(1).to_pylist()) for ids in coder.encode(run)]
            values = zip(*rows, strict=True) if rows else [[] for _ in names[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, map(list, values))], names)

    rows = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return rows.mapInArrow(code, f"doc_id {id_type}, {columns}")


def encoded(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids`` of every document, the ids as binary (see ``WordCoder``)."""
    return _coded(docs, tokenizer_file, "n_tokens long, ids binary", lambda _, ids: (len(ids) // 4, ids))


def coding_digests(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded text of every document."""

    def digests(coder: WordCoder, ids: bytes) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids).encode()).hexdigest()

    return _coded(docs, tokenizer_file, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests)
