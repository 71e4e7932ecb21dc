"""Byte-level BPE encoding and decoding: propose tokens greedily, verify them, merge only where needed."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits text into the pieces that are encoded on their own: contractions, words, numbers, marks, white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# The same for texts of ASCII characters, which the standard library splits twice as fast.
ASCII_PIECES = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
_NEVER = 1 << 40
# Pieces of up to so many bytes are encoded together, longer ones each on their own.
_SHORT = 64
_WORDS_AT_ONCE = 4096
_CHARS_AT_ONCE = 1 << 20
# Pieces are remembered until there are so many or they have so many bytes.
_KNOWN_PIECES, _KNOWN_BYTES = 150_000, 4 << 20
_ROWS_AT_ONCE = 500


def default_vocabulary() -> str:
    """Path of the vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files show printable Latin-1 bytes as themselves and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Places(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece: str) -> int:
        self[piece] = place = len(self)
        return place


class BytePairCodec:
    """Encoder and decoder for one vocabulary file, given as its JSON text."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        to_byte = _byte_of_char()
        ids = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

        self.size = max([*self.bytes_of, *self.special.values()]) + 1
        self.rank = np.full(self.size, -1, np.int64)  # when a token is formed; bytes are there from the start
        self.parts = np.zeros((self.size, 2), np.int64)
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, made = ids[left], ids[right], ids[left + right]
            self.merges[a, b] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.parts[made] = rank, (a, b)
        keys = np.array([a * self.size + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks, self.pair_made = np.array(list(self.merges.values()), np.int64)[order].T.copy()

        formed = np.flatnonzero(self.rank >= 0)
        own = self.rank[formed]
        reachable = self.compatible(self.parts[formed, 0], self.parts[formed, 1], own, own)
        unreachable = set(formed[~reachable].tolist())
        self.ids_of = {b: i for i, b in self.bytes_of.items() if i not in unreachable}
        self.reach: dict[bytes, int] = {}  # length of the longest token that begins with these three bytes
        for token in self.ids_of:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 2))
        self.byte_ids = np.array([self.ids_of[bytes([b])] for b in range(256)], np.int64)
        self._plant()

        for text, i in self.special.items():
            self.bytes_of[i] = text.encode()
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(self.size)], np.int64)
        self.lengths, self.offsets = lengths, np.cumsum(lengths) - lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(self.size)), np.uint8)
        self._forget()

    def _forget(self) -> None:
        self.index, self.known_bytes = _Places(), 0
        self.starts = self.counts = self.tokens = np.empty(0, np.int64)

    def _plant(self) -> None:
        """The tokens as a tree: node and next byte, sorted, with the node they lead to and its token or -1."""
        leads, token_at = {}, [-1]
        for token, i in self.ids_of.items():
            node = 0
            for byte in token:
                node = leads.setdefault(node << 8 | byte, len(token_at))
                if node == len(token_at):
                    token_at.append(-1)
            token_at[node] = i
        keys, nodes = np.array(list(leads), np.int64), np.array(list(leads.values()), np.int64)
        order = np.argsort(keys)
        self.tree_keys, self.tree_nodes, self.token_at = keys[order], nodes[order], np.array(token_at, np.int64)

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each ``a`` with its ``b``; later than any rank if they never merge."""
        key = a * self.size + b
        at = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER + 1), self.pair_made[at]

    def compatible(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray | int = _NEVER, until_b: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether merging the bytes of ``a`` and ``b`` side by side keeps the two tokens apart.

        Goes back through the merges at the border, latest first. Each step sees the two tokens that met
        there and until when each lasted; had they a merge of their own before that, it would have won.
        Merges of one rank run from left to right.
        """
        a, b = a.copy(), b.copy()
        until_a, until_b = (np.broadcast_to(u, a.shape).copy() for u in (until_a, until_b))
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            merged, _ = self._pairs(x, y)
            crossed = (merged < until_a[open_]) & (merged <= until_b[open_])
            apart[open_[crossed]] = False
            left_last = self.rank[x] > self.rank[y]
            go = ~crossed & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            left, right = open_[go & left_last], open_[go & ~left_last]
            until_a[left], a[left] = self.rank[a[left]], self.parts[a[left], 1]
            until_b[right], b[right] = self.rank[b[right]], self.parts[b[right], 0]
            open_ = open_[go]
        return apart

    def _propose(self, piece: bytes) -> list[int]:
        """Longest known token first, from left to right."""
        found, at, size, known, reach = [], 0, len(piece), self.ids_of, self.reach.get
        while at < size:
            end = min(size, at + reach(piece[at : at + 3], 2))
            while piece[at:end] not in known:
                end -= 1
            found.append(known[piece[at:end]])
            at = end
        return found

    def merge(self, piece: bytes) -> list[int]:
        """Exact merging: the pair of lowest rank first, the leftmost of equals."""
        tokens: list[int | None] = self.byte_ids[list(piece)].tolist()
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(*self.merges[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heap = [(rank, i, made, a, b) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = made, None, after[j]
            if after[i] < len(tokens):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(tokens) and (pair := (tokens[left], tokens[right])) in self.merges:
                    rank, new = self.merges[pair]
                    heapq.heappush(heap, (rank, left, new, *pair))
        return [t for t in tokens if t is not None]

    def _propose_all(self, line: np.ndarray, at: np.ndarray, ends: np.ndarray, out: np.ndarray) -> None:
        """As ``_propose`` for all pieces ``line[at:end]`` side by side; a token goes where its first byte is."""
        while len(at):
            node, here, stop, token = np.zeros_like(at), at.copy(), at.copy(), np.full_like(at, -1)
            going = np.arange(len(at))
            while len(going):
                key = node[going] << 8 | line[here[going]]
                found = np.searchsorted(self.tree_keys, key).clip(max=len(self.tree_keys) - 1)
                leads = self.tree_keys[found] == key
                going, reached = going[leads], self.tree_nodes[found[leads]]
                node[going] = reached
                here[going] += 1
                whole = self.token_at[reached] >= 0
                token[going[whole]], stop[going[whole]] = self.token_at[reached[whole]], here[going[whole]]
                going = going[here[going] < ends[going]]
            out[at] = token
            more = stop < ends
            at, ends = stop[more], ends[more]

    def _merge_all(self, line: np.ndarray, starts: np.ndarray, sizes: np.ndarray, out: np.ndarray) -> None:
        """As ``merge`` for many pieces side by side: each step merges one pair in every piece."""
        columns = np.arange(sizes.max(initial=0))
        inside = columns < sizes[:, None]
        slots = starts[:, None] + columns
        tokens = np.where(inside, self.byte_ids[line[np.where(inside, slots, 0)]], -1)
        ranks, made = self._pairs(tokens[:, :-1], tokens[:, 1:])
        ranks[~inside[:, 1:]] = _NEVER + 1
        open_ = np.arange(len(starts))
        while len(open_) and ranks.shape[1]:
            row, best = np.arange(len(open_)), ranks.argmin(axis=1)
            ended = ranks[row, best] > _NEVER
            if ended.any():
                done = open_[ended]
                out[slots[done][inside[done]]] = tokens[ended][inside[done]]
                open_, tokens, ranks, made, best = (x[~ended] for x in (open_, tokens, ranks, made, best))
                row = np.arange(len(open_))
            tokens[row, best] = made[row, best]
            shift = columns + (columns > best[:, None])
            tokens = np.concatenate([tokens, np.full((len(row), 1), -1)], axis=1)[row[:, None], shift]
            shift = columns[:-1] + (columns[:-1] >= best[:, None])
            ranks = np.concatenate([ranks, np.full((len(row), 1), _NEVER + 1)], axis=1)[row[:, None], shift]
            made = np.concatenate([made, np.full((len(row), 1), -1)], axis=1)[row[:, None], shift]
            for left in (best - 1, best):
                at = np.flatnonzero((left >= 0) & (left < ranks.shape[1]))
                at = at[tokens[at, left[at] + 1] >= 0]
                place = at, left[at]
                ranks[place], made[place] = self._pairs(tokens[place], tokens[at, left[at] + 1])

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces together and keep their tokens."""
        raw = [p.encode("utf-8", "replace") for p in pieces]
        line = np.frombuffer(b"".join(raw), np.uint8)
        self.known_bytes += len(line)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        out = np.full(len(line), -1, np.int64)  # a piece's tokens in order, in as many places as it has bytes

        short = sizes <= _SHORT
        self._propose_all(line, starts[short], ends[short], out)
        for i in np.flatnonzero(~short).tolist():
            self._put(out, starts[i], ends[i], self._propose(raw[i]))

        used = np.flatnonzero(out >= 0)
        flat, owner = out[used], np.repeat(np.arange(len(raw)), sizes)[used]
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.unique(owner[pair[~self.compatible(flat[pair], flat[pair + 1])]])
        for i in wrong[~short[wrong]].tolist():
            self._put(out, starts[i], ends[i], self.merge(raw[i]))
        wrong = wrong[short[wrong]]
        wrong = wrong[np.argsort(sizes[wrong], kind="stable")]
        for first in range(0, len(wrong), _WORDS_AT_ONCE):
            some = wrong[first : first + _WORDS_AT_ONCE]
            self._merge_all(line, starts[some], sizes[some], out)

        counts = np.diff(np.concatenate([[0], np.cumsum(out >= 0)])[np.concatenate([[0], ends])])
        self.starts = np.concatenate([self.starts, len(self.tokens) + np.cumsum(counts) - counts])
        self.counts, self.tokens = np.concatenate([self.counts, counts]), np.concatenate([self.tokens, out[out >= 0]])

    @staticmethod
    def _put(out: np.ndarray, start: int, end: int, tokens: list[int]) -> None:
        out[start:end] = -1
        out[start : start + len(tokens)] = tokens

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Token ids of every text, in order."""
        waiting, chars = [], 0
        for text in texts:
            waiting.append(text)
            chars += len(text)
            if chars >= _CHARS_AT_ONCE:
                yield from self._encode(waiting)
                waiting, chars = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if len(self.index) > _KNOWN_PIECES or self.known_bytes > _KNOWN_BYTES:
            self._forget()
        known, look_up = len(self.index), self.index.__getitem__
        places = [
            [np.array([-1 - self.special[part]]) if i % 2 else np.fromiter(map(look_up, _split(part)), np.int64)
             for i, part in enumerate(self.split_special.split(text) if self.split_special else [text])]
            for text in texts
        ]
        if len(self.index) > known:
            self._learn(list(islice(self.index, known, None)))
        for parts in places:
            runs = [-1 - p if i % 2 else _gather(self.tokens, self.starts[p], self.counts[p]) for i, p in enumerate(parts)]
            yield (runs[0] if len(runs) == 1 else np.concatenate(runs)).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the tokens' bytes; bytes that are not UTF-8 become U+FFFD."""
        return _gather(self.all_bytes, self.offsets[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


def _split(text: str) -> list[str]:
    return (ASCII_PIECES if text.isascii() else PIECES).findall(text)


def _gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + count]``, one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=2)
def codec_of(vocabulary: str) -> BytePairCodec:
    """The codec of a vocabulary's JSON text, built once per Python process."""
    return BytePairCodec(vocabulary)


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in smaller pieces, so that few results wait in memory at a time."""
    for batch in batches:
        for first in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.iloc[first : first + _ROWS_AT_ONCE]


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every whole text; a null text is taken as empty and has no tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in _parts(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "token_ids": list(codec.encode(batch["text"]))})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(encode, "doc_id long, token_ids array<int>")


def decode_documents(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` with the ``text`` they stand for; null ids give an empty text."""
    vocabulary = tokens.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in _parts(batches):
            texts = [codec.decode(np.asarray(ids, np.int64)) for ids in batch["token_ids"]]
            yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), text=texts)

    rows = tokens.select(F.col("doc_id").cast("long"), F.coalesce("token_ids", F.array().cast("array<int>")).alias("token_ids"))
    return rows.mapInPandas(decode, "doc_id long, token_ids array<int>, text string")


def round_trip_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encode_documents`` and ``decode_documents`` in one step: ``doc_id``, ``token_ids`` and the ``text`` they stand for.

    A task then runs one Python process with one vocabulary instead of two.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = codec_of(vocabulary.value)
        for batch in _parts(batches):
            ids = list(codec.encode(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "token_ids": ids, "text": list(map(codec.decode, ids))})

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(convert, "doc_id long, token_ids array<int>, text string")
