"""Byte-level BPE in linear time: longest matches first, backed by which tokens can be neighbours."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from foilwatch.llm.common import kept
from foilwatch.llm.rank_files import SPLIT_PATTERN, read_ranks

#: White space as Unicode has it, which is what the vocabularies' split pattern means by \s.
_BLANK = r"\t-\r \x85\xa0  -     　"
#: Parts of texts after which a Python worker forgets those that it has not met since the last time, pairs
#: of tokens that it remembers, and the parts' greatest length.
REMEMBERED, PAIRS, SHORT = 100_000, 400_000, 40
#: Rows that are encoded or decoded at once.
TOGETHER = 256


class ByteBpe(dict):
    """Encodes parts of texts (str) to their token ids, packed as little-endian 32-bit integers. As a
    mapping it remembers the short parts that it has encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.older: dict[str, bytes] = {}
        self.neighbours: dict[int, bool] = {}
        # Tokens that merges lead to, from the single byte at the token's left or right edge up to itself.
        self.left_edge: dict[int, list[int]] = {}
        self.right_edge: dict[int, list[int]] = {}
        self.matches = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items(), key=lambda x: (len(x[1]) > 1, x[0])):
            if self._built_by_merges(rank, token):
                self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()

    def _built_by_merges(self, rank: int, token: bytes) -> bool:
        if len(token) == 1:
            self.left_edge[rank] = self.right_edge[rank] = [rank]
            return True
        for at in range(1, len(token)):
            left, right = self.ranks.get(token[:at]), self.ranks.get(token[at:])
            if left in self.left_edge and right in self.left_edge and self._stay_apart(left, right, whole=True):
                self.left_edge[rank] = [*self.left_edge[left], rank]
                self.right_edge[rank] = [*self.right_edge[right], rank]
                return True
        return False

    def _stay_apart(self, left: int, right: int, whole: bool = False) -> bool:
        """Whether merges build both tokens side by side, and none joins what lies at their border before.
        `whole` leaves out a merge of the two finished tokens."""
        ups, downs = self.right_edge[left], self.left_edge[right]
        i = j = 0
        while True:
            next_left = ups[i + 1] if i + 1 < len(ups) else float("inf")
            next_right = downs[j + 1] if j + 1 < len(downs) else float("inf")
            done = next_left == next_right == float("inf")
            if done and whole:
                return True
            joined = self.ranks.get(self.tokens[ups[i]] + self.tokens[downs[j]])
            # Lower ranks merge first, and of equal ones the leftmost.
            if joined is not None and joined < next_left and joined <= next_right:
                return False
            if done:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def _can_follow(self, left: int, right: int) -> bool:
        if len(self.neighbours) >= PAIRS:
            self.neighbours.clear()
        known = self.neighbours[left << 32 | right] = self._stay_apart(left, right)
        return known

    def encode(self, part: bytes) -> list[int]:
        """The tokens that merging by rank gives. They are the only row of tokens over these bytes in
        which all neighbours are compatible, so each end that leads nowhere is tried once."""
        if part in self.ranks:
            return [self.ranks[part]]
        fits: list[list[tuple[int, int]]] = [[] for _ in range(len(part) + 1)]
        for last, match in self.matches.iter(part.decode("latin-1")):
            fits[last + 1 - match[1]].append(match)
        ids: list[int] = []
        begins: list[int] = []
        dead = bytearray(len(part) + 1)
        known = self.neighbours.get
        at = 0
        while at < len(part):
            # A place is left for good once its matches are used up, so they can be taken off the list.
            while fits[at]:
                token, size = fits[at].pop()
                if dead[at + size]:
                    continue
                if not ids:
                    break
                follows = known(ids[-1] << 32 | token)
                if follows or (follows is None and self._can_follow(ids[-1], token)):
                    break
            else:
                dead[at] = 1
                ids.pop()
                at = begins.pop()
                continue
            ids.append(token)
            begins.append(at)
            at += size
        return ids

    def __missing__(self, part: str) -> bytes:
        packed = self.older.pop(part, None)
        if packed is None:
            packed = b"".join(map(self.packed.__getitem__, self.encode(part.encode("utf-8"))))
        if len(part) <= SHORT:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[part] = packed
        return packed


def tokenizer(path: str) -> ByteBpe:
    return kept(("byte-level BPE", path), lambda: ByteBpe(read_ranks(path)))


@cache
def _parts() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN.replace(r"[^\s", rf"[^{_BLANK}").replace(r"\s", f"[{_BLANK}]").replace(r"\S", f"[^{_BLANK}]"))


def _mapped(rows: DataFrame, worker: Callable[[], Callable[[object], bytes]], given: str, made: str) -> DataFrame:
    """`rows` with the binary column `made` in place of `given`. A few rows at a time are turned, so
    that memory holds no more than these and a batch of the input."""
    schema = rows.drop(given, made).schema.add(made, "binary")
    others = schema.names[:-1]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = worker()
        for batch in batches:
            for first in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(first, TOGETHER)
                values = pa.array([function(x.as_py()) for x in part[given]], pa.binary())
                yield pa.RecordBatch.from_arrays([*(part[x] for x in others), values], schema.names)

    return rows.mapInArrow(turn, schema)


def tokenized(documents: DataFrame, rank_file: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """The documents with token ids in place of their text: packed little-endian unsigned 32-bit
    integers, without special tokens. Rows and other columns stay, but for one that is named like the
    ids. A null or empty text has no tokens, and an empty value."""

    def encoder() -> Callable[[str | None], bytes]:
        tokens, split = tokenizer(rank_file), _parts()
        return lambda text: b"".join(map(tokens.__getitem__, split.findall(text or "")))

    return _mapped(documents, encoder, text_column, ids_column)


def detokenized(encoded: DataFrame, rank_file: str, ids_column: str = "token_ids", bytes_column: str = "bytes") -> DataFrame:
    """The rows of `encoded` with the bytes that their packed token ids stand for in place of the ids."""

    def decoder() -> Callable[[bytes | None], bytes]:
        tokens = {rank: token for token, rank in read_ranks(rank_file).items()}
        return lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    return _mapped(encoded, decoder, ids_column, bytes_column)
