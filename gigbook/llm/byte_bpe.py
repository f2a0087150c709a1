"""Byte-level BPE by a table of last tokens.

Every prefix of a piece of text has one encoding, and so one last token. A
token can end a prefix if it follows the last token of what comes before it
without the two merging on the way. The table of last tokens is thus filled
from left to right, read backwards for the ids, and stays right for all
prefixes before a change: appending or editing only fills the rest anew.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path

# How the vocabulary's tokenizer cuts a text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
NEVER = 1 << 60
KEPT_WORDS = 100_000  # encoded words that a worker remembers, beside as many older ones
KEPT_PIECES = 20_000  # and pieces of words
KEPT_PAIRS = 250_000
DTYPE = np.dtype("<u4")


class Kept(dict):
    """Remembers what ``find`` gives for ``most`` keys and up to as many older ones; those not asked for in a while are forgotten."""

    def __init__(self, find: Callable, most: int) -> None:
        super().__init__()
        self.find, self.most, self.older = find, most, {}

    def __missing__(self, key):
        found = self.older.pop(key, None)
        if found is None:
            found = self.find(key)
        if len(self) >= self.most:
            self.older = self.copy()
            self.clear()
        self[key] = found
        return found


class PrefixTable:
    """Encodes pieces of bytes with a vocabulary of ``bytes: rank``."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # A trie of the tokens read backwards: byte -> [what may stand before it, the token that starts here].
        self.endings: dict[int, list] = {}
        for token, rank in ranks.items():
            below, node = self.endings, None
            for byte in reversed(token):
                node = below.setdefault(byte, [{}, None])
                below = node[0]
            node[1] = rank
        self.edges: dict[int, tuple[list[int], list[int]] | None] = {}
        self.fits = Kept(lambda pair: self.follows(*pair), KEPT_PAIRS)

    def edge_tokens(self, token: int) -> tuple[list[int], list[int]] | None:
        """The tokens that begin and that end ``token`` while it is merged, shortest first; None if merging never makes it."""
        if token not in self.edges:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            first, last = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if at == 0:
                    first.append(rank)
                if at == len(parts) - 1:
                    last.append(rank)
            self.edges[token] = (first, last) if len(parts) == 1 else None
        return self.edges[token]

    def follows(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right``, side by side, are merged separately to the end."""
        if self.edge_tokens(left) is None or self.edge_tokens(right) is None:
            return False
        ends, starts = self.edge_tokens(left)[1], self.edge_tokens(right)[0]
        i = j = 0
        while True:
            across = self.ranks.get(self.tokens[ends[i]] + self.tokens[starts[j]], NEVER)
            grow_left = ends[i + 1] if i + 1 < len(ends) else NEVER
            grow_right = starts[j + 1] if j + 1 < len(starts) else NEVER
            # The lowest rank merges first, and of equal ranks the leftmost.
            if across < grow_left and across <= grow_right and across != NEVER:
                return False
            if grow_left == grow_right == NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def fill(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data``. ``last`` has those already known, for as many first bytes."""
        last = [] if last is None else last
        fits = self.fits
        for end in range(len(last), len(data)):
            below = self.endings
            for start in range(end, -1, -1):
                node = below.get(data[start])
                if node is None:
                    raise ValueError("the vocabulary lacks a byte")
                below, token = node
                if token is None:
                    continue
                if start == 0:
                    found = self.edge_tokens(token) is not None
                else:
                    found = fits[last[start - 1], token]
                if found:
                    last.append(token)
                    break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The ids of the whole piece, from its table."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def replace(self, data: bytes, last: list[int], start: int, end: int, new: bytes) -> tuple[bytes, list[int]]:
        """The piece and its table after bytes ``start`` to ``end`` became ``new``; what comes before isn't encoded again."""
        data = data[:start] + new + data[end:]
        return data, self.fill(data, last[:start])

    def encode(self, piece: bytes) -> list[int]:
        token = self.ranks.get(piece)
        return [token] if token is not None else self.read(self.fill(piece))


class WordCoder:
    """Encodes texts to ids, four bytes each, with ``encode_piece`` for a single piece of ``PATTERN``.

    Frequent words are looked up whole. Others are cut into their pieces, so
    that a word is not encoded anew for each mark that stands beside it.
    """

    def __init__(self, encode_piece: Callable[[str], bytes]) -> None:
        pieces, split = Kept(encode_piece, KEPT_PIECES), regex.compile(PATTERN).findall
        self.first = Kept(lambda word: b"".join([pieces[p] for p in split(word)]), KEPT_WORDS)
        self.later = Kept(lambda word: b"".join([pieces[p] for p in split(" " + word)]), KEPT_WORDS)

    def encode(self, text: str) -> bytes:
        first, *later = cut_words(text)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


def cut_words(text: str) -> list[str]:
    """The text cut at, and without, each space before a character that isn't white space.

    No piece of ``PATTERN`` reaches across such a space, so words can be encoded separately.
    """
    return text.split(" ") if regular(text) else BEFORE_WORD.split(text)


BEFORE_WORD = regex.compile(r" (?=\S)")
ODD_SPACE = regex.compile(r" (?:\s|$)")


def regular(text: str) -> bool:
    """Whether every space is followed by a character that isn't white space."""
    return ODD_SPACE.search(text) is None


class Coder:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.table = PrefixTable(ranks)
        self.words = WordCoder(lambda piece: np.array(self.table.encode(piece.encode()), DTYPE).tobytes())

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(self.words.encode(text), DTYPE)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.table.tokens.__getitem__, ids.tolist()))


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary in a file with a token in base64 and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def coder(data: bytes) -> Coder:
    """One coder for each worker, which keeps its words from batch to batch."""
    return Coder(read_ranks(data))


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


def encoded(text: Column, data: bytes) -> Column:
    """The ids of a text, an array of ints; empty for a null text."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        use = coder(data)
        return pd.Series([use.encode(t or "").view("<i4") for t in texts], dtype=object)

    return encode(text)


def decoded(ids: Column, data: bytes) -> Column:
    """The bytes that an array of ids stands for."""

    @F.pandas_udf("binary")
    def decode(arrays: pd.Series) -> pd.Series:
        use = coder(data)
        return pd.Series([b"" if a is None else use.decode(a) for a in arrays], dtype=object)

    return decode(ids)


def digest_tokens(docs: DataFrame, data: bytes) -> DataFrame:
    """``doc_id``, the number of ids, and SHA-256 digests of the ids and of the text decoded from them.

    The digests are taken where the text is encoded, so only they leave the worker.
    """

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(texts: pd.Series) -> pd.DataFrame:
        use, rows = coder(data), []
        for text in texts:
            ids = use.encode(text or "")
            rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(use.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return in_small_batches(docs).select("doc_id", digest("text").alias("_digest")).select("doc_id", "_digest.*")


def digest_tokens_at(spark: SparkSession, folder: str) -> DataFrame:
    return digest_tokens(spark.read.parquet(table_path(folder, "documents")), vocabulary())
