"""Token ids in compressed files that can be read from any place.

Documents are encoded in order of their id and stored in blocks. Each block
has a grammar of its own: pairs of ids that stand together often are replaced
by a new symbol, again and again (Re-Pair; Larsson and Moffat, 1999). The
rules are stored with the number of ids that each symbol stands for, so any
range of a block is decoded without the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gigbook.llm.batches import in_small_batches
from gigbook.llm.byte_bpe import Kept, cut_words
from gigbook.plans.tables import table_path
from gigbook.session import fresh_work_dir

TOKENIZER = "byte_bpe_50k.json"
END = 0  # closes every document
BLOCK_IDS = 1 << 20
SYMBOLS = 1 << 16  # a block's ids and rules together, so that a symbol takes two bytes
KEPT_BYTES = 200_000_000  # of encoded words in a worker
ENTRY_BYTES = 150  # that Python takes for each
LEAST_TIMES = 5  # a rule takes eight bytes, and each place where it is used saves two
SCHEMA = "first_doc bigint, doc_ids array<bigint>, ends array<bigint>, n_ids bigint, base int, rules binary, lengths binary, symbols binary"


class BatchCoder:
    """Encodes texts with the tokenizers library, each different word once.

    The words of a batch that aren't known yet are encoded in one call.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.known: tuple[dict[str, bytes], dict[str, bytes]] = {}, {}  # first words of texts, and words after a space
        self.kept = 0

    def learn(self, words: list[str], before: str, known: dict[str, bytes]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast([before + w for w in words], add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
            self.kept += len(word) + len(known[word]) + ENTRY_BYTES

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, and the end id."""
        if self.kept > KEPT_BYTES:
            self.kept = 0
            for known in self.known:
                known.clear()
        first, later = self.known
        cut = [cut_words(text) for text in texts]
        self.learn([w for w in {words[0] for words in cut} if w not in first], "", first)
        self.learn([w for w in set(chain.from_iterable(islice(words, 1, None) for words in cut)) if w not in later], " ", later)
        end = END.to_bytes(4, "little")
        return [np.frombuffer(b"".join([first[words[0]], *map(later.__getitem__, islice(words, 1, None)), end]), "<u4") for words in cut]


@lru_cache(maxsize=1)
def batch_coder(model: str) -> BatchCoder:
    """One encoder for each worker, which keeps its words from batch to batch."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses a task for each core
    return BatchCoder(model)


def encode(text: str, model: str) -> np.ndarray:
    """The ids of a text, and the end id."""
    return batch_coder(model).encode([text])[0]


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rules, lengths, symbols)``: rule ``i`` has the two symbols, and length ``i`` the number of ids, that ``base + i`` stands for."""
    rules: list[np.ndarray] = []
    size = np.ones(base, np.uint32)
    free = SYMBOLS - base
    while free:
        codes = ids[:-1] * np.uint32(SYMBOLS) + ids[1:]
        pairs, times = np.unique(codes, return_counts=True)
        often = np.flatnonzero(times >= LEAST_TIMES)
        often = np.sort(often[np.argsort(-times[often], kind="stable")][:min(free, max(1, free // 2))])
        if not len(often):
            break
        chosen = pairs[often]
        place = np.minimum(np.searchsorted(chosen, codes), len(chosen) - 1)
        hits = np.flatnonzero(chosen[place] == codes)
        # Of hits that overlap, every other one is taken, from the left.
        new_run = np.diff(hits, prepend=-2) > 1
        run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - run_start) % 2 == 0]
        ids = ids.copy()
        ids[hits] = len(size) + place[hits]
        keep = np.ones(len(ids), bool)
        keep[hits + 1] = False
        ids = ids[keep]
        rules.append(np.stack([chosen // SYMBOLS, chosen % SYMBOLS], axis=1))
        size = np.concatenate([size, size[rules[-1]].sum(axis=1, dtype=np.uint32)])
        free -= len(chosen)
    return np.concatenate([np.zeros((0, 2), np.uint32), *rules]).astype(np.uint16), size[base:], ids.astype(np.uint16)


class Reader:
    """Decodes a block's symbols, all or a range. The stored lengths tell which symbols a range needs; only their rules are followed."""

    def __init__(self, base: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray) -> None:
        self.base, self.rules, self.symbols = base, rules.tolist(), symbols
        self.ends = np.cumsum(np.concatenate([np.ones(base, np.int64), lengths])[symbols])
        self.known = Kept(self.expand, SYMBOLS)

    def expand(self, symbol: int) -> bytes:
        """The ids that a symbol stands for, four bytes each."""
        return symbol.to_bytes(4, "little") if symbol < self.base \
            else b"".join([self.known[part] for part in self.rules[symbol - self.base]])

    def read(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to before ``end``."""
        first, last = np.searchsorted(self.ends, [start, end - 1], "right")
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, self.symbols[first:last + 1].tolist())), "<u4")
        done = int(self.ends[first - 1]) if first else 0
        return ids[start - done:end - done]


def write_token_files(docs: DataFrame, path: str, model: str) -> None:
    """Encode every text, null ones as empty, and write all ids to ``path`` in ascending order of ``doc_id``.

    Rows without an id come first. ``model`` is the tokenizer's file, as text.
    """

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, parts, size = [], [], 0
        coder = batch_coder(model)
        base = coder.size

        def block() -> pd.DataFrame:
            ids = np.concatenate(parts)
            packed = [part.tobytes() for part in compress(ids, base)]
            row = (names[0], names, np.cumsum([len(p) for p in parts]), len(ids), base, *packed)
            return pd.DataFrame([row], columns=["first_doc", "doc_ids", "ends", "n_ids", "base", "rules", "lengths", "symbols"])

        for batch in batches:
            for doc, ids in zip(batch["doc"], coder.encode(batch["text"].tolist())):
                names.append(doc)
                parts.append(ids)
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield block()
                    names, parts, size = [], [], 0
        if parts:
            yield block()

    rows = in_small_batches(docs).select(F.coalesce("doc_id", F.lit(FIRST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    rows.repartitionByRange("doc").sortWithinPartitions("doc", F.xxhash64("text")) \
        .mapInPandas(store, SCHEMA).write.option("compression", "zstd").parquet(path)


FIRST = -(1 << 63)  # stands for a null id


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, decoded from the files."""
    blocks = spark.read.schema(SCHEMA).parquet(path) \
        .withColumns({"file": F.col("_metadata.file_name"), "row": F.col("_metadata.row_index")})
    # One short row for each block of a million ids.
    before = Window.orderBy("first_doc", "file", "row").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("file", "row", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("offset"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                reader = Reader(b.base, np.frombuffer(b.rules, np.uint16).reshape(-1, 2),
                                np.frombuffer(b.lengths, np.uint32), np.frombuffer(b.symbols, np.uint16))
                starts = np.concatenate([[0], b.ends[:-1]])
                sums = [zlib.crc32(reader.read(s, e)) for s, e in zip(starts.tolist(), b.ends.tolist())]
                yield pd.DataFrame({"doc": b.doc_ids, "at": starts, "n_tokens": b.ends - starts, "ids_crc32": sums,
                                    "file": b.file, "row": b.row})

    return blocks.select("file", "row", "doc_ids", "ends", "base", "rules", "lengths", "symbols") \
        .mapInPandas(load, "doc bigint, at bigint, n_tokens bigint, ids_crc32 bigint, file string, row bigint") \
        .join(offsets, ["file", "row"]) \
        .select(F.expr(f"nullif(doc, {FIRST})").alias("doc_id"), (F.col("offset") + F.col("at")).alias("start"),
                "n_tokens", "ids_crc32")


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def token_files_at(spark: SparkSession, folder: str) -> DataFrame:
    path = fresh_work_dir(spark, "tokens")
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path, tokenizer_file())
    return read_token_files(spark, path)
