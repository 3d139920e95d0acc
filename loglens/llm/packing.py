"""Best-fit packing of tokenized documents into sequences of fixed length.

The plan is made from the histogram of piece lengths, whose size depends on the
sequence length only: best-fit decreasing over counts deals out slots, each
run of equal slots at once. Every piece then takes the slot that has its rank
among the pieces of its length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.session import checkpoint_root

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BUCKETS = 256
#: Token ids that a task gathers before it hands rows on.
_HELD = 200_000


@lru_cache(maxsize=1)
def byte_level_encoder(vocabulary: bytes) -> tiktoken.Encoding:
    """Encoder for the contents of a byte-level BPE ``tokenizer.json`` whose ids follow its merges.

    Its added tokens keep their own ids. Such a file spells bytes as printable
    characters: those that print in Latin-1 stand for themselves, the others
    take the code points from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spelled = {chr(b): b for b in printable}
    spelled |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    described = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in described.get("added_tokens", ())}
    ranks = {bytes(spelled[c] for c in token): rank
             for token, rank in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for the contents of a byte-level BPE ``tokenizer.json``.

    The expression that splits words gives up on a run of about a million blanks.
    Such a text is left to the slower ``tokenizers``, which knows no such limit.
    """
    encoding = byte_level_encoder(vocabulary)

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            slower = Tokenizer.from_str(vocabulary.decode())
            return np.array(slower.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, id_column: str = "doc_id",
           text: str = "text", with_ids: bool = True) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``length`` ids.

    Returns the id, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and,
    if wanted, ``ids``. A document that fits is one piece; of a longer one, all
    pieces but the first are full. A null or empty text has ``end_id`` only; no
    documents give no pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())

    def as_rows(names: pa.Array, tokenized: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        """Rows for the pieces of some documents, each given by its place in ``names`` and its ids."""
        sizes = [len(ids) for _, ids in tokenized]
        cuts = [np.append(0, np.arange((size - 1) % length + 1, size + 1, length)) for size in sizes]
        counts = [len(cut) - 1 for cut in cuts]
        starts = np.concatenate([cut[:-1] for cut in cuts])
        lengths = np.concatenate([np.diff(cut) for cut in cuts])
        ids = np.concatenate([ids for _, ids in tokenized])
        ends = np.cumsum(lengths)
        columns = [names.take(pa.array(np.repeat([row for row, _ in tokenized], counts))),
                   pa.array(np.concatenate([np.arange(n) for n in counts]), pa.int32()),
                   pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                   pa.array([zlib.crc32(ids[end - size:end]) for end, size in zip(ends, lengths)], pa.int64())]
        if with_ids:
            columns.append(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view("<i4"))))
        return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary.value)
        for batch in batches:
            names, texts = batch.columns
            tokenized, held = [], 0
            for row, body in enumerate(texts):
                ids = np.append(encode(body.as_py() or ""), end_id).astype("<u4")
                tokenized.append((row, ids))
                held += len(ids)
                # Few ids are held at a time, however many texts a batch has.
                if held >= _HELD:
                    yield as_rows(names, tokenized)
                    tokenized, held = [], 0
            if tokenized:
                yield as_rows(names, tokenized)

    kind = docs.schema[id_column].dataType.simpleString()
    fields = [f"id {kind}", "piece int", "start long", "length long", "ids_crc32 long", *(["ids array<int>"] if with_ids else [])]
    return (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(cut, ", ".join(fields))
            .withColumnRenamed("id", id_column))


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts: runs (length, first rank, items per sequence, first sequence, offset).

    Items of one length take the fullest sequences that still hold them. All
    sequences with the same room left are alike, so they are filled together;
    the number of runs depends on ``capacity``, not on the counts.
    """
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    runs, opened = [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        space = size
        while left:
            while space < capacity and not room[space]:
                space += 1
            each = space // size
            if room[space]:
                first, alike = room[space].pop()
            else:
                first, alike = opened, -(-left // each)
                opened += alike
            full = min(alike, left // each)
            used, items = (full, each) if full else (1, left)
            runs.append((size, rank, items, first, capacity - space))
            rank, left = rank + used * items, left - used * items
            if alike > used:
                room[space].append((first + used, alike - used))
            if rest := space - items * size:
                room[rest].append((first, used))
                space = max(size, min(space, rest))
    return runs


def place(size: Column, rank: Column, counts: dict[int, int], capacity: int) -> Column:
    """(sequence_id, offset) of the piece with this length and rank among equally long ones."""
    runs = np.array(plan_slots(counts, capacity), np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    keys = runs[:, 0] * (1 << 50) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def slot(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        sizes, ranks = sizes.to_numpy(np.int64), ranks.to_numpy(np.int64)
        run = runs[np.searchsorted(keys, sizes * (1 << 50) + ranks, side="right") - 1]
        nth = ranks - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + nth // run[:, 2],
                             "offset": run[:, 4] + nth % run[:, 2] * sizes})

    return slot(size, rank)


def pack(cut: DataFrame, length: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``: sequences have no gaps and hold at most ``length`` ids.

    Equal rows each take a slot of their own.
    """
    checkpoint_root(cut.sparkSession)
    # Ranks are counted within buckets of a length, so a very common length is not one window.
    bucket = F.pmod(F.xxhash64(id_column, "piece", F.monotonically_increasing_id()), F.lit(_BUCKETS))
    cut = cut.withColumn("_bucket", bucket).checkpoint()
    sizes = cut.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_n")
    in_bucket = Window.partitionBy("length", "_bucket").orderBy(id_column, "piece", "ids_crc32")
    ranked = (cut.withColumn("_rank", F.row_number().over(in_bucket) - 1)
              .join(sizes.withColumn("_before", before).drop("_n"), ["length", "_bucket"]))
    slot = place(F.col("length"), F.col("_rank") + F.col("_before"), counts, length)
    return ranked.withColumn("_slot", slot).select(
        *(c for c in cut.columns if c != "_bucket"), "_slot.sequence_id", "_slot.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of packed pieces that carry their ``ids``; a group never exceeds one sequence."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
