"""Which hashes of a table occur more than once, found by exchanging compressed lists.

Each partition sends its distinct hashes to their owners as sorted, Golomb-coded
lists. An owner answers every list with a bitmap of the hashes that also came from
elsewhere (or that their sender holds more than once). A partition then reads its own
answers from the shared checkpoint folder while it scans its rows again.

A hash is cut to SPARE_BITS more bits than it takes to number all of them. It travels as
about 3 bytes, and at most once per partition however often it occurs. The answer never
misses a repeated hash. It names one in a thousand single ones by chance, so callers check
what is named.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillroll.plans.storage import scratch_path

SPARE_BITS = 10
HASHES_PER_OWNER = 4_000_000


def encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of ascending distinct numbers: unary quotients, then remainders."""
    gaps = np.diff(values, prepend=values[:1])
    width = max(0, int(np.log2(max(1.0, 0.7 * float(gaps.mean())))))
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, np.uint8)
    unary[ends] = 1
    rest = (gaps[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    return struct.pack("<IBQ", len(values), width, int(values[0])) + np.packbits(rest).tobytes() + np.packbits(unary).tobytes()


def decode(code: bytes) -> np.ndarray:
    count, width, first = struct.unpack_from("<IBQ", code)
    bits = np.frombuffer(code, np.uint8, offset=13)
    used = (count * width + 7) // 8
    rest = np.unpackbits(bits[:used], count=count * width).reshape(count, width)
    gaps = np.zeros(count, np.uint64)
    for i in range(width):
        gaps |= rest[:, i].astype(np.uint64) << np.uint64(i)
    ends = np.flatnonzero(np.unpackbits(bits[used:]))[:count]
    gaps += np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1) << np.uint64(width)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(first)


@dataclass(frozen=True)
class Answers:
    """The owners' answers, in a shared folder with one part per sender."""

    folder: str
    bits: int

    def of_this_partition(self) -> Repeated:
        store, path = fs.FileSystem.from_uri(f"{self.folder}/sender={TaskContext.get().partitionId()}")
        if store.get_file_info(path).type == fs.FileType.NotFound:
            return Repeated(np.zeros(0, np.uint64), np.zeros(0, bool), self.bits)
        table = ds.dataset(path, filesystem=store, format="parquet").to_table(columns=["codes", "repeated"])
        lists = [decode(x) for x in table["codes"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)) for x, v in zip(table["repeated"].to_pylist(), lists, strict=True)]
        values = np.concatenate(lists)
        order = np.argsort(values)
        return Repeated(values[order], np.concatenate(flags)[order].astype(bool), self.bits)


@dataclass(frozen=True)
class Repeated:
    values: np.ndarray
    flags: np.ndarray
    bits: int

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may occur more than once. One that was never sent counts as repeated,

        so a table that is dealt out differently on its second scan costs time, not results.
        """
        if not len(self.values):
            return np.ones(len(hashes), bool)
        values = hashes >> np.uint64(64 - self.bits)
        at = np.minimum(np.searchsorted(self.values, values), len(self.values) - 1)
        return self.flags[at] | (self.values[at] != values)


def exchange(table: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]], expected: int) -> Answers:
    """Find the repeated hashes among all that `hashes_of` gives for the batches of a table.

    `expected` is a rough number of hashes. It decides how long they are and how many owners
    share the work, not what is found.
    """
    spark = table.sparkSession
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), expected // HASHES_PER_OWNER)

    bits = min(64, max(32, int(expected).bit_length() + SPARE_BITS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [x >> np.uint64(64 - bits) for batch in batches for x in hashes_of(batch)]
        if not sum(map(len, parts)):
            return
        joint = np.concatenate(parts)
        parts.clear()
        values, counts = np.unique(joint, return_counts=True)
        del joint
        owner = (values >> np.uint64(bits - 30)) * np.uint64(owners) >> np.uint64(30)
        first = np.flatnonzero(np.diff(owner, prepend=owner[:1] + np.uint64(1)))
        for a, b in zip(first, [*first[1:], len(values)], strict=True):
            yield pa.RecordBatch.from_pylist(
                [{"sender": TaskContext.get().partitionId(), "owner": int(owner[a]), "codes": encode(values[a:b]), "repeated": np.packbits(counts[a:b] > 1).tobytes()}],
                pa.schema([("sender", pa.int32()), ("owner", pa.int32()), ("codes", pa.binary()), ("repeated", pa.binary())]),
            )

    def answer(lists: pa.Table) -> pa.Table:
        values = [decode(x) for x in lists["codes"].to_pylist()]
        flags = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(v)) for x, v in zip(lists["repeated"].to_pylist(), values, strict=True)]
        joint = np.sort(np.concatenate([*values, *(v[f > 0] for v, f in zip(values, flags, strict=True))]))
        twice = np.unique(joint[1:][joint[1:] == joint[:-1]])
        bitmaps = [np.packbits(np.isin(v, twice, assume_unique=True)).tobytes() for v in values]
        return pa.table({"sender": lists["sender"], "codes": lists["codes"], "repeated": pa.array(bitmaps, pa.binary())})

    folder = scratch_path(spark, "answers")
    sent = table.mapInArrow(send, "sender int, owner int, codes binary, repeated binary")
    answers = sent.groupBy("owner").applyInArrow(answer, "sender int, codes binary, repeated binary")
    answers.repartition("sender").write.partitionBy("sender").parquet(folder)
    return Answers(folder, bits)
