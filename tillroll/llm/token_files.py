"""Token ids in binary files from which single documents can be read.

A file holds the documents of one range of the order they are written in, by doc_id or in
training order:

    one zstandard frame per document: its token ids, 32-bit little-endian
    one skippable frame: the doc_ids, 64-bit little-endian (-2**63 for null)
    one skippable frame: the seek table of zstandard's seekable format, with each
    frame's two sizes and a checksum (low 32 bits of XXH64 of its content)

Common zstandard tools can thus decompress a file, and a reader who wants some
documents fetches the two tables and only those documents' frames. The table of files
names what committed tasks wrote; files of lost or repeated attempts are ignored.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.token_counts import byte_characters

SEEK_TABLE, DOC_IDS = 0x184D2A5E, 0x184D2A50
SEEKABLE = 0x8F92EAB1
CHECKSUMS = 0x80
NULL_ID = -(2**63)
WORDS_KEPT = 800_000
FLUSH_BYTES = 4 << 20
_FILES = "part long, file string, documents long, tokens long"


class WordEncoder:
    """Token ids of texts for tokenizers that split at white space and drop it.

    A word then has the same ids wherever it stands, so each is encoded once and kept, up to
    WORDS_KEPT words at a time. Its ids come from the library's normalizer and model; a file with
    another way to split is refused. Words with other than Latin letters take the library's whole path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        split, bytes_ = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"]
        if (split["behavior"], split["invert"], bytes_["use_regex"], bytes_["add_prefix_space"]) != ("Removed", True, False, False):
            raise ValueError(f"{path} doesn't drop what is between words")
        self.pieces = regex.compile(split["pattern"]["Regex"])
        self.special = re.compile(b"|".join(re.escape(x.content.encode()) for x in self.tokenizer.get_added_tokens_decoder().values()) or b"(?!)")
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        plain = bytes(range(33, 127)).decode()
        self.lowers = self.normalizer.normalize_str(plain) == plain.lower()
        self.latin = re.compile("[!-~\u00a1-\u024f]+")
        self.characters = dict(enumerate(byte_characters()))
        self.words: dict[bytes, bytes] = {}
        self.known: dict[str, bytes] = {}

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > WORDS_KEPT:
                self.words.clear()
            for word in words:
                if word not in self.words:
                    self.words[word] = self._encode_word(word)
            return b"".join(map(self.words.__getitem__, words))

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = text.isascii() and text.isprintable()
        if self.special.search(word) or not plain and not self.latin.fullmatch(text):
            return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        text = text.lower() if plain and self.lowers else self.normalizer.normalize_str(text)
        if text.isalpha():
            return self._encode_piece(text)
        if text[-1:] in {".", ","} and text[:-1].isalpha():
            return self._encode_piece(text[:-1]) + self._encode_piece(text[-1])
        return b"".join(map(self._encode_piece, self.pieces.findall(text)))

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.known.get(piece)
        if ids is None:
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
            ids = self.known[piece] = self._packed([t.id for t in self.model.tokenize(symbols)])
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, order: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """Encode every whole text, append `end_id`, write the files and return the table of files.

    `docs` has doc_id and text; null text counts as empty. `folder` is a new folder in a
    file system that all executors reach. `tokenizer` is the path of a tokenizers file that
    drops white space. `order` names the columns that documents are sorted by, over all files.
    Rows that repeat a doc_id are all written, by default in order of their text; a null
    doc_id comes first. An empty table gives an empty table of files.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer), struct.pack("<I", end_id)
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)
        store, path = fs.FileSystem.from_uri(folder)
        part, out, held = TaskContext.get().partitionId(), None, []
        table, ids, tokens = [], [], 0
        name = f"part-{part:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for doc_id, text in zip(batch.column(0).to_pylist(), texts, strict=True):
                content = encoder.encode(text.as_py() or b"") + end
                frame = compressor.compress(content)
                table.append(struct.pack("<III", len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
                ids.append(NULL_ID if doc_id is None else doc_id)
                tokens += len(content) // 4
                held.append(frame)
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                if len(held) >= 1000 or len(frame) > FLUSH_BYTES:
                    out.write(b"".join(held))
                    held.clear()
        if out is None:
            return
        index = _skippable(DOC_IDS, np.array(ids, "<i8").tobytes())
        table.append(struct.pack("<III", len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        footer = struct.pack("<IBI", len(table), CHECKSUMS, SEEKABLE)
        out.write(b"".join(held) + index + _skippable(SEEK_TABLE, b"".join(table) + footer))
        out.close()
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": len(ids), "tokens": tokens}])

    others = [name for name in order if name not in ("doc_id", "text")]
    ordered = docs.select(F.col("doc_id").cast("long"), "text", *others).repartitionByRange(order[0]).sortWithinPartitions(*order)
    ordered.select("doc_id", "text").mapInArrow(write, _FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.schema(_FILES).parquet(f"{folder}/files")


class TokenFile:
    """One token file, opened for reading."""

    def __init__(self, folder: str, name: str):
        store, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        self.name, self.source = name, store.open_input_file(path)
        size = self.source.size()
        frames, flags, magic = struct.unpack("<IBI", self.source.read_at(9, size - 9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{name} has no seek table with checksums")
        table = np.frombuffer(self.source.read_at(12 * frames, size - 9 - 12 * frames), "<u4").reshape(-1, 3)
        self.sizes, self.checks = table[:-1, 0].astype(np.int64), table[:-1, 2]
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self.first_tokens = np.concatenate([[0], np.cumsum(table[:-1, 1].astype(np.int64) // 4)])
        self.doc_ids = np.frombuffer(self.source.read_at(int(table[-1, 0]) - 8, int(self.starts[-1]) + 8), "<i8")
        self.decompressor = zstandard.ZstdDecompressor()

    def documents(self, places: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """(place, ids) of the documents at ascending places; neighbours are fetched together."""
        a = 0
        while a < len(places):
            b = a + 1
            while b < len(places) and places[b] == places[b - 1] + 1 and self.starts[places[b] + 1] - self.starts[places[a]] < FLUSH_BYTES:
                b += 1
            begin = int(self.starts[places[a]])
            block = self.source.read_at(int(self.starts[places[b - 1] + 1]) - begin, begin)
            for place in places[a:b].tolist():
                at = int(self.starts[place]) - begin
                content = self.decompressor.decompress(block[at : at + int(self.sizes[place])])
                if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.checks[place]:
                    raise ValueError(f"{self.name}: checksum of document {self.doc_ids[place]} differs")
                yield place, content
            a = b


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files in the order they were written in: doc_id, start, ids.

    start counts the ids of all documents before this one, and ids holds the 32-bit
    little-endian token ids. With `doc_ids` (a short list), only those documents'
    frames are fetched and decompressed. A damaged document raises an error.
    """
    files = spark.read.schema(_FILES).parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                places = np.arange(len(file.doc_ids)) if wanted is None else np.flatnonzero(np.isin(file.doc_ids, wanted))
                rows, held = [], 0
                for place, content in file.documents(places):
                    doc_id = int(file.doc_ids[place])
                    rows.append((None if doc_id == NULL_ID else doc_id, row["start"] + int(file.first_tokens[place]), content))
                    held += len(content)
                    if held > FLUSH_BYTES:
                        yield _documents(rows)
                        rows, held = [], 0
                yield _documents(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()), strict=True)], ["doc_id", "start", "ids"])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each written document: doc_id, start, n_tokens, ids_crc32."""
    tokens = read_token_files(spark, folder)
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
