"""Token ids in seekable compressed files, one independent frame per document.

A file is a valid zstandard stream:

* one frame per document, in ascending order of id, holding its token ids as
  little-endian unsigned 32-bit integers;
* an empty skippable frame after each of them (the writer's record separator);
* a skippable frame with the seek table: for each document its id, the byte
  offset and length of its frame, its number of ids and their CRC-32;
* a fixed footer that tells how long the seek table is.

A reader looks up the seek table and decompresses only the frames it wants.
"""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# An empty skippable frame. It is plain ASCII, so Spark's text writer can put it
# after every record and the file stays a valid zstandard stream.
SEPARATOR = b"P*M\x18\x00\x00\x00\x00"
TABLE_MAGIC = struct.pack("<I", 0x184D2A5E)
FOOTER = struct.Struct("<Q8s")
FOOTER_MAGIC = b"TOKSEEK1"
ENTRY = np.dtype([("has_id", "u1"), ("doc_id", "<i8"), ("offset", "<u8"), ("length", "<u4"), ("n_tokens", "<u4"), ("crc32", "<u4")])

# A worker learns up to this many pieces during a task, and keeps the first of them for
# the next one: frequent words are met early.
CACHED_PIECES = 600_000
LASTING_PIECES = 100_000
LONGEST_CACHED = 64


# Western European letters, perhaps with a full stop or comma after them.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder(dict):
    """Encodes whole texts, keeping the ids of space-separated pieces it has seen.

    Right for tokenizers that never join characters across a space or newline,
    which holds for those that drop white space. Whether a tokenizer also ignores
    case, cuts words from punctuation and hands plain words to its model letter by
    letter (perhaps spelled otherwise, as its bytes) is tried once, and so is whether it
    drops accents; if so, the forms of a word are encoded only once.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        probes = [*PLAIN_LETTERS, "thering", "quickly", "zqxjkv", "çéleñoü"]
        self.folds = all(self._ids(x.upper() + end) == self._ids(x) + self._ids(end) for x in probes if len(x.upper()) == len(x) != 0 and x != "ÿ" for end in ".,")
        bare = {x: unicodedata.normalize("NFD", x)[0] for x in PLAIN_LETTERS if not x.isascii()}
        self.bare = str.maketrans({x: y for x, y in bare.items() if x != y and self._ids(f"a{x}b {x}") == self._ids(f"a{y}b {y}")})
        cut = self.tokenizer.pre_tokenizer
        spelled = {x: "".join(part for part, _ in cut.pre_tokenize_str(x)) if cut else x for x in PLAIN_LETTERS}
        self.direct = {x for x, y in spelled.items() if self._ids(x) == self._model_ids(y) and self._ids(f"a{x}b") == self._model_ids(f"a{y}b")}
        self.spelling = str.maketrans({x: y for x, y in spelled.items() if x != y})

    def _ids(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _model_ids(self, word: str) -> list[int]:
        return [x.id for x in self.tokenizer.model.tokenize(word)]

    def __missing__(self, piece: str) -> bytes:
        """The ids of a piece that is not known yet."""
        plain = PLAIN.fullmatch(piece) if self.folds else None
        word = plain[1].lower() if plain else piece
        if plain and self.bare and not word.isascii():
            word = word.translate(self.bare)
        if word != piece:
            found = self[word] + self[plain[2]]
        elif plain and self.direct.issuperset(piece):
            found = _packed(self._model_ids(piece if piece.isascii() else piece.translate(self.spelling)))
        else:
            found = _packed(self._ids(piece))
        if len(piece) <= LONGEST_CACHED:
            self[piece] = found
        return found

    def __call__(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_PIECES:
            self.forget()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def forget(self) -> None:
        """Keep only the pieces that were met first."""
        lasting = list(islice(self.items(), LASTING_PIECES))
        self.clear()
        self.update(lasting)


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(tokenizer_file)


def frames(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """One file's records: a frame per document, then the seek table."""
    encode, pack = piece_encoder(tokenizer_file), zstandard.ZstdCompressor(level=1)
    entries, offset, end = [], 0, struct.pack("<I", end_id)
    for batch in batches:
        records = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids = encode(text) + end
            records.append(pack.compress(ids))
            entries.append((doc_id is not None, doc_id or 0, offset, len(records[-1]), len(ids) // 4, zlib.crc32(ids)))
            offset += len(records[-1]) + len(SEPARATOR)
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
    if entries:
        table = np.array(entries, ENTRY).tobytes()
        body = table + FOOTER.pack(len(table), FOOTER_MAGIC)
        yield pa.RecordBatch.from_arrays([pa.array([TABLE_MAGIC + struct.pack("<I", len(body)) + body], pa.binary())], ["record"])
    encode.forget()


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, files: int | None = None, order: Column | None = None
) -> None:
    """Encode every whole text and write the files below ``path``, in ascending ``doc_id`` order.

    With ``order`` documents follow that column instead, for example a random number
    that keeps copies apart. Part files sorted by number continue one another. Null texts count as empty, a
    null id comes first, and rows that share an id are ordered by their text. An
    empty table gives no token file. Other columns are left alone.
    """
    first = [] if order is None else [order.alias("place")]
    columns = docs.select(*first, F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    by = "doc_id" if order is None else "place"
    ranged = columns.repartitionByRange(files, by) if files else columns.repartitionByRange(by)
    records = ranged.sortWithinPartitions(*columns.columns).mapInArrow(
        lambda batches: frames(batches, tokenizer_file, end_id), "record binary"
    )
    (records.select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR.decode()).option("maxRecordsPerFile", 0).option("compression", "none").text(path))


def seek_table(content: bytes) -> np.ndarray:
    """The seek table of one file's bytes."""
    end = len(content) - len(SEPARATOR)
    size, magic = FOOTER.unpack_from(content, end - FOOTER.size)
    if magic != FOOTER_MAGIC or content[end:] != SEPARATOR:
        raise ValueError("not a token file, or cut short")
    return np.frombuffer(content, ENTRY, size // ENTRY.itemsize, end - FOOTER.size - size)


def read_frame(content: bytes, entry: np.void) -> np.ndarray:
    """The token ids of one document; raises ValueError if they fail their checksum."""
    at, size = int(entry["offset"]), int(entry["length"])
    ids = zstandard.ZstdDecompressor().decompress(content[at : at + size])
    if zlib.crc32(ids) != entry["crc32"]:
        raise ValueError(f"checksum of document {entry['doc_id']} differs")
    return np.frombuffer(ids, "<u4")


def file_number(name: str) -> int:
    """The number in a part file's name. Names do not sort by it once there are more than 100,000 files."""
    return int(name.split("-")[1])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``ids`` of the documents asked for (all, if None); other frames stay compressed."""
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)

    def read(batches):
        for batch in batches:
            for content in batch["content"]:
                content = content.as_py()
                table = seek_table(content)
                if wanted is not None:
                    table = table[(table["has_id"] == 1) & np.isin(table["doc_id"], wanted)]
                for i in range(0, len(table), 1000):
                    part = table[i : i + 1000]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([int(x["doc_id"]) if x["has_id"] else None for x in part], pa.int64()),
                        "ids": pa.array([read_frame(content, x).astype(np.int64) for x in part], pa.list_(pa.int64())),
                    })

    return _files(spark, path).mapInArrow(read, "doc_id long, ids array<long>")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from its decompressed frame.

    ``start`` counts the ids of all documents before it, over all files in order.
    """
    from riskmon.session import checkpointed

    def read(batches):
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                content = content.as_py()
                table = seek_table(content)
                frames = [read_frame(content, x) for x in table]
                sizes = np.array([len(x) for x in frames], np.int64)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([name.rsplit("/", 1)[-1]] * len(table)),
                    "doc_id": pa.array([int(x["doc_id"]) if x["has_id"] else None for x in table], pa.int64()),
                    "within": np.cumsum(sizes) - sizes,
                    "n_tokens": sizes,
                    "ids_crc32": np.array([zlib.crc32(x.tobytes()) for x in frames], np.int64),
                })

    rows = checkpointed(_files(spark, path).mapInArrow(read, "file string, doc_id long, within long, n_tokens long, ids_crc32 long"))
    sizes = {x["file"]: x["n"] for x in rows.groupBy("file").agg(F.sum("n_tokens").alias("n")).collect()}
    before, bases = 0, []
    for name in sorted(sizes, key=file_number):
        bases.append((name, before))
        before += sizes[name]
    starts = spark.createDataFrame(bases, "file string, base long")
    return rows.join(F.broadcast(starts), "file").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
