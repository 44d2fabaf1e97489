"""Token ids of documents as flat binary files with 64-bit document offsets.

A file set is a folder with three files for each part and a manifest table:

- ``<part>.tokens``: the ids of all documents of the part, one after the
  other, as little-endian unsigned integers of 2 bytes, or of 4 bytes where
  the vocabulary needs it.
- ``<part>.offsets``: little-endian unsigned 64-bit integers, where each
  document starts in the part, and the part's end.
- ``<part>.ids``: little-endian signed 64-bit doc_ids.
- ``manifest``: a Parquet table with part, name, width, documents, unnamed
  (leading documents without a doc_id), tokens and base, the number of ids in
  all parts before it.  A document starts at base + offset in the whole set.

Parts follow each other in ascending doc_id order.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fjallstat.llm.words import utf8_texts

#: Words whose ids a process remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
#: Bytes of text whose words are looked up together.
PORTION_BYTES = 4_000_000
#: What the vocabulary's tokens have at the end of a piece of text.  Tokenizers without it encode words singly.
PIECE_END = "</w>"
#: Western European letters, which are one piece, and then punctuation, which is another.
COMMON_FORM = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+([!-/:-@\[-`{-~]*)")

_PARTS = "part int, name string, width int, documents long, unnamed long, tokens long"


class WordIds:
    """The packed ids of words, each encoded when it first occurs."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        self.tokenizer, self.kind = tokenizer, kind
        self.known: dict[bytes, bytes] = {}
        vocabulary = tokenizer.get_vocab()
        self.ends_piece = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_piece[[number for token, number in vocabulary.items() if token.endswith(PIECE_END)]] = True

    def of_texts(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text."""
        split = [text.split() for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn([word.decode() for word in set().union(*split).difference(self.known)])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _encoded(self, text: str) -> np.ndarray:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, dtype=self.kind)

    def _learn(self, words: list[str]) -> None:
        """Encodes common forms many at a time, since a call costs as much as a word, and the others singly."""
        plain, pieces, single = [], [], []
        for word in words:
            if form := COMMON_FORM.fullmatch(word):
                plain.append(word)
                pieces.append(2 if form[1] else 1)
            else:
                single.append(word)
        for start in range(0, len(plain), 500):
            part = plain[start : start + 500]
            ids = self._encoded(" ".join(part))
            ends = np.flatnonzero(self.ends_piece[ids]) + 1
            last = np.cumsum(pieces[start : start + 500])
            if len(ends) != last[-1]:
                single += part
                continue
            packed, begin = ids.tobytes(), 0
            for word, end in zip(part, (ends[last - 1] * self.kind.itemsize).tolist(), strict=True):
                self.known[word.encode()] = packed[begin:end]
                begin = end
        for word in single:
            self.known[word.encode()] = self._encoded(word).tobytes()


@cache
def _word_ids(tokenizer_file: str, width: int) -> WordIds:
    """The words known to this process, which later tasks in it use too."""
    return WordIds(Tokenizer.from_file(tokenizer_file), np.dtype(f"<u{width}"))


def _portions(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, a few megabytes at a time."""
    portion, held = [], 0
    for text in texts:
        portion.append(text)
        held += len(text)
        if held > PORTION_BYTES:
            yield portion
            portion, held = [], 0
    yield portion


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Writes the ids of all texts, each followed by `end_id`, to a new file set.

    `folder` is a path or URI that all executors can write to.  The tokenizer
    must treat blanks as nothing but word ends, so that a text's ids are those
    of its words; words are then encoded once and remembered.

    Null texts count as empty and have the end id alone.  Documents without a
    doc_id come first.  Rows that share a doc_id are ordered by text.  An
    empty table gives a manifest without rows.

    A part that is written again after a lost executor gets new file names,
    and the manifest names only the files of finished tasks.
    """
    width = 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 2**16 and end_id < 2**16 else 4
    parts = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(_part_writer(tokenizer_file, folder, end_id, width), _PARTS)
    )
    parts.write.parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = docs.sparkSession.read.parquet(f"{folder}/parts")
    manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of a file set, read from its files.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32 (CRC-32 of the ids as little-endian unsigned 32-bit
    integers).
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    spread = manifest.repartition(max(1, manifest.count()), "part")
    return spread.mapInArrow(_part_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; Hadoop writes local ones as file:/path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), os.path.abspath(uri))


def _mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's integers; memory-mapped where the file system is mounted."""
    if store.get_file_info(path).size == 0:
        return np.empty(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype=kind)


def _part_writer(tokenizer_file: str, folder: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = np.dtype(f"<u{width}")
        words, end = _word_ids(tokenizer_file, width), np.array([end_id], dtype=kind).tobytes()
        store, path = _located(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:8]}"
        documents = unnamed = tokens = 0
        batch = next(batches, None)
        if batch is None:
            return
        store.create_dir(path, recursive=True)
        with (
            store.open_output_stream(f"{path}/{name}.tokens") as token_file,
            store.open_output_stream(f"{path}/{name}.offsets") as offset_file,
            store.open_output_stream(f"{path}/{name}.ids") as id_file,
        ):
            while batch is not None:
                lengths = []
                for texts in _portions(utf8_texts(batch.column(1))):
                    for ids in words.of_texts(texts):
                        token_file.write(ids + end)
                        lengths.append(len(ids) // width + 1)
                ends = tokens + np.cumsum(lengths, dtype="<u8")
                offset_file.write((ends - np.array(lengths, dtype="<u8")).tobytes())
                id_file.write(batch.column(0).fill_null(0).to_numpy().astype("<i8").tobytes())
                unnamed += batch.column(0).null_count
                documents += len(lengths)
                tokens = int(ends[-1]) if lengths else tokens
                batch = next(batches, None)
            offset_file.write(np.array([tokens], dtype="<u8").tobytes())
        row = {"part": part, "name": name, "width": width, "documents": documents, "unnamed": unnamed, "tokens": tokens}
        types = [pa.int32(), pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types, strict=True)], names=list(row))

    return write


def _part_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _located(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = _mapped(store, f"{path}/{part['name']}.tokens", f"<u{part['width']}")
            offsets = _mapped(store, f"{path}/{part['name']}.offsets", "<u8").astype(np.int64)
            named = _mapped(store, f"{path}/{part['name']}.ids", "<i8")
            sums = [crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.asarray(named), mask=np.arange(len(named)) < part["unnamed"]),
                    pa.array(part["base"] + offsets[:-1]),
                    pa.array(np.diff(offsets)),
                    pa.array(sums, pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read
