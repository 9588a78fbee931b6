"""Token ids in Arrow files, cut into sequences of equal length.

Each file holds record batches of two fixed-size-list columns, ``ids`` and
``mask``; the mask is false in the padding at the end of the file. As all
batches but the last are equally large, sequence ``i`` is found by division,
and a memory-mapped reader gets it without copying. A second file beside it
says where each document begins.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.stored import store
from rentlens.llm.tokens import Tokenizer

BATCH = 256
MANIFEST = "part int, path string, documents long, tokens long"
INDEX = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def resolve_folder(spark: SparkSession, path: str) -> str:
    """``path`` as Spark's own writers take it: without a scheme it lies in the
    cluster's default file system."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    scheme = place.toUri().getScheme()
    if scheme is None:
        scheme, authority = (getattr(place.getFileSystem(conf).getUri(), f"get{part}")()
                             for part in ("Scheme", "Authority"))
        path = f"{scheme}://{authority or ''}{path}"
    return path


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a resolved path, and the path within it."""
    scheme, _, rest = path.partition(":")
    if not rest or scheme == "file":
        return fs.LocalFileSystem(), "/" + (rest or path).lstrip("/")
    # Hadoop's names for the same store.
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)


class SequenceWriter:
    """Appends documents to one file and its index."""

    def __init__(self, folder: str, length: int, wide: bool) -> None:
        self.system, root = open_folder(folder)
        self.system.create_dir(root, recursive=True)
        self.path = f"{root}/{uuid.uuid4().hex}.arrow"
        self.kind = np.dtype("<u4" if wide else "<u2")
        self.length, self.held, self.size = length, [], 0
        item = pa.uint32() if wide else pa.uint16()
        self.schema = pa.schema([("ids", pa.list_(item, length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.system.open_output_stream(self.path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.doc_ids, self.sizes = [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.sizes.append(len(ids))
        self.held.append(ids.astype(self.kind))
        self.size += len(ids)
        if self.size >= BATCH * self.length:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate([*self.held, np.zeros(0, self.kind)])
        step = BATCH * self.length
        for at in range(0, len(ids) if last else len(ids) // step * step, step):
            part = ids[at:at + step]
            full = np.zeros(-(-len(part) // self.length) * self.length, self.kind)
            full[:len(part)] = part
            mask = np.arange(len(full)) < len(part)
            self.file.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
                 for x in (full, mask)], schema=self.schema))
        rest = ids[len(ids) // step * step:]
        self.held, self.size = [rest], len(rest)

    def close(self) -> tuple[str, int, int]:
        self._flush(True)
        self.file.close()
        self.sink.close()
        sizes = np.array(self.sizes, np.int64)
        table = pa.table([pa.array(self.doc_ids, pa.int64()),
                          pa.array(np.cumsum(sizes) - sizes), pa.array(sizes)], schema=INDEX)
        with self.system.open_output_stream(f"{self.path}.index") as sink:
            with pa.ipc.new_file(sink, INDEX) as index:
                index.write_table(table)
        return self.path, len(sizes), int(sizes.sum())


class SequenceReader:
    """Random access to the sequences and documents of one file."""

    def __init__(self, folder: str, path: str) -> None:
        self.system, _ = open_folder(folder)
        local = isinstance(self.system, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local
                                     else self.system.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        with self.system.open_input_file(f"{path}.index") as f:
            self.documents = pa.ipc.open_file(f).read_all()

    def _batch(self, k: int, column: str = "ids") -> pa.Array:
        return self.file.get_batch(k).column(column).flatten()

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids (a view of the file) and mask of sequence ``i``."""
        k, at = i // BATCH, i % BATCH * self.length
        return (self._batch(k)[at:at + self.length].to_numpy(),
                self._batch(k, "mask")[at:at + self.length].to_numpy(zero_copy_only=False))

    def texts(self):
        """(doc_id, start, ids) of every document, in order."""
        step, k, ids = BATCH * self.length, -1, None
        for doc_id, start, n in zip(*(c.to_pylist() for c in self.documents.columns)):
            parts = []
            for b in range(start // step, (start + n - 1) // step + 1 if n else 0):
                if b != k:
                    k, ids = b, self._batch(b).to_numpy()
                parts.append(ids[max(0, start - b * step):start + n - b * step])
            yield doc_id, start, parts[0] if len(parts) == 1 else np.concatenate(
                [*parts, np.zeros(0, np.uint16)])


def write_sequences(docs: DataFrame, tokenizer: Tokenizer, folder: str, end: int = 2,
                    length: int = 2048) -> DataFrame:
    """Write the tokens of every ``text`` and ``end`` in ascending ``doc_id``
    order (null ids first); return the list of files, in order.

    A null text gives the end token alone. ``folder`` must be shared by all
    executors. Each attempt at a task writes files of its own names, and only
    those of the attempt that succeeded are listed."""
    encode, wide = tokenizer.send(docs.sparkSession), tokenizer.size > 1 << 16
    folder = resolve_folder(docs.sparkSession, folder)

    def write(frames):
        from pyspark import TaskContext
        out = None
        for frame in frames:
            out = out or SequenceWriter(folder, length, wide)
            for doc_id, text in zip(frame["doc_id"].array, frame["text"]):
                out.add(None if pd.isna(doc_id) else int(doc_id),
                        np.append(encode(text), np.uint32(end)))
        if out:
            yield pd.DataFrame([(TaskContext.get().partitionId(), *out.close())],
                               columns=[c.split()[0] for c in MANIFEST.split(", ")])

    placed = (docs.select("doc_id", "text").repartitionByRange("doc_id")
              .sortWithinPartitions("doc_id"))
    return store(placed.mapInPandas(write, MANIFEST), "sequence-files")


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """One row per document, read from the listed files: ``start`` counts the
    tokens of all documents before it, ``ids_crc32`` covers its own as
    little-endian 32-bit numbers."""
    spark = files.sparkSession
    folder = resolve_folder(spark, folder)
    begins, total = [], 0
    for r in sorted(files.collect()):
        begins.append((r["part"], r["path"], total))
        total += r["tokens"]
    listed = spark.createDataFrame(begins, "part int, path string, begin long")

    def read(frames):
        for frame in frames:
            for path, begin in zip(frame["path"], frame["begin"]):
                rows = [(doc_id, begin + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in SequenceReader(folder, path).texts()]
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"]
                                   ).astype({"doc_id": "Int64"})

    return (listed.repartition(max(1, len(begins)), "part")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
