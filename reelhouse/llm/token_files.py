"""Read and write token ids as flat binary files that a training job can memory-map.

A corpus is a folder of parts in ascending order of `doc_id`. All numbers are little-endian.

    part-000000.tokens    token ids: uint16 if the vocabulary fits, otherwise uint32
    part-000000.offsets   uint64: each document's start offset, then the final end offset
    part-000000.docs      int64: each document's id
    manifest/             Parquet, one row per part: its counts, `dtype` and base offsets

Offsets are in tokens, relative to the part. Adding the part's `token_base`, a prefix sum over the
preceding parts, gives the global offset, so all parts can be written in parallel in a single pass.
The manifest is written last and acts as the commit marker; without it the corpus is incomplete.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, spark_partition_id

from reelhouse.functions.amounts import zero_if_null
from reelhouse.llm.arrays import (
    CHUNK_BYTES,
    Batches,
    to_list_array,
    slice_by_size,
    chunk_text_batches,
)
from reelhouse.llm.batching import map_texts
from reelhouse.llm.frames import document_id, text_hash
from reelhouse.llm.tokenizer import Encoder, TokenizerFile
from reelhouse.session import parallelism
from reelhouse.storage import files

# Sentinel for a null `doc_id` in the .docs files.
NULL_DOC_ID = np.iinfo(np.int64).min

_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, part int"


def _resolve_part_path(folder: str, part: int, kind: str) -> tuple[fs.FileSystem, str]:
    location = f"{folder}/part-{part:06d}.{kind}"
    if "://" in location:
        return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")


@contextmanager
def _atomic_write(folder: str, part: int, kind: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temporary file and rename it, so a failed task leaves no partial part.

    A file already committed by an earlier attempt has identical contents and is kept.
    """
    filesystem, path = _resolve_part_path(folder, part, kind)
    temp_path = f"{path}.{uuid4().hex}.unfinished"
    try:
        with filesystem.open_output_stream(temp_path) as stream:
            yield stream
        if not filesystem.get_file_info(path).is_file:
            filesystem.move(temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


class TokenPart:
    """Random-access reader for one part. Uses mmap on mounted disks and range reads elsewhere."""

    def __init__(self, folder: str, part: int, dtype: str):
        def open_file(kind: str) -> pa.NativeFile:
            filesystem, path = _resolve_part_path(folder, part, kind)
            return filesystem.open_input_file(path)

        self._tokens = open_file("tokens")
        self._dtype = np.dtype(dtype)
        self.offsets = np.frombuffer(open_file("offsets").read_buffer(), "<u8")
        self.doc_ids = np.frombuffer(open_file("docs").read_buffer(), "<i8")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, start_doc: int, stop_doc: int | None = None) -> np.ndarray:
        """Read token ids for the document at index `start_doc`, or for `[start_doc, stop_doc)`."""
        start, end = (
            int(self.offsets[index]) for index in (start_doc, stop_doc or start_doc + 1)
        )
        self._tokens.seek(start * self._dtype.itemsize)
        buffer = self._tokens.read_buffer((end - start) * self._dtype.itemsize)
        return np.frombuffer(buffer, self._dtype)


def _write_part(
    folder: str, tokenizer: TokenizerFile, end_id: int, dtype: str, batches: Batches
) -> Batches:
    chunks = chunk_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    part = TaskContext.get().partitionId()
    encoder = Encoder(tokenizer)
    n_docs = n_tokens = 0
    with (
        _atomic_write(folder, part, "tokens") as tokens_file,
        _atomic_write(folder, part, "offsets") as offsets_file,
        _atomic_write(folder, part, "docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, chunk_offsets = encoder.encode(chunk["text"])
            end_offsets = n_tokens + np.cumsum(np.diff(chunk_offsets) + 1)
            tokens_file.write(np.insert(ids.astype(dtype), chunk_offsets[1:], end_id))
            offsets_file.write(end_offsets.astype("<u8"))
            docs_file.write(
                chunk["doc_id"].fill_null(NULL_DOC_ID).to_numpy().astype("<i8")
            )
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
    yield pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    part_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize each row, append `end_id`, write to a new folder and return the manifest.

    Each part holds at most roughly `part_bytes` of text. Null or empty text is written as just
    `end_id`. Duplicate rows are all written consecutively, and rows with a null `doc_id` sort
    first. Empty input produces no parts. Raises `FileExistsError` if the folder is not empty.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.glob_names(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)

    text_bytes = docs.agg(zero_if_null(F.sum(octet_length("text")))).first()[0]
    n_partitions = max(
        ceil(text_bytes / part_bytes), spark.sparkContext.defaultParallelism
    )
    dtype = "<u2" if max(tokenizer.id_count - 1, end_id) < 1 << 16 else "<u4"
    # A total ordering makes task retries write identical bytes. The source partition id is part of
    # the range key to avoid skew: otherwise all duplicates of a row would land in one partition.
    sorted_docs = (
        docs.select(
            document_id(), text_hash(), "text", spark_partition_id().alias("origin")
        )
        .repartitionByRange(n_partitions, "doc_id", "text_hash", "origin")
        .sortWithinPartitions("doc_id", "text_hash", "text")
        .select("doc_id", "text")
    )
    write_partition = partial(_write_part, folder, tokenizer, end_id, dtype)
    preceding_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = map_texts(
        sorted_docs, write_partition, "part int, n_docs long, n_tokens long"
    ).select(
        "*",
        zero_if_null(F.sum("n_docs").over(preceding_parts)).alias("doc_base"),
        zero_if_null(F.sum("n_tokens").over(preceding_parts)).alias("token_base"),
        lit(dtype).alias("dtype"),
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read_parts(folder: str, with_ids: bool, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        part = TokenPart(folder, entry["part"], entry["dtype"])
        offsets = part.offsets.astype(np.int64)
        for rows in slice_by_size(np.diff(offsets), CHUNK_BYTES):
            ids = part.ids(rows.start, rows.stop).astype("<u4")
            chunk_offsets = offsets[rows.start : rows.stop + 1] - offsets[rows.start]
            columns = {
                "doc_id": pa.array(
                    part.doc_ids[rows], mask=part.doc_ids[rows] == NULL_DOC_ID
                ),
                "start": entry["token_base"] + offsets[rows],
                "n_tokens": np.diff(chunk_offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end]) for start, end in pairwise(chunk_offsets)
                ],
                "part": np.full(len(chunk_offsets) - 1, entry["part"], np.int32),
            }
            if with_ids:
                columns["ids"] = to_list_array(ids.astype(np.int64), chunk_offsets)
            yield pa.record_batch(columns)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = False
) -> DataFrame:
    """Read token files into a DataFrame with one row per document.

    Columns: `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` (checksum of the token
    ids as uint32), `part`, and `ids` if `with_ids` is set.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest").repartitionById(
        parallelism(spark), "part"
    )
    schema = _DOCUMENT_SCHEMA + (", ids array<long>" if with_ids else "")
    return manifest.mapInArrow(partial(_read_parts, folder, with_ids), schema)
