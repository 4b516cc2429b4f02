"""Shard files of named arrays, written to shared storage by tasks and memory-mapped by workers."""

import os
import uuid
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder, safe=":/@") if folder.startswith("file:") else folder
    )


def write_shard(folder: str, **arrays: np.ndarray) -> str:
    """Write an Arrow file under the URI ``folder`` and return its name. Each task attempt writes a separate file."""
    name = f"{uuid.uuid4().hex}.arrow"
    columns = [
        pa.LargeListArray.from_arrays([0, values.size], values.ravel())
        for values in arrays.values()
    ]
    batch = pa.record_batch(columns, list(arrays))
    filesystem, path = _resolve_filesystem(folder)
    with filesystem.open_output_stream(f"{path}/{name}") as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    return name


def _resolve_local_path(folder: str, name: str) -> str:
    """Return a shard's local path. Remote shards are downloaded to a copy shared by the executor's workers."""
    filesystem, path = _resolve_filesystem(folder)
    if isinstance(filesystem, fs.LocalFileSystem):
        return f"{path}/{name}"
    local_path = os.path.abspath(SparkFiles.get(name))
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(f"{path}/{name}", temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path


@lru_cache(maxsize=1 << 15)
def map_shard(folder: str, name: str) -> dict[str, np.ndarray]:
    """Memory-map a shard's flattened arrays. Pages are loaded on demand and shared by all processes on the host."""
    with pa.memory_map(_resolve_local_path(folder, name)) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {key: batch[key].values.to_numpy() for key in batch.column_names}


def write_rows(folder: str, batch: pa.RecordBatch) -> str:
    """Write a compressed Arrow file under the URI ``folder`` and return its URI. It is read in full, not mapped."""
    uri = f"{folder}/{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(uri)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with filesystem.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, batch.schema, options=options
    ) as writer:
        writer.write(batch)
    return uri


def read_rows(uri: str) -> pa.RecordBatch:
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path) as source:
        return pa.ipc.open_stream(source.read()).read_next_batch()
