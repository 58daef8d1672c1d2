"""Store named arrays in a single Arrow file that tasks can memory-map instead of loading."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from scorewarden.llm.arrays import lengths_to_offsets


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write 1-D arrays to an absolute path or URI. The write is atomic, so task retries are safe."""
    filesystem, path = _resolve_filesystem(location)
    columns = {
        name: pa.LargeListArray.from_arrays(lengths_to_offsets([len(x)]), x)
        for name, x in arrays.items()
    }
    batch = pa.record_batch(columns)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Return read-only views of the arrays in a file.

    On a mounted file system, all tasks on a host share the memory-mapped pages. Object stores do not
    support memory mapping, so the file is read into a single buffer that backs the views instead.
    """
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
