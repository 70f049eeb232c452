"""File operations that Spark's readers and writers do not support. All are safe to retry."""

import posixpath
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Spark leaves non-ASCII characters unescaped in file URIs, which pyarrow rejects.
    return fs.FileSystem.from_uri(
        quote(uri, safe=punctuation).replace("s3a://", "s3://", 1)
    )


def open_for_seeking(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def write_file_atomically(
    folder_uri: str, name: str, content: bytes | pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it to `name`, so readers never see a partial file."""
    filesystem, root = _resolve_filesystem(folder_uri)
    path = posixpath.join(root, name)
    filesystem.create_dir(posixpath.dirname(path))
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as out:
        out.write(content)
    filesystem.move(temp_path, path)


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], int, pa.Buffer]]:
    """Yield (key, start position, concatenated `text`) for each run of consecutive `position` values in a `file`.

    Runs that are contiguous across batches share a key.
    """
    row_offset = 0
    for batch in filter(len, batches):
        files = batch["file"]
        positions = batch["position"].to_numpy()
        is_boundary = pc.not_equal(files[1:], files[:-1]).to_numpy(
            zero_copy_only=False
        ) | (np.diff(positions) != 1)
        starts = [0, *(np.flatnonzero(is_boundary) + 1).tolist()]
        runs = pa.ListArray.from_arrays([*starts, len(batch)], batch["text"])
        for start, text in zip(
            starts, pc.binary_join(runs, pa.scalar("", batch["text"].type))
        ):
            position = int(positions[start])
            yield (
                files[start].as_py(),
                position - row_offset - start,
            ), position, text.as_buffer()
        row_offset += len(batch)


@dataclass(frozen=True)
class SegmentStore:
    """Stages and publishes file segments. `outgoing` and `aside` are folder URIs on the same file system.

    `aside` contains this run's `staging` folder and the files archived from `outgoing`.
    """

    outgoing: str
    aside: str
    staging: str

    def _open(self) -> tuple[fs.FileSystem, str, str]:
        filesystem, outgoing = _resolve_filesystem(self.outgoing)
        staging = posixpath.join(_resolve_filesystem(self.aside)[1], self.staging)
        filesystem.create_dir(staging)
        return filesystem, outgoing, staging

    def probe(self, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Check write access by publishing and deleting an empty hidden file; yield a `problem` on failure."""
        try:
            filesystem, outgoing, staging = self._open()
            filesystem.create_dir(outgoing)
            filesystem.move(
                _concatenate_segments(filesystem, staging, "", []),
                path := f"{outgoing}/.{uuid.uuid4().hex}",
            )
            filesystem.delete_file(path)
        except (OSError, pa.ArrowException) as error:
            yield pa.record_batch({"problem": [str(error)]})

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stage each contiguous range of a file's lines as a segment, and yield the segment locations."""
        (filesystem, _, staging), segments = self._open(), []
        for (file, _), runs in groupby(_runs(batches), key=itemgetter(0)):
            path = f"{staging}/{uuid.uuid4().hex}"
            with filesystem.open_output_stream(path) as out:
                for _, position, text in runs:
                    out.write(text)
            segments.append({"file": file, "position": position, "path": path})
        if segments:
            yield pa.RecordBatch.from_pylist(segments)

    def publish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate each file's `header` and `segments`, move the result to `file_name`, and yield the input.

        If `folder` is set, any other CSV files in it are archived.
        """
        filesystem, outgoing, staging = self._open()
        for batch in batches:
            for file in batch.to_pylist():
                if folder := file["folder"]:
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(f"{outgoing}/{folder}", allow_not_found=True)
                    ):
                        if (
                            entry.extension == "csv"
                            and f"{folder}/{entry.base_name}" != file["file_name"]
                        ):
                            self._withdraw(
                                filesystem,
                                outgoing,
                                staging,
                                f"{folder}/{entry.base_name}",
                            )
                if file["file_name"] is not None:
                    path = f"{outgoing}/{file['file_name']}"
                    filesystem.create_dir(posixpath.dirname(path))
                    filesystem.move(
                        _concatenate_segments(
                            filesystem, staging, file["header"] or "", file["segments"]
                        ),
                        path,
                    )
            yield batch

    def withdraw(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Archive each `file_name` that still exists in the outgoing folder, and yield the input."""
        filesystem, outgoing, staging = self._open()
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                if filesystem.get_file_info(f"{outgoing}/{name}").is_file:
                    self._withdraw(filesystem, outgoing, staging, name)
            yield batch

    def _withdraw(
        self, filesystem: fs.FileSystem, outgoing: str, staging: str, name: str
    ) -> None:
        """Archive a file under this run's name. It is retained because it may already have been sent."""
        archive_path = posixpath.join(
            posixpath.dirname(staging), "superseded", self.staging, name
        )
        filesystem.create_dir(posixpath.dirname(archive_path))
        filesystem.move(f"{outgoing}/{name}", archive_path)


def _concatenate_segments(
    filesystem: fs.FileSystem, staging: str, header: str, segments: list[str]
) -> str:
    output_path = f"{staging}/{uuid.uuid4().hex}"
    with filesystem.open_output_stream(output_path) as out:
        out.write(header.encode())
        for segment in segments:
            with filesystem.open_input_stream(segment) as source:
                shutil.copyfileobj(source, out)
    return output_path
