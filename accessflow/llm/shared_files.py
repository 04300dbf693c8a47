"""Binary files in the cluster's shared storage, written and read inside Spark tasks.

Spark has no sink for raw bytes, so tasks open the file system that a folder's URI names
(local or mounted paths, object stores, HDFS).  Every attempt writes under a name of its
own and reports it; only reported files are read, so a lost or repeated attempt leaves
at most a file that nobody refers to."""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, extension: str):
    """Open a new file in ``folder``; returns its URI and the output stream."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.{extension}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_stream(uri: str):
    """Open a file for reading from start to end."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, compression=None)
