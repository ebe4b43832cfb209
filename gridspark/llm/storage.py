"""Files and staged tables in the work folder that all executors share."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from gridspark.session import run_folder


def releasing(function):
    """``function`` over Arrow batches; afterwards the worker hands its free memory back.

    Spark reuses Python workers, so what one step leaves in their allocators
    would otherwise count against the memory of every later step.
    """
    def run(batches):
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)
    return run


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later steps reread the files, so a lost executor
    never makes Spark repeat the work, or repeat it with another outcome.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_url(df: DataFrame, name: str) -> str:
    """A new folder for binary files of one run, as a URL any executor can open."""
    url = run_folder(df.sparkSession, name)
    return url if ":" in url else f"file://{url}"


def open_output(url: str):
    """A binary stream to a new file; missing folders are made."""
    store, path = fs.FileSystem.from_uri(url)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None)


def open_input(url: str):
    """A seekable binary file."""
    store, path = fs.FileSystem.from_uri(url)
    return store.open_input_file(path)
