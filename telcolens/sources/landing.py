"""Whole landing files: which run they belong to, whether they are sound, and their lines.

Files are rows of (path, content). Spark's binary file reader gives such rows for a folder of files of up to 2 GB each; larger
exports are read line by line with `lines.read_text_lines`.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens import schemas
from telcolens.sources.manifest import export_columns

READ_SIZE = 1 << 20
LINES_PER_BATCH = 50_000


def files_in(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """All files under the given folders."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths).select("path", "content")


def run_manifest(files: DataFrame) -> DataFrame:
    """Export files of each run: path, run_date, kind, file_date, bytes, usable.

    A run's files lie in a folder named after its date (yyyymmdd); files elsewhere belong to no run. Sizes are those of the landed file.
    """
    folder = F.regexp_extract("path", r"(?:^|/)(\d{8})/[^/]*$", 1)
    dated = files.select("path", F.try_to_date(F.nullif(folder, F.lit("")), "yyyyMMdd").alias("run_date"), F.octet_length("content").cast("long").alias("bytes"))
    return export_columns(dated.where("run_date is not null"), "path", F.col("run_date")).select(
        "path", "run_date", "kind", "file_date", "bytes", "usable")


def _parts(path: str, content: bytes) -> Iterator[bytes]:
    """A file's text in parts of bounded size, unpacked if its name ends in .gz."""
    source = io.BytesIO(content)
    if path.endswith(".gz"):
        if not content:
            raise EOFError("empty file")
        source = gzip.GzipFile(fileobj=source)
    while part := source.read(READ_SIZE):
        yield part


def _is_sound(path: str, content: bytes) -> bool:
    try:
        for _ in _parts(path, content):
            pass
    except (EOFError, OSError, zlib.error):
        return False
    return True


def unsound_files(files: DataFrame) -> DataFrame:
    """Paths of compressed files that are cut short or damaged anywhere. Each task unpacks its own files, part by part."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [path.as_py() for path, content in zip(*batch.columns, strict=True) if not _is_sound(path.as_py(), content.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], names=["path"])

    packed = files.where(F.col("path").endswith(".gz")).select("path", F.coalesce("content", F.lit(b"")).alias("content"))
    return packed.mapInArrow(check, "path string")


def _lines(path: str, content: bytes) -> Iterator[str]:
    """Lines without their ends (LF or CRLF); bytes that are no UTF-8 are dropped."""
    rest = b""
    for part in _parts(path, content):
        *whole, rest = (rest + part).split(b"\n")
        for line in whole:
            yield line.removesuffix(b"\r").decode(errors="ignore")
    if rest:
        yield rest.removesuffix(b"\r").decode(errors="ignore")


def file_lines(files: DataFrame) -> DataFrame:
    """A line table of sound files, named by their whole path, so files of equal name in two folders stay apart."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                name, texts, first = path.as_py(), [], 1
                for text in _lines(name, content.as_py()):
                    texts.append(text)
                    if len(texts) == LINES_PER_BATCH:
                        yield _line_rows(name, first, texts)
                        texts, first = [], first + len(texts)
                yield _line_rows(name, first, texts)

    return files.select("path", F.coalesce("content", F.lit(b"")).alias("content")).mapInArrow(split, schemas.LINES)


def _line_rows(name: str, first: int, texts: list[str]) -> pa.RecordBatch:
    numbers = pa.array(range(first, first + len(texts)), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([name] * len(texts), pa.string()), numbers, pa.array(texts, pa.string())], names=schemas.LINES.names)
