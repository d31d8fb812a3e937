"""Web archives (WARC) with a two-level index of their captures.

Pages are written as WARC records, each compressed on its own, so that one can be
read without the rest of its file.  A page whose content another page already
has becomes a short *revisit* record that refers to it.

The index finds captures by address.  Its keys are addresses with the host
reversed (``com,example)/path``), so pages of a site lie together.  Sorted index
lines are compressed in blocks, and a small directory keeps only the first key of
each block.  A look-up searches the directory by bisection, reads the one or few
blocks that may hold the key, and then the records' byte ranges.

Archives and index lie in a folder that all machines share.  Every attempt of a
task writes files of its own name, and only files of finished tasks are indexed,
so a lost machine leaves unused files behind but no wrong ones.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.sources.stages import materialize, new_run_dir

#: Index lines per compressed block.
BLOCK_LINES = 1000

# Ids are passed on as text: pandas turns numbers beside missing ones into floating point.
CAPTURE = "key string, page_id string, file string, start long, length long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, payload binary")


def url_key(url: Column) -> Column:
    """An address as an index key: the host reversed, then the path and query in lower case.

    Scheme, port and fragment are left out; a missing address has an empty key.
    """
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_extract(rest, r"^([^/?:]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?]*(.*)$", 1)
    return F.when(rest == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path))


def with_originals(pages: DataFrame) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the first page with the same content, if another.

    The first page is the one with the smallest id.  A page without an id is never
    referred to and refers to none.  Pages that share an id are told apart by their
    content.  Originals are counted before they are joined, and both sides are written first, so that content shared by a
    large part of all pages is joined in several tasks.
    """
    run_dir = new_run_dir(pages.sparkSession, "payloads")
    sha1 = F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("sha1")
    digests = materialize(pages.select("page_id", sha1), f"{run_dir}/digests")
    shared = materialize(
        digests.groupBy("sha1").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1").drop("n"), f"{run_dir}/shared")
    revisits = digests.join(shared, "sha1").where("page_id > original").select(
        "page_id", "sha1", F.col("original").alias("refers_to"))
    return (pages.select("page_id", "url", "html", sha1)
            .join(revisits.dropDuplicates(["page_id", "sha1"]), ["page_id", "sha1"], "left").drop("sha1"))


def warc_record(page_id: str | None, url: str | None, html: str | None, refers_to: str | None) -> bytes:
    """One compressed record: an HTTP response, or a revisit that keeps only its headers."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": json.dumps(url)[1:-1] if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else record_id(refers_to),
        "WARC-Profile": None if refers_to is None else
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return gzip.compress("".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n",
                         6, mtime=0)


def record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id or ''}>"


def parse_record(data: bytes) -> dict[str, Any]:
    """The fields of ``RECORD`` from one compressed record."""
    head, rest = gzip.decompress(data).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    http, payload = block.split(b"\r\n\r\n", 1)
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n")
                if line.lower().startswith(b"content-length"))

    def page(name: str) -> int | None:
        digits = headers.get(name, "")[len("<urn:page:"):-1]
        return int(digits) if digits else None

    url = headers.get("WARC-Target-URI")
    return {
        "page_id": page("WARC-Record-ID"), "url": None if url is None else json.loads(f'"{url}"'),
        "payload_bytes": size, "payload_digest": headers["WARC-Payload-Digest"][len("sha1:"):],
        "record_type": headers["WARC-Type"], "refers_to": page("WARC-Refers-To"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("/")
                                  else folder.replace("file:", "file://", 1))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` as one WARC file per task; returns the captures."""
    keyed = pages.select(F.col("page_id").cast("string"), "url", "html",
                         F.col("refers_to").cast("string"), url_key(F.col("url")).alias("key"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                rows = []
                for row in frame.itertuples(index=False):
                    data = warc_record(row.page_id, row.url, row.html, row.refers_to)
                    rows.append((row.key, row.page_id, name, out.tell(), len(data)))
                    out.write(data)
                yield pd.DataFrame(rows, columns=["key", "page_id", "file", "start", "length"])

    return materialize(keyed.mapInPandas(write, CAPTURE), f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures by key into compressed blocks; returns the sparse directory.

    The directory has one row per block: its first and last key and byte range.
    Captures of one key may fill many blocks.
    """
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        name = f"{uuid.uuid4().hex}.index.gz"
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for frame in frames:
                rows = []
                for first in range(0, len(frame), BLOCK_LINES):
                    part = frame.iloc[first:first + BLOCK_LINES]
                    lines = [json.dumps(row) for row in part.itertuples(index=False, name=None)]
                    data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
                    rows.append((part["key"].iloc[0], part["key"].iloc[-1], name, out.tell(),
                                 len(data)))
                    out.write(data)
                yield pd.DataFrame(rows, columns=["first", "last", "file", "start", "length"])

    schema = "first string, last string, file string, start long, length long"
    return materialize(ordered.mapInPandas(write, schema), f"{folder}/directory")


def read_ranges(ranges: DataFrame, folder: str, schema: str,
                parse: Callable[[bytes, Any], list[tuple]]) -> DataFrame:
    """Read the byte ranges ``file, start, length`` in file order and parse each."""
    columns = [part.split()[0] for part in schema.split(", ")]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _file_system(folder)
        name, source = None, None
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                if row.file != name:
                    name, source = row.file, store.open_input_file(f"{path}/{row.file}")
                source.seek(row.start)
                rows.extend(parse(source.read(row.length), row))
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    return ranges.sortWithinPartitions("file", "start").mapInPandas(read, schema)


def find_blocks(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """The blocks that may hold each ``key``, by bisection in the directory.

    The driver reads only one row per index file: its first and last key.  Each
    task then reads the directory of the files that its keys fall into.
    """
    files = (directory.groupBy("file").agg(F.min("first").alias("first"), F.max("last").alias("last"))
             .orderBy("first", "last").collect())
    firsts, lasts = [row.first for row in files], [row["last"] for row in files]

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key in frame["key"]:
                at = slice(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))
                rows.extend((key, row.file) for row in files[at])
            yield pd.DataFrame(rows, columns=["key", "index_file"])

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("start")
        first, last = blocks["first"].tolist(), blocks["last"].tolist()
        found: dict[int, list[str]] = {}
        for key in wanted["key"]:
            for n in range(bisect.bisect_left(last, key), bisect.bisect_right(first, key)):
                found.setdefault(n, []).append(key)
        return pd.DataFrame(
            [(*blocks.iloc[n][["file", "start", "length"]], keys) for n, keys in found.items()],
            columns=["file", "start", "length", "keys"])

    located = keys.select("key").mapInPandas(locate, "key string, index_file string")
    return (located.groupBy("index_file").cogroup(directory.groupBy("file"))
            .applyInPandas(search, "file string, start long, length long, keys array<string>"))


def look_up(urls: DataFrame, captures_folder: str, index_folder: str,
            directory: DataFrame) -> DataFrame:
    """All records, as ``RECORD``, whose address has the key of one of ``urls.url``.

    Each distinct key is looked up once.
    """
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()

    def captures(data: bytes, row: Any) -> list[tuple]:
        wanted = set(row.keys)
        lines = (json.loads(line) for line in gzip.decompress(data).decode().split("\n"))
        return [tuple(line) for line in lines if line[0] in wanted]

    def record(data: bytes, row: Any) -> list[tuple]:
        return [tuple(parse_record(data).values())]

    blocks = find_blocks(keys, directory).repartition("file", "start")
    found = read_ranges(blocks, index_folder, CAPTURE, captures)
    return read_ranges(found.repartitionByRange("file", "start"), captures_folder, RECORD, record)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and look every page's address up again."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    folder = new_run_dir(spark, "archive")
    captures = write_archives(with_originals(pages), f"{folder}/warc")
    directory = write_index(captures, f"{folder}/index")
    return look_up(pages, f"{folder}/warc", f"{folder}/index", directory).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
