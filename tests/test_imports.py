"""Published sequence files are imported record by record, whatever their compression."""

from __future__ import annotations

import struct

import pyarrow.parquet as pq

from pairscore.plans.imports import import_corpus, read_imported
from pairscore.plans.run import find_collocations
from pairscore.sources.stages import new_run_dir
from tests.conftest import data_dir


def plain_records(content: bytes) -> list[tuple[int, str]] | None:
    """The records of an uncompressed file, read byte by byte; None for a compressed one."""
    at = 4
    for _ in range(2):
        at += 1 + content[at]
    if content[at] or content[at + 1]:
        return None
    # Two flags, no metadata, and a marker that returns between records.
    at += 2 + 4 + 16
    found = []
    while at < len(content):
        size, = struct.unpack_from(">i", content, at)
        if size == -1:
            at += 20
            continue
        key, = struct.unpack_from(">q", content, at + 8)
        first = struct.unpack_from("b", content, at + 16)[0]
        extra = 0 if first >= -112 else -112 - first
        found.append((key, content[at + 17 + extra:at + 8 + size].decode()))
        at += 8 + size
    return found


def test_published_files_are_imported_whole(spark, tmp_path):
    files = pq.read_table(f"{data_dir('sf0.001')}/corpus_files.parquet").to_pylist()
    for file in files:
        (tmp_path / file["file_path"].replace("/", "-")).write_bytes(file["content"])
    table = f"{new_run_dir(spark, 'import')}/lines"
    assert read_imported(spark, table).collect() == []
    first = [tuple(row) for row in import_corpus(spark, str(tmp_path), table).collect()]
    plain = [records for file in files if (records := plain_records(file["content"])) is not None]
    assert 0 < len(plain) < len(files)
    assert {record for records in plain for record in records} < set(first)
    assert len({key for key, _ in first}) == len(first)
    again = import_corpus(spark, str(tmp_path), table)
    assert sorted(tuple(row) for row in again.collect()) == sorted(first)
    stops = spark.createDataFrame([("the", "default")], "word string, list_name string")
    assert find_collocations(again, stops, 0.0, 0.0).count() > 0
