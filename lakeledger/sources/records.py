"""Results delivered as CSV files whose quoted text may hold commas, quotes and line breaks.

A record ends at a line break outside quotes. The reader streams each file, compressed or not, so a
task never holds more than a few thousand records of it, and gives the fields of every record with its place
in the file. Quoted text differs from plain text: a quoted ``NULL`` stays text, a plain one is null.
"""

from __future__ import annotations

import csv
import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.functions.stores import store_of
from lakeledger.schemas import FILE_COLUMNS, NULL_TOKENS, RESULT_AMOUNTS, RESULT_COLUMNS, RESULT_IDS
from lakeledger.sources import conform

CHUNK = 1 << 20
# A quoted part of a field; one that is not closed runs to the end of the field.
_QUOTED = '"((?:[^"]|"")*)(?:"|$)'
RECORDS_SCHEMA = "part_file string, part_modified_at timestamp, record_number long, n_fields int, n_found int, read_error string"


def split_records(stream: BinaryIO, chunk: int = CHUNK, quote: str | None = '"') -> Iterator[bytes]:
    """The pieces of a stream between line feeds outside quotes, read ``chunk`` bytes at a time.

    Without ``quote`` every line feed ends a piece. Nothing follows the last line feed of a file.
    """
    pieces: list[bytes] = []
    inside = 0
    while data := stream.read(chunk):
        codes = np.frombuffer(data, dtype=np.uint8)
        ends = codes == ord("\n")
        if quote:
            quotes = np.cumsum(codes == ord(quote), dtype=np.int64) + inside
            ends &= quotes % 2 == 0
            inside = int(quotes[-1] % 2)
        start = 0
        for end in np.flatnonzero(ends).tolist():
            yield b"".join([*pieces, data[start:end]])
            pieces, start = [], end + 1
        pieces.append(data[start:])
    if last := b"".join(pieces):
        yield last


def in_batches(rows: Iterable[dict], text: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of about ``CHUNK`` characters of their column ``text``."""
    found, size = [], 0
    for row in rows:
        found.append(row)
        size += len(row.get(text) or "")
        if size > CHUNK or len(found) == 10_000:
            yield pa.RecordBatch.from_pylist(found, schema=schema)
            found, size = [], 0
    if found:
        yield pa.RecordBatch.from_pylist(found, schema=schema)


def split_fields(records: Sequence[bytes], null_tokens: Sequence[str]) -> pa.ListArray:
    """The field values of each record, by the rules of ``lakeledger.functions.csvline.field_values``.

    All records are split at once: a field ends at a comma outside quotes or with its record.
    """
    text = b",".join([*records, b""])
    codes = np.frombuffer(text, dtype=np.uint8)
    record_ends = np.cumsum([len(r) + 1 for r in records]) - 1
    ends = (codes == ord(",")) & (np.cumsum(codes == ord('"'), dtype=np.int64) % 2 == 0)
    ends[record_ends] = True
    stops = np.flatnonzero(ends)
    # Fields and the commas between them take turns; every other piece is a field.
    bounds = np.zeros(2 * len(stops), dtype=np.int32)
    bounds[1::2] = stops
    bounds[2::2] = stops[:-1] + 1
    pieces = pa.Array.from_buffers(pa.string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)])
    written = pc.ascii_trim(pieces.take(pa.array(np.arange(0, len(bounds), 2))), " ")
    quotes = pc.count_substring(written, '"')
    unquoted = pc.replace_substring(written, '"', "")
    # Only fields with more than one pair of quotes can hold a doubled one, which stands for itself.
    inner = pc.greater(quotes, 2)
    kept = pc.replace_substring(pc.replace_substring_regex(written.filter(inner), _QUOTED, r"\1"), '""', '"')
    unquoted = pc.replace_with_mask(unquoted, inner, kept)
    absent = pc.and_(pc.equal(quotes, 0), pc.is_in(written, value_set=pa.array(list(null_tokens), pa.string())))
    values = pc.if_else(absent, pa.scalar(None, pa.string()), unquoted)
    return pa.ListArray.from_arrays(np.append(0, np.searchsorted(stops, record_ends) + 1).astype(np.int32), values)


def read_csv_records(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """One row per data record of each file, with the texts of ``columns``, bound by the names in the file's header.

    ``record_number`` counts from 1 for the header, which has ``n_fields`` names; the record has ``n_found`` fields. Names
    match in any case, and a column that the header lacks is null. Plain fields lose outer spaces and are null when they equal one of ``null_tokens``. Empty lines are
    skipped. A file that cannot be read to its end gives a last row with ``read_error``. Every file is read by a task of
    its own, as a compressed file cannot be split.
    """
    wanted = [c.upper() for c in columns]

    def batch_of(path: str, modified: dt.datetime, names: list[str], found: list[tuple[int, bytes]]) -> pa.RecordBatch:
        numbers, records = zip(*found)
        texts = [r.decode("utf-8", "replace").encode() for r in records]
        fields, n = split_fields(texts, null_tokens), len(found)
        starts, counts = fields.offsets.to_numpy()[:-1], fields.value_lengths().to_numpy()

        def bound(name: str) -> pa.Array:
            place = names.index(name) if name in names else len(names) + int(counts.max())
            return fields.values.take(pa.array(starts + place, mask=counts <= place))

        return pa.RecordBatch.from_arrays([
            pa.repeat(path, n), pa.repeat(pa.scalar(modified, layout.field("part_modified_at").type), n), pa.array(numbers, pa.int64()),
            pa.repeat(pa.scalar(len(names), pa.int32()), n), pa.array(counts, pa.int32()), pa.nulls(n, pa.string()), *map(bound, wanted),
        ], schema=layout)

    def batches_of(path: str) -> Iterator[pa.RecordBatch]:
        modified, names, found, size, number, failure = None, [], [], 0, 0, None
        try:
            store, inner = store_of(path)
            modified = store.get_file_info(inner).mtime
            with store.open_input_stream(inner) as stream:
                for number, record in enumerate(split_records(stream), 1):
                    record = record.removesuffix(b"\r")
                    if number == 1:
                        header = record.decode("utf-8", "replace").removeprefix("\ufeff")
                        names = [n.strip().upper() for n in next(csv.reader([header], skipinitialspace=True), [])]
                    elif record:
                        found.append((number, record))
                        size += len(record)
                    if size > CHUNK or len(found) == 10_000:
                        yield batch_of(path, modified, names, found)
                        found, size = [], 0
        except (OSError, EOFError) as error:  # damaged files are reported, not skipped
            failure = f"{type(error).__name__}: {error}"
        if found:
            yield batch_of(path, modified, names, found)
        if failure:
            last = {"part_file": path, "part_modified_at": modified, "record_number": number + 1, "read_error": failure}
            yield pa.RecordBatch.from_pylist([last], schema=layout)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            yield from batches_of(path)

    layout = pa.schema([
        ("part_file", pa.string()), ("part_modified_at", pa.timestamp("us", "UTC")), ("record_number", pa.int64()),
        ("n_fields", pa.int32()), ("n_found", pa.int32()), ("read_error", pa.string()), *[(c, pa.string()) for c in columns],
    ])
    listed = spark.createDataFrame(spark.sparkContext.parallelize([(p,) for p in paths], max(1, len(paths))), "path string")
    return listed.mapInArrow(read, ", ".join([RECORDS_SCHEMA, *[f"{c} string" for c in columns]]))


def result_records(spark: SparkSession, paths: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The records of results CSV files."""
    return read_csv_records(spark, paths, RESULT_COLUMNS + FILE_COLUMNS, null_tokens)


def check_result_records(records: DataFrame) -> DataFrame:
    """Typed result rows of ``result_records`` with their failed checks, as ``conform.check_results`` gives them.

    A file may name the file, time and position that its rows once came from; otherwise those are its own. An amount that is not a number fails as
    one that does not fit. A record with more or fewer fields than the header fails as a whole (``field_count``), and so
    does the unreadable rest of a file (``unreadable``). Adds ``part_file`` and ``record_number``, the record's place.
    """
    def amount(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.coalesce(F.col(name).try_cast("double"), F.lit(float("nan"))))

    bound = records.select(
        *RESULT_IDS,
        *[amount(name).alias(name) for name in RESULT_AMOUNTS],
        F.coalesce(F.col("source_file"), "part_file").alias("source_file"),
        F.coalesce(F.col("file_modified_at").try_cast("timestamp_ntz"), F.col("part_modified_at").cast("timestamp_ntz")).alias("file_modified_at"),
        F.coalesce(F.col("file_row_index").try_cast("long"), F.col("record_number") - 2).alias("file_row_index"),
        "part_file",
        "record_number",
        F.when(F.col("read_error").isNotNull(), "unreadable").when(F.col("n_found") != F.col("n_fields"), "field_count").alias("broken"),
    )
    checked = conform.check_results(bound, carry=("part_file", "record_number", "broken"))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("broken").alias("error")))
    return checked.withColumn(conform.ERRORS, F.when(F.col("broken").isNull(), F.col(conform.ERRORS)).otherwise(whole)).drop("broken")


def result_parts_reader(spark: SparkSession):
    """A loader content reader for results CSV files; damaged ones are reported with their rows."""
    return lambda paths: (result_records(spark, paths), None)
