"""Bulk loading of routed files into a raw table, with quarantine and a load history.

A load takes a set of files (a listing) and their contents (raw rows keyed by ``source_file``),
validates every row, and then writes, in this order:

1. the start time of the load;
2. failed checks into the table's rejects, as partition ``load_id``;
3. accepted rows into the raw table, stamped with ``_loaded_at``, same partition;
4. for tables with an index, which of its values each written file holds;
5. one load-history row per file with its status, and counts taken from what was written.

The contents are read once for the rejects and once for the accepted rows, and no other copy of them is
made. Each write replaces only its own ``load_id`` partition, so a retried load leaves the same
rows behind, and the history row is written last: a file counts as loaded only once its rows
are committed. Source files are never moved or deleted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from lakeledger.functions.joins import broadcast_if_small
from lakeledger.schemas import (
    CASHFLOW_COLUMNS,
    CASHFLOWS_TABLE,
    FILE_COLUMNS,
    LINE_COLUMNS,
    METADATA_COLUMNS,
    METADATA_TABLE,
    RESULT_COLUMNS,
    RESULTS_TABLE,
    ROUTES,
)
from lakeledger.sources import conform, metadata, records
from lakeledger.storage import Lakehouse

HISTORY_TABLE = "load_history"
STARTS_TABLE = "load_starts"
REJECTS_SCHEMA = "table_name string, source_file string, position bigint, column_name string, error string, error_number int"
HISTORY_COLUMNS = (
    "load_id",
    "table_name",
    "file",
    "file_bytes",
    "rows_parsed",
    "rows_loaded",
    "rows_rejected",
    "status",
    "last_load_time",
    "first_error_message",
)
HISTORY_SCHEMA = (
    "load_id bigint, table_name string, file string, file_bytes bigint, rows_parsed bigint, rows_loaded bigint, "
    "rows_rejected bigint, status string, last_load_time timestamp_ntz, first_error_message string"
)


@dataclass(frozen=True)
class RawTable:
    """How one raw table validates its input rows."""

    name: str
    check: Callable[[DataFrame], DataFrame]
    columns: tuple[str, ...]
    position: str
    # Column with the path of the delivered file, where rows name an earlier file as their source.
    file: str = "source_file"
    # Column by which ``rows_of`` finds the table's files.
    indexed_by: str | None = None

    @property
    def rejects(self) -> str:
        return f"{self.name}_rejects"

    @property
    def index(self) -> str:
        return f"{self.name}_files"


RESULTS = RawTable(RESULTS_TABLE, conform.check_results, RESULT_COLUMNS + FILE_COLUMNS, "file_row_index", indexed_by="run_id")
CASHFLOWS = RawTable(CASHFLOWS_TABLE, conform.check_cashflows, CASHFLOW_COLUMNS + FILE_COLUMNS, "file_row_index")
RESULTS_CSV = RawTable(
    RESULTS_TABLE, records.check_result_records, RESULT_COLUMNS + FILE_COLUMNS, "record_number", "part_file", indexed_by="run_id"
)
METADATA_BY_POSITION = RawTable(METADATA_TABLE, metadata.check_by_position, METADATA_COLUMNS + LINE_COLUMNS, "line_number")
METADATA_BY_HEADER = RawTable(METADATA_TABLE, metadata.check_by_header, METADATA_COLUMNS + LINE_COLUMNS, "line_number")


class LoadAborted(Exception):
    """A load that must be free of errors found one."""


def contents_of(files: DataFrame, content: DataFrame) -> DataFrame:
    """The raw rows of the listed files (a semi join on the file path)."""
    paths = files.select(F.col("path").alias("source_file")).distinct()
    return content.join(broadcast_if_small(paths), "source_file", "left_semi")


def file_report(checked: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file: rows parsed, loaded and rejected, status and the first error message.

    With ``files``, every listed file gets a row, so an empty file reports 0 rows, LOADED.
    """
    ok = F.size(conform.ERRORS) == 0
    first_error = F.min(
        F.when(~ok, F.concat_ws(": ", F.col(f"{conform.ERRORS}")[0]["column_name"], F.col(f"{conform.ERRORS}")[0]["error"]))
    )
    counts = checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count(F.when(ok, 1)).alias("rows_loaded"),
        first_error.alias("first_error_message"),
    )
    if files is not None:
        counts = files.select(F.col("path").alias("source_file"), F.col("length").alias("file_bytes")).join(
            counts, "source_file", "left"
        )
    parsed = F.coalesce(F.col("rows_parsed"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    rejected = parsed - loaded
    status = F.when(rejected == 0, "LOADED").when(loaded == 0, "LOAD_FAILED").otherwise("PARTIALLY_LOADED")
    cols = [
        "source_file",
        parsed.alias("rows_parsed"),
        loaded.alias("rows_loaded"),
        rejected.alias("rows_rejected"),
        status.alias("status"),
        "first_error_message",
    ]
    if files is not None:
        cols.insert(1, "file_bytes")
    return counts.select(*cols)


Content = DataFrame | Callable[[list[str]], tuple[DataFrame, DataFrame]]


def _read_content(files: DataFrame, content: Content) -> tuple[DataFrame, DataFrame | None]:
    """Raw rows of the listed files, and the files that could not be read (path, error).

    ``content`` is either a frame of raw rows of all files keyed by ``source_file``, or a reader
    called with the chosen paths (the driver holds the file list of any scan anyway).
    """
    if isinstance(content, DataFrame):
        return contents_of(files, content), None
    paths = [r.path for r in files.select("path").distinct().collect()]
    return content(paths)


def load_files(
    lake: Lakehouse,
    spec: RawTable,
    files: DataFrame,
    content: Content,
    load_id: int,
    loaded_at: dt.datetime | None = None,
    on_error: str = "continue",
) -> DataFrame:
    """Load ``files`` (a listing) into ``spec``'s raw table; return the rows this load appended.

    A file the reader could not open is recorded with status LOAD_FAILED and its error; its
    rows are neither loaded nor silently skipped. ``on_error`` says what a rejected row does:

    * ``continue``: the other rows of its file are loaded;
    * ``abort_file``: nothing of its file is loaded, which is recorded as ABORTED and stays pending; other files load;
    * ``abort``: it raises ``LoadAborted`` before anything is written, as does an unreadable file.
    """
    if on_error not in ("continue", "abort_file", "abort"):
        raise ValueError(f"on_error is continue, abort_file or abort, not {on_error}")
    started = loaded_at or _utc_now()
    stamp = F.lit(started).cast("timestamp_ntz")
    rows, unreadable = _read_content(files, content)
    checked = spec.check(rows)
    bad = checked.filter(F.size(conform.ERRORS) > 0)
    if on_error == "abort":
        first = bad.select(spec.file).first() or (unreadable.select("path").first() if unreadable is not None else None)
        if first:
            raise LoadAborted(f"load {load_id} of {spec.name}: errors in {first[0]}")
    lake.append("raw", STARTS_TABLE, lake.spark.createDataFrame([(started,)], "load_start_time timestamp_ntz"), load_id)
    failed_checks = bad.select(spec.file, spec.position, F.posexplode(conform.ERRORS).alias("error_number", "e")).select(
        F.lit(spec.name).alias("table_name"), F.col(spec.file).alias("source_file"),
        F.col(spec.position).cast("bigint").alias("position"), "e.column_name", "e.error", "error_number",
    )
    lake.append("raw", spec.rejects, failed_checks, load_id)
    rejected = _rejects(lake, spec, load_id).filter(F.col("error_number") == 0).groupBy("source_file").agg(
        F.count("*").alias("rows_rejected"), F.min(F.concat_ws(": ", "column_name", "error")).alias("first_error_message")
    )
    # Where rows name another file as their source, the delivered one is kept next to it, to be counted.
    delivered = [spec.file] if spec.file not in spec.columns else []
    good = checked.filter(F.size(conform.ERRORS) == 0)
    held = None
    if on_error == "abort_file":
        aborted = broadcast_if_small(rejected.select(F.col("source_file").alias(spec.file)))
        held = good.join(aborted, spec.file, "left_semi").groupBy(F.col(spec.file).alias("source_file")).agg(F.count("*").alias("rows_held"))
        good = good.join(aborted, spec.file, "left_anti")
    good = good.select(*spec.columns, *delivered).withColumn("_loaded_at", stamp)
    lake.append("raw", spec.name, good, load_id)
    appended = lake.read_load("raw", spec.name, load_id, good.schema)
    if spec.indexed_by:
        # The scan encodes special characters of a path.
        written = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        lake.append("raw", spec.index, appended.select(written.alias("file"), F.col(spec.indexed_by).alias("value")).distinct(), load_id)
    loaded = appended.groupBy(F.col(spec.file).alias("source_file")).agg(F.count("*").alias("rows_loaded"))
    report = _file_outcomes(files, loaded, rejected, held, unreadable)
    history = report.select(
        F.lit(spec.name).alias("table_name"),
        F.col("source_file").alias("file"),
        F.col("file_bytes").cast("bigint"),
        "rows_parsed",
        "rows_loaded",
        "rows_rejected",
        "status",
        F.lit(loaded_at or _utc_now()).cast("timestamp_ntz").alias("last_load_time"),
        "first_error_message",
    )
    lake.append("raw", HISTORY_TABLE, history, load_id)
    return appended.select(*spec.columns)


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _rejects(lake: Lakehouse, spec: RawTable, load_id: int) -> DataFrame:
    return lake.read_load("raw", spec.rejects, load_id, lake.spark.createDataFrame([], REJECTS_SCHEMA).schema)


def _file_outcomes(
    files: DataFrame, loaded: DataFrame, rejected: DataFrame, held: DataFrame | None, unreadable: DataFrame | None
) -> DataFrame:
    """One row per listed file from the counts of its loaded and rejected rows.

    ``held`` has the accepted rows of files that were not loaded because of their rejected ones.
    """
    found = files.select(F.col("path").alias("source_file"), F.col("length").alias("file_bytes"))
    for part in (loaded, rejected, held, unreadable):
        if part is not None:
            found = found.join(part.withColumnRenamed("path", "source_file"), "source_file", "left")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") if c in found.columns else F.lit(0).cast("bigint")
    error = F.col("error") if unreadable is not None else F.lit(None).cast("string")
    status = (
        F.when(error.isNotNull(), "LOAD_FAILED")
        .when(count("rows_rejected") == 0, "LOADED")
        .when(F.lit(held is not None), "ABORTED")
        .when(count("rows_loaded") == 0, "LOAD_FAILED")
        .otherwise("PARTIALLY_LOADED")
    )
    return found.select(
        "source_file",
        "file_bytes",
        (count("rows_loaded") + count("rows_rejected") + count("rows_held")).alias("rows_parsed"),
        count("rows_loaded").alias("rows_loaded"),
        count("rows_rejected").alias("rows_rejected"),
        status.alias("status"),
        F.coalesce(error, F.col("first_error_message")).alias("first_error_message"),
    )


def load_history(lake: Lakehouse) -> DataFrame:
    """The history of every load made in this lakehouse."""
    return lake.read("raw", HISTORY_TABLE, _history_schema(lake)).select(*HISTORY_COLUMNS)


def load_starts(lake: Lakehouse) -> DataFrame:
    """``load_id`` and ``load_start_time`` of every load made in this lakehouse, open and failed ones included."""
    return lake.read("raw", STARTS_TABLE, lake.spark.createDataFrame([], "load_start_time timestamp_ntz, load_id bigint").schema)


def _history_schema(lake: Lakehouse):
    return lake.spark.createDataFrame([], HISTORY_SCHEMA).schema


def committed_rows(lake: Lakehouse, spec: RawTable, content: DataFrame | None = None) -> DataFrame:
    """Rows of the raw table whose load has recorded its history (the committed loads).

    ``content`` (the raw rows the table is loaded from) gives the layout of an empty table.
    """
    schema = None
    if content is not None:
        schema = _layout(spec, content)
    rows = lake.read("raw", spec.name, schema)
    ids = load_history(lake).filter(F.col("table_name") == spec.name).select("load_id").distinct()
    return rows.join(broadcast_if_small(ids), "load_id", "left_semi")


def _layout(spec: RawTable, content: DataFrame) -> StructType:
    rows = spec.check(content.limit(0)).select(*spec.columns)
    return StructType([*rows.schema.fields, StructField("_loaded_at", TimestampNTZType()), StructField("load_id", LongType())])


def rows_of(lake: Lakehouse, spec: RawTable, content: DataFrame, values: DataFrame, except_load: int | None = None) -> DataFrame:
    """Committed rows of the files that hold any of ``values`` (one column) in the table's indexed column.

    ``content`` gives the table's layout. Other files are not opened, apart from those of loads that were written without an index. The result may
    have rows with other values, which share a file with the wanted ones.
    """
    loads = load_history(lake).filter(F.col("table_name") == spec.name).select("load_id").distinct()
    if except_load is not None:
        loads = loads.filter(F.col("load_id") != except_load)
    index = lake.read("raw", spec.index, lake.spark.createDataFrame([], "file string, value string, load_id bigint").schema)
    wanted = index.join(broadcast_if_small(values.toDF("value").distinct()), "value", "left_semi")
    files = [r.file for r in wanted.join(broadcast_if_small(loads), "load_id", "left_semi").select("file").distinct().collect()]
    schema = _layout(spec, content)
    found = lake.read_files("raw", spec.name, files, schema)
    unindexed = set(lake.load_ids("raw", spec.name)) - set(lake.load_ids("raw", spec.index))
    if unindexed:
        whole = lake.read("raw", spec.name, schema).filter(F.col("load_id").isin(sorted(unindexed)))
        found = found.unionByName(whole.join(broadcast_if_small(loads), "load_id", "left_semi").select(found.columns))
    return found


def next_load_id(*histories: DataFrame) -> int:
    """One more than the greatest load id in the given histories (1 when they are empty)."""
    best = 0
    for h in histories:
        top = h.agg(F.max("load_id")).first()[0]
        if top is not None:
            best = max(best, int(top))
    return best + 1


def known_history(lake: Lakehouse, prior: DataFrame | None = None, exclude_load: int | None = None) -> DataFrame:
    """Load history of this lakehouse plus an earlier history, optionally without one load."""
    own = load_history(lake)
    if exclude_load is not None:
        own = own.filter(F.col("load_id") != exclude_load)
    if prior is None:
        return own
    return own.unionByName(prior.select(*HISTORY_COLUMNS), allowMissingColumns=False)


def load_new_files(
    lake: Lakehouse,
    spec: RawTable,
    listing: DataFrame,
    content: Content,
    load_id: int,
    prior_history: DataFrame | None = None,
    force: bool = False,
    size_limit: int = 0,
    loaded_at: dt.datetime | None = None,
    on_error: str = "continue",
    routes: dict[str, str] = ROUTES,
) -> DataFrame:
    """Route ``listing``, pick the table's files not yet loaded and load them.

    ``prior_history`` is the history of loads made before this lakehouse existed. Files are
    chosen against both histories, leaving out ``load_id`` itself, so re-running the same load
    id chooses the same files and replaces its own earlier attempt.
    """
    from lakeledger.sources.landing import files_to_load, pending_files, route

    history = known_history(lake, prior_history, exclude_load=load_id)
    routed = route(listing, routes)
    if size_limit:
        files = files_to_load(routed, history, spec.name, force=force, size_limit=size_limit).drop("cumulative_bytes")
    else:
        files = pending_files(routed, history, spec.name, force=force)
    return load_files(lake, spec, files, content, load_id, loaded_at, on_error)


def load_errors(lake: Lakehouse, spec: RawTable, load_id: int | None = None) -> DataFrame:
    """The rejects of one load of ``spec``'s table; without ``load_id``, of its latest load.

    Source files are never removed by a load, so the rejects can always be traced back.
    """
    if load_id is None:
        load_id = load_history(lake).filter(F.col("table_name") == spec.name).agg(F.max("load_id")).first()[0]
    if load_id is None:
        return lake.spark.createDataFrame([], REJECTS_SCHEMA).drop("error_number")
    return _rejects(lake, spec, load_id).drop("load_id", "error_number")
