"""Field tables kept as CSV files with a header line.

Observers often keep their logs as CSV. ``load_csv`` reads such files by
header name, never by position, so reordered, extra or absent columns are
handled: every field arrives as text, the common spreadsheet markers of a
missing value become null, and each expected column is cast to its schema type
with unreadable values as null. Files are read in splits, also where free text
holds line breaks.

``csv_to_study_folder`` converts the CSV files into the Parquet folder the
reports read (``landings.parquet``, ``rat_watch.parquet`` and, when given,
``nights.parquet``). Writing the converted tables once freezes the assigned
keys, so every later report sees the same rows.
"""

from __future__ import annotations

import csv
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.session import work_dir
from cohortlab.sources.schemas import SCHEMAS

log = logging.getLogger(__name__)

# Texts that spreadsheet and data-frame tools write for a missing value; a
# field equal to one of them (exactly, case and spaces included) is null.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


# No missing marker looks like a number, so these patterns rule the markers out too.
WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _typed(text: Column, data_type: T.DataType) -> Column:
    """Cast a text field to ``data_type``; unreadable text becomes null.

    Whole numbers written with a decimal point (``7.0``) are accepted for
    integer columns, as spreadsheet exports often write them.
    """
    trimmed = F.trim(text)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        # A cast alone would take a type suffix, as in 12d, for part of the number.
        return F.when(trimmed.rlike(NUMBER), trimmed.try_cast(data_type))
    if isinstance(data_type, _INTEGRAL):
        # Digits are cast as they are: a double would change large ids.
        number = trimmed.try_cast("double")
        return F.when(trimmed.rlike(WHOLE), F.substring_index(trimmed, ".", 1).try_cast(data_type)).when(
            trimmed.rlike(NUMBER) & (number == F.floor(number)), number.try_cast(data_type)
        )
    value = F.when(~text.isin(*MISSING_TOKENS), text)
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, T.DateType):
        return F.coalesce(F.trim(value).try_cast("date"), F.try_to_date(F.trim(value), "d/M/yyyy"))
    return F.trim(value).try_cast(data_type)


# The most bytes that the first pass returns per split of a record begun before it.
SHORT = 4096


@dataclass(frozen=True)
class Split:
    """What to know of a file's stretch of lines before reading it: whether it begins
    inside a quoted field, which header its file has, its place in the file, and the
    text in the next split that ends its last record (none if that record ends here)."""

    inside: bool
    header: int
    number: int
    rest: tuple[str, ...] = ()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``value, file, start``: every line with a key of its file and the offset of its split."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.Array, np.ndarray]]:
    """The lines of each split in a batch, and which of them hold an odd number of quotes."""
    file, start = (batch.column(i).to_numpy() for i in (1, 2))
    odd = pc.count_substring(batch.column(0), '"').to_numpy() & 1
    cuts = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
    for lo, hi in zip([0, *cuts], [*cuts, len(file)]):
        if lo < hi:
            yield (int(file[lo]), int(start[lo])), batch.column(0)[lo:hi], odd[lo:hi]


def _opening(values: pa.Array, odd: np.ndarray) -> str | None:
    """The lines up to the first with an odd number of quotes, if there is one and they are short.

    In a split that begins inside a quoted field, they end the record begun before.
    """
    lines = values[: int(odd.argmax()) + 1]
    if odd.any() and pc.sum(pc.binary_length(lines)).as_py() <= SHORT:
        return "\n".join(lines.to_pylist())
    return None


def _find_splits(lines: DataFrame) -> tuple[list[str], dict[tuple[int, int], Split], bool]:
    """The headers that occur, every split, and whether a record goes on far into a later split.

    Tasks count the quotes and return one row per split.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odd, first = {}, {}
        for batch in batches:
            for key, values, flags in _stretches(batch):
                if key not in odd:
                    first[key] = values[0].as_py() if key[1] == 0 else _opening(values, flags)
                odd[key] = odd.get(key, 0) + int(flags.sum())
        rows = [(*key, n % 2 == 1, first[key]) for key, n in odd.items()]
        if rows:
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], schema=pa.schema(kinds))

    kinds = [("file", pa.int64()), ("start", pa.int64()), ("odd", pa.bool_()), ("first", pa.string())]
    found, out, headers = lines.mapInArrow(count, "file long, start long, odd boolean, first string").collect(), {}, {}
    far = False
    for file, start, odd, first in sorted(found, key=lambda r: r[:2]):
        if start == 0:
            if first.count('"') % 2:
                raise ValueError(f"a header must not go on in a second line: {first}")
            header = headers.setdefault(first.removeprefix("\ufeff").removesuffix("\r"), len(headers))
            inside, number = False, 0
        elif inside and first is None:
            far = True
        elif inside:
            out[last] = replace(out[last], rest=(first,))
        last = file, start
        out[last] = Split(inside, header, number)
        inside, number = inside != odd, number + 1
    return list(headers), out, far


def _records(lines: DataFrame, splits: dict[tuple[int, int], Split], broken: bool = False, finish: bool = False) -> DataFrame:
    """``header, file, number, begins, record``: the records of all files, without headers.

    A record goes on over a line break inside quotes. Records that lie in one
    split are whole. With ``finish``, so are the others, by the rest known of
    each; ``broken`` asks for the pieces of the others alone.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(records: pa.Array | list[str], begins: bool) -> pa.RecordBatch:
            n, split = len(records), splits[now]
            same = [pa.repeat(pa.scalar(x, kind), n) for x, kind in ((split.header, pa.int32()), (now[0], pa.int64()), (split.number, pa.int64()), (begins, pa.bool_()))]
            return pa.record_batch([*same, pa.array(records, pa.string())], ["header", "file", "number", "begins", "record"])

        def unfinished() -> Iterator[pa.RecordBatch]:
            if left and (broken or finish):
                yield rows(["\n".join([*left, *(splits[now].rest if finish else ())])], begun)

        now, inside, begun, left = None, False, True, []
        for batch in batches:
            for key, values, odd in _stretches(batch):
                if key != now:
                    yield from unfinished()
                    now, inside, left = key, splits[key].inside, []
                    begun = not inside
                    if key[1] == 0:
                        values, odd = values[1:], odd[1:]
                if not inside and not odd.any():
                    if not broken:
                        yield rows(values, True)
                    continue
                texts, after = values.to_pylist(), (inside + np.cumsum(odd)) % 2 == 1
                ends, whole = np.flatnonzero(~after) + 1, []
                for lo, hi in zip([0, *ends], ends):
                    record, left = "\n".join([*left, *texts[lo:hi]]), []
                    if begun:
                        whole.append(record)
                    elif broken:
                        yield rows([record], False)
                    begun = True
                if whole and not broken:
                    yield rows(whole, True)
                left += texts[ends[-1] if len(ends) else 0 :]
                inside = bool(after[-1]) if len(after) else inside
        yield from unfinished()

    return lines.mapInArrow(assemble, "header int, file long, number long, begins boolean, record string")


def _joined(pieces: DataFrame) -> DataFrame:
    """Records put together from the pieces that lie in different splits."""
    order = Window.partitionBy("file").orderBy("number", "begins")
    placed = pieces.withColumn("which", F.sum(F.col("begins").cast("int")).over(order))
    whole = placed.groupBy("header", "file", "which").agg(F.array_sort(F.collect_list(F.struct("number", "record"))).alias("parts"))
    return whole.select("header", F.array_join("parts.record", "\n").alias("record"))


def _named(records: DataFrame, header: str, path: str, schema: T.StructType, key: str) -> DataFrame:
    """Records of files with this ``header`` as columns of ``schema``."""
    names = next(csv.reader([header]))
    places = {name.strip(): i for i, name in reversed(list(enumerate(names)))}
    missing = [f.name for f in schema.fields if f.name not in places and f.name != key]
    if missing:
        log.warning("%s lacks expected columns: %s", path, ", ".join(missing))
    texts = ", ".join(f"c{i} string" for i in range(len(names)))
    record = F.col("record")
    line = F.when(record.contains("\r"), F.regexp_replace(record, "\r$", "")).otherwise(record)
    rows = records.where(~record.isin("", "\r", "\r\r")).select(F.from_csv(line, texts, {"escape": '"', "multiLine": "true", "maxCharsPerColumn": "-1"}).alias("r"))
    columns = []
    for f in schema.fields:
        if f.name in places:
            column = _typed(F.col(f"r.c{places[f.name]}"), f.dataType)
        elif f.name == key and isinstance(f.dataType, _INTEGRAL):
            column = F.monotonically_increasing_id().cast(f.dataType)
        else:
            column = F.lit(None).cast(f.dataType)
        columns.append(column.alias(f.name))
    return rows.select(*columns)


def load_csv(spark: SparkSession, path: str, schema: T.StructType, out: str, key: str = "row_id") -> DataFrame:
    """Write headed CSV files as a typed Parquet table at ``out`` and return it.

    Files are read in splits however large they are. A split can begin inside a
    quoted field, so a first pass counts the quotes of each split; their sums
    tell where records start. It also returns the ends of records that cross
    splits, so a second pass reads every record whole. Only if such an end is
    long are the pieces read once more and joined apart. Each file has a header
    of one line; files may differ in the order of their columns. A last record
    whose quote is never closed goes on to the end of its file.

    Absent schema columns become typed nulls and are logged; the key, when
    absent, is assigned. Extra columns and blank lines are dropped, of columns
    with equal names the first counts, missing fields are null. Files with a
    header alone give no rows. An existing ``out`` is never overwritten.
    """
    # Both passes must see the same splits, also when executors join in between.
    reader = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.shuffle.partitions"):
        reader.conf.set(name, spark.conf.get(name))
    reader.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    lines = _lines(reader, path)
    headers, splits, far = _find_splits(lines)
    records = _records(lines, splits, finish=not far).select("header", "record")
    if far:
        records = records.unionByName(_joined(_records(lines, splits, broken=True)))
    tables = [_named(records.where(F.col("header") == i), header, path, schema, key) for i, header in enumerate(headers)]
    whole = reduce(DataFrame.unionByName, tables) if tables else reader.createDataFrame([], schema)
    whole.write.mode("errorifexists").parquet(out)
    return spark.read.schema(schema).parquet(out)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType, key: str = "row_id") -> DataFrame:
    """``load_csv`` into a fresh folder of the shared workspace."""
    return load_csv(spark, path, schema, work_dir(spark, "csv"), key)


def csv_to_study_folder(
    spark: SparkSession,
    landings_csv: str,
    watch_csv: str,
    out_folder: str,
    nights_csv: str | None = None,
) -> str:
    """Write the study's Parquet tables under ``out_folder`` from CSV files.

    Returns ``out_folder``, ready to pass to any report. Existing tables
    there are never overwritten.
    """
    out = out_folder.rstrip("/")
    sources = {"landings": landings_csv, "rat_watch": watch_csv}
    if nights_csv:
        sources["nights"] = nights_csv
    for name, path in sources.items():
        key = "row_id" if name != "nights" else "night_date"
        load_csv(spark, path, SCHEMAS[name], f"{out}/{name}.parquet", key)
    return out
