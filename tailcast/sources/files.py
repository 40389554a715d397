"""File sources and sinks: partitioned Parquet, CSV folders and workbook folders.

Workbooks (``.xlsx``) are zip archives of XML parts. Spark has no reader for
them, so a folder is read with the ``binaryFile`` source and each file is
decoded inside an executor task by :func:`read_workbook_rows` (standard library
``zipfile`` and ``xml.etree`` only), in parallel across files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailcast.sources.tables import SchemaError, nan_to_null


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Write one folder per value of ``by``, replacing any earlier output at ``path``.

    Partition values are escaped in folder names by Spark and restored on read;
    a NULL value lands in Spark's default partition and reads back as NULL.
    """
    df.write.mode("overwrite").partitionBy(*by).format(fmt).save(path)


def write_csv(df: DataFrame, path: str, **options: object) -> None:
    """Write a CSV folder with a header row (UTF-8, no byte-order mark), quoted as :func:`read_csv` reads it."""
    df.write.mode("overwrite").options(header=True, escape='"', **options).csv(path)


CORRUPT = "_corrupt_record"


def read_csv(spark: SparkSession, path: str, schema: T.StructType,
             timestamp_ntz_format: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Read CSV files with a header under a declared schema.

    A leading byte-order mark is dropped from the header. A field that does
    not parse becomes NULL while the rest of its row is kept; the second
    frame counts such rows. Empty fields are NULL.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = spark.read
    if timestamp_ntz_format:
        reader = reader.option("timestampNTZFormat", timestamp_ntz_format)
    raw = (
        reader.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .schema(with_corrupt)
        .csv(path)
    )
    raw = raw.cache()
    bad = raw.agg(F.count_if(F.col(CORRUPT).isNotNull()).cast("bigint").alias("unparsable_rows"))
    return nan_to_null(raw.drop(CORRUPT)), bad


# ------------------------------------------------------------------ workbooks

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_REL_NS}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise SchemaError("workbook has no first sheet")


def read_workbook_rows(content: bytes) -> list[list[str | None]]:
    """Cell values of the first sheet as text rows (shared and inline strings, numbers)."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    sheet = ElementTree.fromstring(z.read(_first_sheet_path(z)))
    rows: list[list[str | None]] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            idx = _col_index(c.get("r"))
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                cells[idx] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                cells[idx] = _text(is_) if is_ is not None else None
            elif v is not None:
                cells[idx] = v.text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return rows


def read_workbooks(spark: SparkSession, path: str, schema: T.StructType, glob: str = "*.xlsx") -> DataFrame:
    """Load a folder of workbooks (first sheet, header row) into one table.

    Each file is decoded in its own task; a workbook lacking a required
    column fails the job with the file's name. Empty cells are NULL and text
    is kept exactly as stored.
    """
    names = [f.name for f in schema.fields]
    out_schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    files = files.repartition(max(1, files.rdd.getNumPartitions()), "path")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                rows = read_workbook_rows(bytes(content))
                if not rows:
                    raise SchemaError(f"{p}: empty first sheet")
                header = [h if h is not None else "" for h in rows[0]]
                missing = [n for n in names if n not in header]
                if missing:
                    raise SchemaError(f"{p}: missing columns {', '.join(missing)}")
                pos = [header.index(n) for n in names]
                body = [[(r[i] if i < len(r) else None) for i in pos] for r in rows[1:]]
                frame = pd.DataFrame(body, columns=names, dtype=object)
                yield frame.where(frame.notna(), None)

    text = files.mapInPandas(decode, out_schema)
    typed = text.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).cast(f.dataType).alias(f.name)
            if not isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
    return nan_to_null(typed)
