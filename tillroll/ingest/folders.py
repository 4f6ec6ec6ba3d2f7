"""Read folders of CSV files as deliveries, tracking every file and preserving the raw text of every record.

Spark reads a multiline CSV file in a single task. This module reads files as splittable plain text instead, and
``ingest.records`` reassembles the multiline records. Large files are therefore read in parallel, unless they
are compressed with gzip, which is not splittable.
"""

from __future__ import annotations

import logging
import re
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_replace, when

from tillroll.functions.columns import alias_columns
from tillroll.ingest.records import assemble_records
from tillroll.schema import SHOP_TABLES
from tillroll.sources.deliveries import Deliveries
from tillroll.sources.files import escape_glob
from tillroll.sources.scratch import materialize
from tillroll.sources.store import CURRENT_FOLDER_NAME

log = logging.getLogger(__name__)

# line_id = file_id * LINES_PER_FILE + line number within the file.
LINES_PER_FILE = 10**12

# Captures the delivery folder and the file name. A table written by Spark is a folder of part files instead.
FILE_PATH_PATTERN = re.compile(
    rf"/(?P<delivery>[^/]*)/(?P<name>(?:[^/]+(?:/{CURRENT_FOLDER_NAME})?/part-)?[^/]*)$"
)
TABLE_NAME_PATTERN = re.compile(
    rf"({'|'.join(table.name for table in SHOP_TABLES)})(?![a-z])"
)
CSV_EXTENSION_PATTERN = re.compile(r"(?i:\.csv)(\.gz|\.bz2)?$")

FILE_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "file_id": pa.int64(), "readable": pa.bool_()}
    | dict.fromkeys(["delivery", "table_name", "file_name"], pa.string())
)

# Characters that spreadsheet exports add to headers: a byte order mark, quotes and a carriage return.
HEADER_STRIP_PATTERN = r'[\x{FEFF}"\r]'
NON_BLANK_PATTERN = r"[^\s\x{FEFF}]"


def read_csv_folders(spark: SparkSession, *folders: str) -> Deliveries:
    """Recursively read the UTF-8 CSV files in ``folders`` as input for any load job.

    A file such as ``north/orders.csv`` or ``north/Orders_2.CSV.gz`` is mapped to a table by its case-insensitive name
    prefix, and to a delivery by its folder name. Its header is the first non-blank line, or empty if there is none.
    Empty lines between records are ignored, as are hidden files and folders (names starting with a dot or an
    underscore).

    Any other file is logged and listed with a null ``header_line``, and with a null ``table_name`` if its name
    matches no table. The structure check reports both cases.
    """
    reader = spark.read.options(lineSep="\n", recursiveFileLookup=True)
    paths = sorted(set(reader.text(list(map(escape_glob, folders))).inputFiles()))
    listing = [
        _parse_file_metadata(path, file_id) for file_id, path in enumerate(paths, 1)
    ]
    for file in listing:
        if not file["readable"]:
            log.warning(
                "%s is not a CSV file of a shop table, and is not loaded",
                unquote(file["path"]),
            )
    delivery_names = {file["delivery"] for file in listing if file["table_name"]}
    files = spark.createDataFrame(
        pa.Table.from_pylist(
            [file for file in listing if file["delivery"] in delivery_names],
            FILE_LISTING_SCHEMA,
        )
    )
    raw_lines = reader.text(
        [escape_glob(unquote(file["path"])) for file in listing if file["readable"]]
    )
    lines, headers = _assign_line_ids(raw_lines, files)
    header_line = when(
        col("readable"),
        regexp_replace(coalesce("header", lit("")), HEADER_STRIP_PATTERN, ""),
    )
    files_with_headers = files.join(headers, "file_id", "left").withColumn(
        "header_line", header_line
    )
    return Deliveries(
        materialize(
            files_with_headers.select(
                "file_id", "delivery", "table_name", "file_name", "header_line"
            )
        ),
        assemble_records(lines).filter("line <> ''"),
    )


def _parse_file_metadata(path: str, file_id: int) -> dict:
    path_match = FILE_PATH_PATTERN.search(unquote(path))
    table_match = TABLE_NAME_PATTERN.match(path_match["name"].lower())
    return {
        "path": path.replace(":///", ":/", 1),
        "file_id": file_id,
        "readable": bool(table_match and CSV_EXTENSION_PATTERN.search(path)),
        "delivery": path_match["delivery"],
        "table_name": table_match and table_match[1],
        "file_name": path_match["name"],
    }


def _assign_line_ids(
    raw_lines: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lines after each file's header with their ``line_id``, and the headers.

    Each task numbers its lines locally; a per-split offset then makes the ids consecutive within each file.
    """
    lines = materialize(
        raw_lines.selectExpr(
            "replace(_metadata.file_path, ':///', ':/') AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS position",
            "value AS text",
        )
        .join(files.select("path", "file_id"), "path")
        .drop("path")
    )
    running_count_sql = "sum(lines) OVER (PARTITION BY file_id ORDER BY split)"
    first_non_blank = F.min(when(col("text").rlike(NON_BLANK_PATTERN), col("position")))
    split_offsets = materialize(
        lines.groupBy("file_id", "split")
        .agg(
            *alias_columns(
                lines="count(*)",
                last_position="max(position)",
                first_filled=first_non_blank,
            )
        )
        .withColumn(
            "shift",
            expr(f"file_id * {LINES_PER_FILE} + {running_count_sql} - last_position"),
        )
        .selectExpr(
            "file_id",
            "split",
            "shift",
            "min(first_filled + shift) OVER (PARTITION BY file_id) AS header_id",
        )
    )
    numbered = lines.join(split_offsets, ["file_id", "split"]).withColumn(
        "line_id", expr("position + shift")
    )
    headers = numbered.filter("line_id = header_id").selectExpr(
        "file_id", "text AS header"
    )
    return (
        numbered.filter("line_id > header_id").select("line_id", "file_id", "text"),
        headers,
    )
