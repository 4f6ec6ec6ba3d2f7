"""Write typed tables as RFC 4180 CSV files and read them back with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import Table
from tillroll.sources import files
from tillroll.sources.store import get_current_folder, write_current

# By default Spark trims whitespace and escapes with backslashes; these options preserve strings exactly.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_location(base_path: str, table: Table) -> str:
    return files.child(base_path, f"{table.name}_csv")


def write_csv_table(df: DataFrame, base_path: str, table: Table) -> str:
    """Overwrite the table's CSV export and return its path, ``<base_path>/<table>_csv/current``."""
    select_exprs = [
        _format_plain_decimal(name) if data_type == "double" else name
        for name, data_type in table.types.items()
    ]
    writer = df.selectExpr(*select_exprs).write.format("csv").options(**CSV_OPTIONS)
    return write_current(df.sparkSession, writer, export_location(base_path, table))


def read_csv_table(spark: SparkSession, base_path: str, table: Table) -> DataFrame:
    """Read the table's current export under ``base_path``, failing on a header mismatch or malformed record."""
    reader = spark.read.schema(table.ddl).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(
        files.escape_glob(get_current_folder(spark, export_location(base_path, table)))
    )


def _format_plain_decimal(column: str) -> str:
    """Format a double without scientific notation, which Spark uses from 1.0E7 upward and the loader rejects."""
    return f"IF(abs({column}) >= 1e7, format_string('%.2f', {column}), string({column})) AS {column}"
