"""Migration of legacy marts saved with pandas, whose values are Python literals, not JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.python_literals import (
    float_cell,
    integer_cell,
    integer_list_cell,
    text_list_cell,
    time_cell,
)
from dockflow.plans.mart.build import BASE_COLUMNS, HEADERS, INVOICE_COLUMNS
from dockflow.reporting import report
from dockflow.sources.csv_files import read_csv_columns
from dockflow.sources.tables import Source, resolve_table_path
from dockflow.storage.files import Folder
from dockflow.storage.scratch import create_scratch_folder
from dockflow.storage.tables import Table

_COLUMN_PARSERS = {
    **dict.fromkeys(["recLoadId", "prodId", "busUn", "qttcheck"], integer_cell),
    "loadCrDateTime": time_cell,
    "tempo_de_descarga": float_cell,
    "Fornecedores": text_list_cell,
    "nfKeys": text_list_cell,
    "nfIds": integer_list_cell,
}


def read_legacy_mart(spark: SparkSession, path: str) -> DataFrame:
    """Parse a CSV file or folder into the mart's twelve typed columns, one row per record."""
    columns = [*BASE_COLUMNS, *INVOICE_COLUMNS]
    raw_df = read_csv_columns(
        spark, path, [HEADERS.get(name, name) for name in columns]
    ).toDF(*columns)
    return raw_df.select(
        *(_COLUMN_PARSERS.get(name, F.col)(name).alias(name) for name in columns)
    )


def import_legacy_mart(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Import marts saved by pandas from the CSV file or folder ``source`` into a typed table.

    Columns may be in any order, and extra columns are allowed, even with blank or duplicate headers.
    A missing column or a value invalid for its type fails the job. Source files are not modified.
    """
    path = resolve_table_path(source, "legacy_mart")
    target = target or create_scratch_folder(spark, "legacy-mart")
    if Folder(spark, path).contains(target):
        raise ValueError(
            "The target must lie outside the saved marts, which are left untouched"
        )
    table = Table(spark, target).replace(read_legacy_mart(spark, path))
    report("legacy mart", rows=table.rows_written)
    return table.read()
