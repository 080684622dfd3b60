"""CSV exports that round-trip exactly, preserving surrounding whitespace, quotes, line breaks and empty strings."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from plugmart.storage.warehouse import Warehouse

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(
    warehouse: Warehouse, table: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table as CSV and read it back. Nulls are written as empty fields, and empty strings as ``""``."""
    path = warehouse.path(table)
    df.write.partitionBy(*partition_by).csv(path, mode="overwrite", **_DIALECT)
    # The default nullValue also reads "" as null. With a unique sentinel, only unquoted empty fields are null.
    exported_df = df.sparkSession.read.csv(
        path, df.schema, multiLine=True, nullValue=uuid.uuid4().hex, **_DIALECT
    )
    return exported_df.select(*df.columns)
