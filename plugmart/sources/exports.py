"""Parsers for export documents: ``{"meta": {"view": {"columns": [...]}}, "data": [[...], ...]}``.

``data`` holds records as positional arrays, and ``columns`` describes each position.
All transformations here are narrow: they run in the task that reads the document, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugmart.functions.evaluation import evaluate_once
from plugmart.functions.json_text import (
    restore_array_number_literals,
    as_written,
    parse_object,
)
from plugmart.schemas import COLUMN_DESCRIPTION, RECORD_FIELDS

_DATA_SCHEMA = "data array<array<string>>"
# Column descriptions are read as strings and parsed individually, so a malformed one does not affect the others.
_META_SCHEMA = "view struct<columns: array<string>>"

# Maps each data dictionary column to its field path in a nested column description.
_DICTIONARY_FIELD_MAP = {
    "id": "id",
    "name": "name",
    "data_type_name": "dataTypeName",
    "field_name": "fieldName",
    "position": "position",
    "flags": "flags",
    "render_type_name": "renderTypeName",
    "table_column_id": "tableColumnId",
    "source_columns": "computationStrategy.source_columns",
    "type": "computationStrategy.type",
    "region": "computationStrategy.parameters.region",
    "primary_key": "computationStrategy.parameters.primary_key",
    "description": "description",
    "align": "format.align",
}


def declared_layout() -> Column:
    """Return an array literal of the record field names, in the order the warehouse expects."""
    return F.lit(list(RECORD_FIELDS))


def records(documents_df: DataFrame, by_name: bool = False) -> DataFrame:
    """Explode documents into one row per record, adding ``record_index`` and ``values`` to the input columns.

    A document is ``readable`` if it is a single JSON object whose ``data`` is an array of arrays; ``body`` is kept
    only for unreadable documents. A document without records yields one row with null ``values``, so no document
    is dropped. ``fits`` is true if the record's field count matches its layout: the declared one or, with ``by_name``,
    the document's embedded column list. ``places`` holds each declared field's index, or null for the declared layout.
    """
    parsed_df = (
        _parse_with_embedded_layout(documents_df)
        if by_name
        else _parse_with_declared_layout(documents_df)
    )
    is_readable = F.col("readable")
    return (
        parsed_df.withColumn(
            "readable",
            F.forall("data", lambda record: record.isNotNull()).eqNullSafe(True),
        )
        .withColumn("body", F.when(~is_readable, F.col("body")))
        .select(
            "*",
            F.posexplode_outer(F.when(is_readable, F.col("data"))).alias(
                "record_index", "record"
            ),
        )
        .select(
            *documents_df.columns,
            "readable",
            "places",
            "record_index",
            restore_array_number_literals(F.col("record")).alias("values"),
            F.array_size("record").eqNullSafe(F.col("width")).alias("fits"),
        )
    )


def _parse_with_declared_layout(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        "*",
        evaluate_once(parse_object("body", _DATA_SCHEMA)["data"]).alias("data"),
        F.lit(None).cast("array<int>").alias("places"),
        F.lit(len(RECORD_FIELDS)).alias("width"),
    )


def _parse_with_embedded_layout(documents_df: DataFrame) -> DataFrame:
    declared_fields = declared_layout()
    layout_differs = (F.array_size("layout") > 0) & (F.col("layout") != declared_fields)
    field_indices = F.transform(
        declared_fields, lambda name: F.array_position("layout", name).cast("int") - 1
    )
    return (
        documents_df.select(
            "*",
            evaluate_once(parse_object("body", f"meta string, {_DATA_SCHEMA}")).alias(
                "document"
            ),
        )
        .select(
            "*",
            evaluate_once(
                _field_names(F.from_json("document.meta", _META_SCHEMA))
            ).alias("layout"),
        )
        .select(
            *documents_df.columns,
            "document.data",
            F.when(layout_differs, field_indices).alias("places"),
            F.when(layout_differs, F.array_size("layout"))
            .otherwise(len(RECORD_FIELDS))
            .alias("width"),
        )
    )


def extract_fields(valid_records_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols`` and the declared fields from ``records`` output. Fields not in the layout are null."""
    field_exprs = [
        f"get(`values`, coalesce(places[{index}], {index})) as `{name}`"
        for index, name in enumerate(RECORD_FIELDS)
    ]
    return valid_records_df.selectExpr(*passthrough_cols, *field_exprs)


def _parse_meta() -> Column:
    return parse_object("body", f"meta struct<{_META_SCHEMA}>")["meta"]


def _parse_column_descriptions(meta: Column, schema: str) -> Column:
    """Parse each element of ``view.columns``, returning null for any that is not a JSON object."""
    return F.transform(
        meta["view"]["columns"],
        lambda text: F.when(text.startswith("{"), F.from_json(text, schema)),
    )


def _field_names(meta: Column) -> Column:
    return F.transform(
        _parse_column_descriptions(meta, "fieldName string"),
        lambda column: as_written(column["fieldName"]),
    )


def extract_layouts(documents_df: DataFrame) -> DataFrame:
    """Extract each document's ``layout``: its ordered field names (null if unnamed), or null if it has no column list."""
    return documents_df.select(
        "export_id", evaluate_once(_field_names(_parse_meta())).alias("layout")
    )


def flatten_descriptions(descriptions_df: DataFrame, parent_id_col: str) -> DataFrame:
    """Flatten nested column descriptions into one row per description, flag and source column."""
    return (
        descriptions_df.selectExpr(
            parent_id_col,
            *[f"{path} as {name}" for name, path in _DICTIONARY_FIELD_MAP.items()],
        )
        .withColumn("flags", F.explode_outer("flags"))
        .withColumn("source_columns", F.explode_outer("source_columns"))
    )


def build_data_dictionary(documents_df: DataFrame) -> DataFrame:
    """Return the flattened column descriptions of every document."""
    descriptions_df = (
        documents_df.select(
            "export_id",
            F.explode(
                _parse_column_descriptions(_parse_meta(), COLUMN_DESCRIPTION)
            ).alias("described"),
        )
        .filter(F.col("described").isNotNull())
        .select("export_id", "described.*")
    )
    flattened_df = flatten_descriptions(descriptions_df, "export_id")
    return flattened_df.withColumns(
        {name: as_written(F.col(name)) for name in _DICTIONARY_FIELD_MAP}
    )
