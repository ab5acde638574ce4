"""Cloud inventory snapshots: one JSON document per snapshot, flattened to instance entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions.text import is_json

# Only the fields the reports use; everything else in a document is skipped by the parser.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            "Reservations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "Instances",
                            T.ArrayType(
                                T.StructType(
                                    [
                                        T.StructField("InstanceId", T.StringType()),
                                        T.StructField("InstanceType", T.StringType()),
                                        T.StructField("State", T.StructType([T.StructField("Name", T.StringType())])),
                                    ]
                                )
                            ),
                        )
                    ]
                )
            ),
        )
    ]
)


def flatten_nested(df: DataFrame, json_col: str, schema: T.StructType, array_path: list[str], fields: dict[str, str], keep: list[str]) -> DataFrame:
    """One row per element of nested arrays inside a JSON text column.

    ``array_path`` names the arrays from the outside in (each inside the
    elements of the previous); ``fields`` maps output names to dotted paths in
    the innermost element.  Text that is not valid JSON gives no row; an empty
    or missing array gives no row; a missing field gives null.
    """
    valid = is_json(json_col)
    level = df.where(valid).select(*keep, F.from_json(F.col(json_col), schema).alias("_doc"))
    current = "_doc"
    for depth, name in enumerate(array_path):
        alias = f"_e{depth}"
        level = level.select(*keep, F.explode(F.col(current)[name]).alias(alias))
        current = alias
    return level.select(*keep, *[F.col(f"{current}.{path}").alias(out) for out, path in fields.items()])


def flatten_instances(snapshots: DataFrame) -> DataFrame:
    """One row per instance entry of every reservation of every snapshot."""
    return flatten_nested(
        snapshots,
        "documento",
        DOCUMENT_SCHEMA,
        ["Reservations", "Instances"],
        {"id": "InstanceId", "tipo": "InstanceType", "estado": "State.Name"},
        ["coleta_id", "conta", "coletado_em"],
    )
