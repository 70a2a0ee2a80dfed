"""Column contracts: compare a table with its declared schema.

Types are compared structurally, field by field, ignoring nullability and
metadata (descriptions).  ``enforce`` fails on any difference and otherwise
attaches the declared descriptions as field metadata, which costs nothing
per row, unlike ``DataFrame.to`` which rebuilds nested values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.schemas import TableSpec


def strip(dtype: T.DataType) -> T.DataType:
    """The type with nullability and metadata removed at every depth."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, strip(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(strip(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(strip(dtype.keyType), strip(dtype.valueType), True)
    return dtype


def type_text(dtype: T.DataType | None) -> str | None:
    return None if dtype is None else dtype.simpleString().lower()


def compare(actual: T.StructType, spec: TableSpec) -> list[dict]:
    """One entry per declared and per extra column with a status.

    Status is ``ok``, ``missing``, ``extra``, ``retyped`` (present, type
    differs) or ``moved`` (present with the declared type at another place).
    """
    actual_fields = {f.name: (i, f.dataType) for i, f in enumerate(actual.fields)}
    declared = [c.name for c in spec.columns]
    rows = []
    present_order = [n for n in actual.names if n in set(declared)]
    expected_order = [n for n in declared if n in actual_fields]
    for pos, col in enumerate(spec.columns, start=1):
        hit = actual_fields.get(col.name)
        if hit is None:
            status, atype = "missing", None
        else:
            atype = hit[1]
            if strip(atype) != strip(col.type):
                status = "retyped"
            elif present_order.index(col.name) != expected_order.index(col.name):
                status = "moved"
            else:
                status = "ok"
        rows.append(
            dict(
                table_name=spec.name,
                column_name=col.name,
                position=pos,
                declared_type=type_text(col.type),
                actual_type=type_text(atype),
                status=status,
            )
        )
    for name, (_, atype) in actual_fields.items():
        if name not in declared:
            rows.append(
                dict(
                    table_name=spec.name,
                    column_name=name,
                    position=None,
                    declared_type=None,
                    actual_type=type_text(atype),
                    status="extra",
                )
            )
    return rows


class ContractError(ValueError):
    """A table does not match its declared columns."""


def enforce(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail on any drift; otherwise return ``df`` with declared descriptions attached."""
    problems = [r for r in compare(df.schema, spec) if r["status"] != "ok"]
    if problems:
        text = "; ".join(
            f"{r['column_name']}: {r['status']} ({r['declared_type']} vs {r['actual_type']})"
            for r in problems
        )
        raise ContractError(f"table {spec.name} breaks its contract: {text}")
    return df.select(
        *[F.col(c.name).alias(c.name, metadata={"comment": c.comment}) for c in spec.columns]
    )


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("declared_type", T.StringType()),
        T.StructField("actual_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def report(spark: SparkSession, tables: dict[str, DataFrame], specs: dict[str, TableSpec]) -> DataFrame:
    """Contract report for several tables (schema-only work on the driver)."""
    rows = []
    for name, df in tables.items():
        rows.extend(compare(df.schema, specs[name]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)
