"""Base tables of the order-entry database and how they are read.

Each table has a declared schema. Reading checks that every column the
reporting model needs is present, raises ``ValueError`` naming the missing
ones, and casts the needed columns to their declared types, so that every
operator sees the same types whatever the source wrote.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A nullable StructType from ``"name type, ..."`` text, without a session."""
    fields = []
    for name, kind in re.findall(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", ddl):
        if kind.startswith("decimal("):
            precision, scale = kind[len("decimal("):-1].split(",")
            fields.append(T.StructField(name, T.DecimalType(int(precision), int(scale))))
        else:
            fields.append(T.StructField(name, _SIMPLE_TYPES[kind]))
    return T.StructType(fields)


# Declared schema of each base table, in the order the export writes it.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "categories": schema_of(
        "category_id bigint, category_name string, description string"
    ),
    "shippers": schema_of("shipper_id bigint, company_name string, phone string"),
    "employees": schema_of(
        "employee_id bigint, first_name string, last_name string, title string, "
        "hire_date timestamp_ntz, reports_to bigint, country string"
    ),
    "suppliers": schema_of(
        "supplier_id bigint, company_name string, country string, city string"
    ),
    "products": schema_of(
        "product_id bigint, product_name string, supplier_id bigint, category_id bigint, "
        "quantity_per_unit string, unit_price decimal(19,4), unit_cost decimal(19,4), "
        "units_in_stock int, units_on_order int, reorder_level int, discontinued boolean"
    ),
    "customers": schema_of(
        "customer_id string, company_name string, contact_name string, contact_title string, "
        "city string, country string"
    ),
    "order_headers": schema_of(
        "order_id bigint, customer_id string, employee_id bigint, order_date timestamp_ntz, "
        "required_date timestamp_ntz, shipped_date timestamp_ntz, ship_via bigint, "
        "freight decimal(19,4), ship_city string, ship_country string"
    ),
    "order_details": schema_of(
        "order_id bigint, product_id bigint, unit_price decimal(19,4), quantity int, "
        "discount decimal(5,4)"
    ),
    "shipment_updates": schema_of(
        "change_seq bigint, order_id bigint, change_kind string, changed_at timestamp_ntz, "
        "shipped_date timestamp_ntz, ship_via bigint, freight decimal(19,4)"
    ),
}

# Columns the reporting views and the change feed read from each table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "category_name"),
    "shippers": ("shipper_id", "company_name"),
    "employees": ("employee_id", "first_name", "last_name"),
    "suppliers": ("supplier_id", "company_name"),
    "products": (
        "product_id", "product_name", "supplier_id", "category_id", "unit_cost",
        "units_in_stock", "reorder_level", "discontinued",
    ),
    "customers": ("customer_id", "company_name", "country", "city"),
    "order_headers": (
        "order_id", "customer_id", "employee_id", "order_date", "required_date",
        "shipped_date", "ship_via", "freight", "ship_country",
    ),
    "order_details": ("order_id", "product_id", "unit_price", "quantity", "discount"),
    "shipment_updates": (
        "change_seq", "order_id", "change_kind", "changed_at", "shipped_date", "ship_via",
        "freight",
    ),
}


def require_columns(df: DataFrame, columns, what: str) -> None:
    """Raise ``ValueError`` naming every column of ``columns`` that ``df`` lacks."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against table ``name`` and cast its columns to the declared types.

    Required columns must exist. Optional declared columns that the source
    lacks are left out rather than invented, and undeclared extra columns
    are dropped.
    """
    require_columns(df, REQUIRED_COLUMNS[name], f"table {name}")
    present = set(df.columns)
    cols = []
    for field in TABLE_SCHEMAS[name].fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.cast(field.dataType)
            cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``{path}/{name}.parquet`` and conform it to its declared schema."""
    return conform(spark.read.parquet(f"{path.rstrip('/')}/{name}.parquet"), name)


class Tables:
    """The base tables under one folder, read lazily and conformed.

    ``Tables(spark, path).order_details`` reads ``path/order_details.parquet``.
    Frames can be replaced with :meth:`replace`, which is how callers feed
    an already-merged order table or a streamed batch into the model.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, frames=None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        frame = self._frames.get(name)
        if frame is None:
            if self.path is None:
                raise ValueError(f"no source for table {name}")
            frame = read_table(self.spark, self.path, name)
            self._frames[name] = frame
        return frame

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are the given (conformed) frames."""
        merged = dict(self._frames)
        for name, frame in frames.items():
            merged[name] = conform(frame, name)
        return Tables(self.spark, self.path, merged)


def read_tables(spark: SparkSession, path: str) -> Tables:
    """All base tables under ``path`` as a :class:`Tables`.

    Every call lists the files afresh, so that reports see what was added.
    """
    return Tables(spark, path)


def read_tables_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitioning: dict[str, tuple[str, int, int, int]] | None = None,
) -> Tables:
    """The base tables from a database over JDBC, conformed like Parquet ones.

    ``partitioning`` maps a table to (column, lower bound, upper bound,
    partitions) so that large tables such as ``order_details`` are read by
    many tasks in parallel ranges of a numeric column.
    """
    frames = {}
    for name in TABLE_SCHEMAS:
        if partitioning and name in partitioning:
            column, lower, upper, parts = partitioning[name]
            df = spark.read.jdbc(
                url, name, column=column, lowerBound=lower, upperBound=upper,
                numPartitions=parts, properties=properties or {},
            )
        else:
            df = spark.read.jdbc(url, name, properties=properties or {})
        frames[name] = conform(df, name)
    return Tables(spark, None, frames)
