"""Schemas, schema validation and Parquet readers for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mulewatch.functions.frames import collect_bounded

MAX_CURRENCIES = 1_000

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "double": (*_INTEGER_TYPES, "float", "double", "decimal"),
}


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of an incompatible type."""


@dataclass(frozen=True)
class TableSchema:
    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    row_number: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def file_columns(self) -> dict[str, str]:
        """Columns of a delivered file. Excludes the row number column, which is derived from row order."""
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != self.row_number
        }

    @property
    def required_file_columns(self) -> list[str]:
        return [name for name in self.file_columns if name not in self.optional]

    def validate(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns cast to their declared types, or raise ``SchemaError`` listing all violations."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} is missing"
            for name in self.columns
            if name not in actual_types and name not in self.optional
        ]
        present_columns = {
            name: data_type
            for name, data_type in self.columns.items()
            if name in actual_types
        }
        for name, data_type in present_columns.items():
            if actual_types[name].split("(")[0] not in _COMPATIBLE_TYPES.get(
                data_type, (data_type,)
            ):
                errors.append(f"{name} is {actual_types[name]}, not {data_type}")
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in present_columns.items()
            )
        )


TRANSACTIONS = TableSchema(
    "acct_transaction",
    {
        "txn_id": "bigint",
        "from_acct": "string",
        "from_acct_type": "int",
        "to_acct": "string",
        "to_acct_type": "int",
        "txn_amt": "double",
        "txn_date": "int",
        "txn_time": "string",
        "currency_type": "string",
        "channel_type": "string",
    },
    optional=("from_acct_type", "to_acct_type"),
    row_number="txn_id",
)
ALERTS = TableSchema("acct_alert", {"acct": "string", "event_date": "int"})
SCORING_LIST = TableSchema(
    "acct_predict", {"row_no": "bigint", "acct": "string"}, row_number="row_no"
)
DELIVERED_FILES = TableSchema(
    "csv_files",
    {
        "file_id": "bigint",
        "delivery_id": "bigint",
        "file_name": "string",
        "content": "binary",
    },
)
EXTERNAL_SCORES = TableSchema(
    "external_scores", {"acct": "string", "model_name": "string", "prob": "double"}
)
RATES = TableSchema("exchange_rates", {"currency": "string", "rate": "double"})
NETWORK_WEIGHTS = TableSchema(
    "network_weights",
    {
        "tensor_name": "string",
        "input_names": "array<string>",
        "width": "int",
        "weights": "array<double>",
        "bias": "array<double>",
    },
)
TREE_NODES_TYPE = (
    "array<struct<feature:string,threshold:double,left_child:int,right_child:int,"
    "gain:double,cover:double,leaf_value:double>>"
)
BOOSTED_TREES = TableSchema(
    "boosted_trees",
    {"tree_id": "bigint", "fold": "int", "round_no": "int", "nodes": TREE_NODES_TYPE},
)

# Schemas of the three files in each delivery.
DELIVERED_TABLES = (TRANSACTIONS, ALERTS, SCORING_LIST)


@dataclass(frozen=True)
class Inputs:
    """Inputs of a scoring run, validated for required columns and types."""

    transactions: DataFrame
    alerts: DataFrame
    scoring_list: DataFrame
    rates: Mapping[str, float]

    def __post_init__(self) -> None:
        for schema, df in zip(
            DELIVERED_TABLES, (self.transactions, self.alerts, self.scoring_list)
        ):
            schema.validate(df)


@dataclass
class Tables:
    """Reader for a directory with one ``NAME.parquet`` per input table. Tables are loaded and validated lazily."""

    spark: SparkSession
    folder: str

    def read(self, schema: TableSchema) -> DataFrame:
        return schema.validate(
            self.spark.read.parquet(f"{self.folder}/{schema.name}.parquet")
        )

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read(TRANSACTIONS)

    @cached_property
    def alerts(self) -> DataFrame:
        return self.read(ALERTS)

    @cached_property
    def scoring_list(self) -> DataFrame:
        return self.read(SCORING_LIST)

    @cached_property
    def rates(self) -> dict[str, float]:
        return dict(collect_bounded(self.read(RATES), MAX_CURRENCIES, "exchange rates"))

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.transactions, self.alerts, self.scoring_list, self.rates)
