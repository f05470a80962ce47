"""Read tables from a folder of Parquet files and give them fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revpulse import schemas


def conform(df: DataFrame, schema: T.StructType,
            defaults: dict[str, Column] | None = None) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types.

    A column the input lacks is filled with its default from ``defaults`` or
    NULL; a column that is present keeps its values, NULLs included.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            src = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                src = src.cast(f.dataType)
            cols.append(src.alias(f.name))
        else:
            default = defaults.get(f.name, F.lit(None))
            cols.append(default.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stored_defaults() -> dict[str, dict[str, Column]]:
    """Defaults a writer gets for omitted columns of the stored tables."""
    return {
        "products": {"created_at": F.current_date()},
        "reviews": {"helpful_cnt": F.lit(0), "collected_at": F.current_timestamp()},
        "review_keywords": {"frequency": F.lit(1)},
    }


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table and conform it to the named schema."""
    return conform(spark.read.parquet(path), schemas.TABLES[name])


@dataclass
class Tables:
    """Lazily loaded tables of one folder, each at ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.path(name), name)
        return self._cache[name]


def read_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
