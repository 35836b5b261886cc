"""Many-to-one lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from quotelake.workspace import materialize_as_parquet

BROADCAST_LIMIT_SETTING = "spark.quotelake.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_BYTES_PER_FIELD = 24
_HOT_KEY_FRACTION = 0.001


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one or a few rows per key, and its estimated size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> "Lookup":
        """Materialize `table` and estimate its size."""
        materialized = materialize_as_parquet(table)
        row_bytes = sum(
            _estimate_bytes(col(field.name), field.dataType)
            for field in materialized.schema
        )
        return cls(
            materialized, keys, materialized.agg(F.sum(row_bytes)).first()[0] or 0
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        return self.size_bytes <= int(limit)

    def join(
        self, df: DataFrame, how: str = "inner", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the table with a broadcast join if the table is small enough, otherwise with `join_salted`."""
        if self.is_small:
            return df.join(broadcast(self.table), list(self.keys), how)
        return self.join_salted(df, how, keys_like)

    def join_salted(
        self, df: DataFrame, how: str = "inner", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `df` to the table, salting hot keys to spread them over the shuffle partitions.

        Hot keys are detected in one pass over `df`. A stream can't be scanned in advance, so streaming
        callers must pass `keys_like`, a static DataFrame with a similar key distribution.
        """
        is_hot = _is_hot_key(df if keys_like is None else keys_like, self.keys)
        n_salts = when(
            is_hot, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ).otherwise(1)
        salt_column = unique_column_name(df, "salt")
        salted = df.withColumn(salt_column, pmod(_row_hash(df), n_salts).cast("int"))
        replicated = self.table.withColumn(
            salt_column, explode(sequence(lit(0), n_salts - 1))
        )
        return salted.join(
            replicated.hint("merge"), [*self.keys, salt_column], how
        ).drop(salt_column)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_sizes = transform(
            value, lambda element: _estimate_bytes(element, data_type.elementType)
        )
        payload_bytes = aggregate(
            element_sizes, lit(0).cast("bigint"), lambda total, size: total + size
        )
    else:
        payload_bytes = (
            octet_length(value)
            if isinstance(data_type, StringType | BinaryType)
            else lit(0)
        )
    return zeroifnull(payload_bytes).cast("bigint") + _BYTES_PER_FIELD


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark can't hash."""
    escaped_names = (
        name.replace("`", "``")
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return xxhash64(*(f"`{name}`" for name in escaped_names))


def _is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Flag every key found in at least `_HOT_KEY_FRACTION` of the rows. The sketch holds at most 1,000 hashes."""
    key_hash = xxhash64(*keys)
    frequent_hashes = (
        df.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_FRACTION)
        .first()[0]
    )
    return key_hash.isin(frequent_hashes)
