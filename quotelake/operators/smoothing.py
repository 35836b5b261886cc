"""Exponentially weighted moving averages (EWMA), a recurrence that window functions can't express."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from quotelake.schema import extend_schema


class EwmaSpec(NamedTuple):
    """An output column holding the EWMA of `source` with smoothing factor `weight`, seeded with the first value."""

    name: str
    source: str
    weight: float


def with_ewma(
    df: DataFrame, key: str, order_by: str, specs: Sequence[EwmaSpec]
) -> DataFrame:
    """Add one EWMA column per spec, computed per `key`. A spec may use an earlier spec's output as its source.

    Sorted rows are streamed in Arrow batches, each of which may contain many series. Only the last
    output row is carried between batches, so a full series never has to fit in memory.
    """
    schema = extend_schema(df, ", ".join(f"{spec.name} double" for spec in specs))
    sorted_df = df.repartition(key).sortWithinPartitions(key, order_by)
    return sorted_df.mapInPandas(
        lambda batches: _compute_ewma_batches(batches, key, specs), schema
    )


def _compute_ewma_batches(
    batches: Iterable[pd.DataFrame], key: str, specs: Sequence[EwmaSpec]
) -> Iterator[pd.DataFrame]:
    last_row = None
    for batch in batches:
        if batch.empty:
            continue
        n_seed_rows = int(last_row is not None)
        keys = pd.concat([last_row[key], batch[key]]) if n_seed_rows else batch[key]
        group_ids = pd.factorize(keys)[0]
        for name, source, alpha in specs:
            # An EWMA is seeded with its first value, so prepending the last result continues a series across batches.
            values = (
                pd.concat([last_row[name], batch[source]], ignore_index=True)
                if n_seed_rows
                else batch[source]
            )
            batch[name] = (
                values.groupby(group_ids)
                .ewm(alpha=alpha, adjust=False)
                .mean()
                .to_numpy()[n_seed_rows:]
            )
        last_row = batch.tail(1)
        yield batch
