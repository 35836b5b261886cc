"""Streaming deduplication."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def first_seen(stream: DataFrame, key_column: str) -> DataFrame:
    """Deduplicate on `key_column`, emitting one row per key in the micro-batch where it first appears.

    Streaming `dropDuplicates` shuffles every duplicate to the one task that holds the key's state, so a
    burst of redeliveries would stall the batch. Each task therefore deduplicates locally first.
    Only the key column is sent to Python.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pa.array(
            pc.index_in(keys, value_set=keys).to_numpy() == np.arange(len(keys))
        )

    return stream.filter(is_first.asNondeterministic()(key_column)).dropDuplicates(
        [key_column]
    )
