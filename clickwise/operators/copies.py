"""Partial map-side deduplication to reduce shuffle skew caused by heavily duplicated rows."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clickwise.functions.sql import quoted


def deduplicate_within_batches(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Supports streaming; only the key columns leave the JVM."""

    @arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        key_names = [str(i) for i in range(len(columns))]
        mask = np.zeros(len(columns[0]), bool)
        indexed_keys = pa.table([*columns, np.arange(len(mask))], [*key_names, "place"])
        mask[
            indexed_keys.group_by(key_names, use_threads=False)
            .aggregate([("place", "min")])["place_min"]
            .to_numpy()
        ] = True
        return pa.array(mask)

    return df.filter(is_first.asNondeterministic()(*map(quoted, key_columns)))
