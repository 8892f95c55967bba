"""Sources given as a description: folders of Parquet tables, single tables from elsewhere, and ranges of keys."""

import uuid

from pyspark.sql import functions as F
from docfold.sources.tables import key_ranges


def test_every_key_is_in_one_range(spark):
    ids = spark.createDataFrame([(str(uuid.UUID(int=k << 112)),) for k in range(0, 1 << 16, 97)] + [(None,)], "id string")
    for ranges in (1, 2, 7):
        met = [F.coalesce(F.expr(r).cast("int"), F.lit(0)) for r in key_ranges("id", ranges)]
        parts = ids.select(*[m.alias(f"r{k}") for k, m in enumerate(met)]).collect()
        assert all(sum(r) == 1 for r in parts)
        sizes = [sum(r[k] for r in parts) for k in range(ranges)]
        assert max(sizes) - min(sizes) < 5
