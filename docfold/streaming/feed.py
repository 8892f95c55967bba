"""The pushed document feed read as a stream.

Each micro-batch is checked exactly like the batch load (``docfold.plans.feed``):
bad messages go to the quarantine keyed by ``feed_id`` and valid ones are
merged into each index keeping the newest ``(received_at, feed_id)`` per
document.  Both merges are idempotent, and each commit records the batch
id, so a replayed batch changes nothing and the final tables equal the
batch load over the same messages, whatever the batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.plans import feed
from docfold.session import ensure_checkpoint_dir
from docfold.sources.store import KeyedTable
from docfold.streaming.changes import read_table_stream, run_stream

INDEX_SCHEMA = "id string, feed_id bigint, received_at timestamp_ntz, document string"


class FeedStreamLoad:
    def __init__(self, spark: SparkSession, root: str, out: str):
        self.spark, self.root, self.out = spark, root, out.rstrip("/")
        self.quarantine = KeyedTable(spark, f"{self.out}/feed_quarantine", "feed_id")
        self.indexes = {i: KeyedTable(spark, f"{self.out}/feed_{i}", "id") for i in feed.INDEXES}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        done = self.quarantine.latest_commit()
        if done and int(done.meta.get("batch_id", -1)) >= batch_id:
            return
        ensure_checkpoint_dir(self.spark)
        checked = feed.checked_feed(feed.parsed_feed(batch)).checkpoint(eager=True)
        newest = feed.newest_valid(checked)
        for index, table in self.indexes.items():
            c = table.latest_commit()
            if c and int(c.meta.get("batch_id", -1)) >= batch_id:
                continue
            rows = newest.where(F.col("index_name") == index).drop("index_name")
            table.upsert(rows, {"batch_id": batch_id}, newest=["received_at", "feed_id"], schema=INDEX_SCHEMA)
        bad = checked.where(F.size("errors") > 0).select("feed_id", "index_name", "errors")
        self.quarantine.upsert(bad, {"batch_id": batch_id})

    def run(self, available_now: bool = True, max_files_per_trigger: int | None = None, interval: str = "60 seconds"):
        w = (read_table_stream(self.spark, self.root, "document_feed", max_files_per_trigger).writeStream
             .foreachBatch(self.process).option("checkpointLocation", f"{self.out}/_checkpoints/feed"))
        return run_stream(w, available_now, interval)

    def result(self) -> DataFrame | None:
        parts = []
        for index, table in self.indexes.items():
            t = table.read(INDEX_SCHEMA)
            if t is not None:
                parts.append(t.select(F.lit(index).alias("index_name"), "id", "feed_id", "received_at", "document"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
