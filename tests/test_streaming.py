"""Change streams: results equal the batch formulation, whatever the file split, and restarts redo nothing."""

import os

import pytest

from docfold import schemas


def split_changes(spark, src_root, dst_root, parts=4):
    """Copy a catalog, with the change table stored as several files in a folder (arrival order kept)."""
    for name in ["filmwork", "genre", "person", "genre_filmwork", "person_filmwork", "sync_cursors"]:
        os.symlink(os.path.join(src_root, name + ".parquet"), os.path.join(dst_root, name + ".parquet"))
    df = spark.read.schema(schemas.FILMWORK_CHANGES).parquet(os.path.join(src_root, "filmwork_changes.parquet"))
    rows = df.collect()
    n = len(rows)
    folder = os.path.join(dst_root, "filmwork_changes.parquet")
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        spark.createDataFrame(chunk, schemas.FILMWORK_CHANGES).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
    return dst_root


def split_folder(spark, sf0001, tmp_dir):
    root = os.path.join(tmp_dir, "catalog")
    os.makedirs(root)
    split_changes(spark, sf0001, root)
    # The stream watches one folder: move the part files up into it.
    folder = os.path.join(root, "filmwork_changes.parquet")
    for sub in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, sub)):
            if f.endswith(".parquet"):
                os.replace(os.path.join(folder, sub, f), os.path.join(folder, f"{sub}-{f}"))
    return root


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_feed_stream_equals_batch(spark, sf001, tmp_dir):
    from docfold.plans import feed
    from docfold.streaming.feed import FeedStreamLoad
    root = os.path.join(tmp_dir, "feed")
    folder = os.path.join(root, "document_feed.parquet")
    rows = spark.read.schema(schemas.DOCUMENT_FEED).parquet(os.path.join(sf001, "document_feed.parquet")).collect()
    for i in range(3):
        chunk = rows[i * len(rows) // 3:(i + 1) * len(rows) // 3]
        spark.createDataFrame(chunk, schemas.DOCUMENT_FEED).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        for f in os.listdir(f"{folder}/tmp{i}"):
            if f.endswith(".parquet"):
                os.replace(f"{folder}/tmp{i}/{f}", f"{folder}/part{i}-{f}")
    load = FeedStreamLoad(spark, root, os.path.join(tmp_dir, "out"))
    load.run(max_files_per_trigger=1)
    load.run()  # a restart finds nothing new
    cols = ["index_name", "id", "feed_id"]
    assert as_set(load.result(), cols) == as_set(feed.feed_documents_load(spark, sf001), cols)
