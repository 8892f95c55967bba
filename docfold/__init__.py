"""docfold: incremental denormalization of relational tables into search-ready documents on Spark.

Source tables (films, genres, people and their many-to-many links) are folded
into nested documents, validated against declared schemas, upserted by id into
keyed tables, and analyzed into positional text postings and exact-value
index entries.  Everything runs as DataFrame plans.
"""

__all__ = ["schemas"]
