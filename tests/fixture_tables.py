"""A tiny film catalog with one example of each edge case the builders must handle.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from docfold import schemas


def d(day: str | None):
    return None if day is None else dt.datetime.fromisoformat(day)


FILMWORK = [
    # f2 has no rating and ties with f3; f4 has no genre; f5 has no timestamp.
    ("f1", "Star Road", "The ships are running", 8.6, None, d("2021-01-01")),
    ("f2", "Старые книги", None, None, None, d("2021-01-02")),
    ("f3", "Quiet Sea", None, 7.0, None, d("2021-01-02")),
    ("f4", "Orphan", None, 5.0, None, d("2021-01-03")),
    ("f5", "Undated", None, 6.0, None, None),
]
GENRE = [  # g3 has no films
    ("g1", "Action", "Fast films", None, d("2021-01-01")),
    ("g2", "Sci-Fi", None, None, d("2021-01-02")),
    ("g3", "Unused", None, None, d("2021-01-03")),
]
PERSON = [  # p2 has a comma in the name; p4 has no films
    ("p1", "Ann Lee", None, d("2021-01-01")),
    ("p2", "Bo Ray, Jr.", None, d("2021-01-02")),
    ("p3", "Cy Dunn", None, d("2021-01-03")),
    ("p4", "Di Fox", None, d("2021-01-04")),
]
GENRE_FILMWORK = [("g1", "f1", None), ("g2", "f1", None), ("g2", "f2", None), ("g1", "f3", None),
                  ("g9", "f3", None)]  # g9 dangles
PERSON_FILMWORK = [  # a repeated link, one person in two roles, two directors, an unknown role
    ("p1", "f1", "actor", None), ("p1", "f1", "actor", None), ("p2", "f1", "actor", None),
    ("p1", "f1", "director", None), ("p3", "f1", "director", None), ("p3", "f2", "writer", None),
    ("p3", "f3", "producer", None),
]
SYNC_CURSORS = [("movies", None, None, None)]
FILMWORK_CHANGES = [
    (1, "f1", "Star Road II", None, 9.0, d("2021-02-01"), d("2021-02-01"), "c1"),
    (2, "f1", "Star Road (old)", None, 1.0, d("2021-01-15"), d("2021-02-02"), "c1"),  # late and older
    (2, "f1", "Star Road (old)", None, 1.0, d("2021-01-15"), d("2021-02-02"), "c2"),  # a replayed copy
    (3, "f9", "New Film", None, None, d("2021-02-03"), d("2021-02-03"), "c2"),  # a film not yet in filmwork
]


def write_catalog(spark, root: str, **overrides) -> str:
    tables = {"filmwork": FILMWORK, "genre": GENRE, "person": PERSON, "genre_filmwork": GENRE_FILMWORK,
              "person_filmwork": PERSON_FILMWORK, "sync_cursors": SYNC_CURSORS,
              "filmwork_changes": FILMWORK_CHANGES}
    tables.update(overrides)
    for name, rows in tables.items():
        (spark.createDataFrame(rows, schemas.SOURCE_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(root, name + ".parquet.dir")))
        # Store each table as a single file named like the source tables.
        part = [f for f in os.listdir(os.path.join(root, name + ".parquet.dir")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(root, name + ".parquet.dir", part), os.path.join(root, name + ".parquet"))
    return root
