"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/<name>.sql`` file computes one result over the source tables,
registered as views under their table names.  They are independent
formulations used to check the Spark plans; the mapping below names the
query each one checks.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# query name -> reference file; the results have flat, scalar columns.
FLAT = {
    "movie_source_rows": "movie_source_rows",
    "orphan_roots": "orphan_roots",
    "dangling_links": "dangling_links",
    "duplicate_links": "duplicate_links",
    "stale_movies_after_child_change": "stale_movies_after_child_change",
    "stale_embeds_after_film_change": "stale_embeds_after_film_change",
    "effective_cursors": "effective_cursors",
    "changed_roots": "changed_roots",
    "pending_counts": "pending_counts",
    "next_movie_page": "next_movie_page",
    "sync_page_plan": "sync_page_plan",
    "missed_late_changes": "missed_late_changes",
    "timestamp_cursor_losses": "timestamp_cursor_losses",
    "legacy_genre_split": "legacy_genre_split",
    "legacy_credit_unpack": "legacy_credit_unpack",
    "movie_nested_credits": "movie_nested_credits",
    "reject_reasons_summary": "reject_reasons_summary",
    "frequent_collaborators": "frequent_collaborators",
}

# query name -> reference file; the results hold lists, nested objects or 32-bit floats.
NESTED = {
    "credits_by_film_role": "credits_by_film_role",
    "keyword_index_all": "keyword_index_all",
    "film_version_history": "film_version_history",
}


def sql(name: str) -> str:
    """The reference SQL ``name``; ``{other}`` inside a file is replaced by the SQL of file ``other``."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    for ref in sorted({m[1:-1] for m in _refs(text)}):
        text = text.replace("{" + ref + "}", "\n" + sql(ref).rstrip().rstrip(";") + "\n")
    return text


def _refs(text: str) -> list[str]:
    import re
    return re.findall(r"\{[a-z_]+\}", text)


def reference_sql() -> dict[str, str]:
    """Reference SQL of the queries whose results are flat tables."""
    return {q: sql(f) for q, f in FLAT.items()}


def all_reference_sql() -> dict[str, str]:
    return {q: sql(f) for q, f in {**FLAT, **NESTED}.items()}
