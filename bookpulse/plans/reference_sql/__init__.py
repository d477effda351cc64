"""DuckDB SQL stating what some jobs return, one file per job.

Each file reads the input tables as views named after them (book_reviews,
book_catalog, review_vectors, aspect_prompts, ...).  The tests run the job
and the SQL on the same folder and compare the rows.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``<job>.sql`` in this package."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
