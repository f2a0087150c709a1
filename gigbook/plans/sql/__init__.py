"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` computes the result of the job of that name over views
named like the tables (``log_lines``, ``city``, ``venue``, ``band``,
``concert``). Shared common table expressions are written once and named
by placeholders: ``{log}`` (``log_ctes.sql``: the split, parsed, checked
and typed log), ``{load:prefix}``, ``{load:typed}`` and ``{load:reset}``
(``load_ctes.sql``: the rows a load appends, from the valid prefix, from all
good lines, or into emptied tables) and ``{listing}`` (``listing_ctes.sql``).
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.endswith("_ctes.sql")
    )


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with shared pieces filled in."""
    load = _read("load_ctes")
    pieces = {
        "{log}": _read("log_ctes"),
        "{load:prefix}": load.replace("{rows}", "prefix").replace("{keep}", "true"),
        "{load:typed}": load.replace("{rows}", "typed").replace("{keep}", "true"),
        "{load:reset}": load.replace("{rows}", "prefix").replace("{keep}", "false"),
        "{listing}": _read("listing_ctes"),
    }
    text = _read(name)
    for key, value in pieces.items():
        text = text.replace(key, value)
    return text
