"""Reference DuckDB SQL that defines the expected output of each job.

The statements live in ``sql`` folders next to the jobs. They favor clarity over scalability, and
the tests compare the Spark jobs against them. A statement can reference another by name, or as
``{{clean_orders first_orders=other_orders}}`` to run it against different tables.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_TABLE_NAME = re.compile(r"(?:\bFROM\s+|\bJOIN\s+|\w=)(\w+)")
_TEMPLATE_REFERENCE = re.compile(r"\{\{(\w+)([^}]*)\}\}")


def find_statement_files(extra_folders: Iterable[Path] = ()) -> dict[str, Path]:
    folders = (Path(__file__).parent, *extra_folders)
    return {
        file.stem: file
        for folder in folders
        for file in sorted(folder.glob("*/sql/*.sql"))
    }


def build_statement(name: str, extra_folders: Iterable[Path] = ()) -> str:
    """Build the named statement with its dependencies as CTEs, so it reads only input tables."""
    return _assemble_ctes(name, find_statement_files(extra_folders), {})


def _assemble_ctes(
    name: str, files: Mapping[str, Path], table_overrides: Mapping[str, str]
) -> str:
    ctes = {
        table: f"SELECT * FROM {replacement}"
        for table, replacement in table_overrides.items()
    }

    def expand_template(match: re.Match) -> str:
        return f"({_assemble_ctes(match[1], files, dict(override.split('=') for override in match[2].split()))})"

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for table in _TABLE_NAME.findall(sql):
            if table in files and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _TEMPLATE_REFERENCE.sub(expand_template, sql)

    add_cte(name)
    definitions = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
