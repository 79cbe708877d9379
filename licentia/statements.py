"""Reference SQL for each query, used to validate the Spark jobs against DuckDB.

Each statement is a ``.sql`` file next to its query's code. A ``${name}`` placeholder includes the
contents of another such file. Input tables must be registered as views with matching names.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all SQL statements in this package and ``extra_folders``, keyed by name, with includes expanded."""
    folders = (Path(__file__).parent, *extra_folders)
    files = {file.stem: file for folder in folders for file in folder.rglob("*.sql")}

    @cache
    def render_sql(name: str) -> str:
        template = Template(files[name].read_text(encoding="utf-8"))
        return template.substitute(
            {include: render_sql(include) for include in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in files}
