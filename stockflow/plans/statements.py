"""DuckDB reference queries that define each job's expected output independently of Spark."""

import re
from pathlib import Path

PLANS_DIR = Path(__file__).parent
SHARED_SQL_DIR = PLANS_DIR / "shared_sql"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)(?:: ([^}]+))?\}")


def load_statements(*directories: Path) -> dict[str, str]:
    """Recursively load the SQL statements in the given directories, keyed by job name.

    ``${name}`` expands to the contents of ``shared_sql/name.sql``. ``${name: x}`` does the same
    and also substitutes ``x`` for ``$value``.
    """
    files = (
        file for directory in directories for file in sorted(directory.rglob("*.sql"))
    )
    return {
        file.stem: _expand_placeholders(file)
        for file in files
        if file.parent != SHARED_SQL_DIR
    }


def _expand_placeholders(file: Path, value: str | None = None) -> str:
    sql = file.read_text(encoding="utf-8").strip().replace("$value", f"({value})")
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: _expand_placeholders(
            SHARED_SQL_DIR / f"{match[1]}.sql", match[2]
        ),
        sql,
    )
