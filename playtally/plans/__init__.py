"""Predefined jobs. Each takes a SparkSession and a folder of tables, and returns a DataFrame.

Jobs never modify their input. Jobs that write data take an ``output`` folder, which defaults to a
new scratch folder under ``spark.checkpoint.dir``. Rerunning with the same folder incrementally
processes new input files. Report jobs also accept an ``GivenEvents`` as their input.

SQL files next to each topic's ``jobs.py`` provide reference implementations of most jobs in plain
DuckDB SQL, not optimized for scale. The tests validate job results against this reference SQL.
"""

from pathlib import Path

_HERE = Path(__file__).parent

SQL_FILES = {path.stem: path for path in _HERE.glob("*/*.sql")}


def render_standalone_sql(name: str) -> str:
    """Render a SQL file as a self-contained query over views named after the input tables."""
    shared_sql = (_HERE / "shared_definitions.sql").read_text(encoding="utf-8")
    return (
        f"{shared_sql}\nSELECT * FROM (\n{SQL_FILES[name].read_text(encoding='utf-8')})"
    )
