"""Run user-supplied Spark SQL against the star schema."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources.warehouse import StarSchema


def read_statement(path: str | Path | None) -> str:
    """Read a SQL statement from a UTF-8 file."""
    if not path:
        raise ValueError(
            "no SQL file given: pass the path of a file that holds one statement"
        )
    if not Path(path).is_file():
        raise FileNotFoundError(f"there is no SQL file at {path}")
    return Path(path).read_text(encoding="utf-8-sig")


def run_sql(spark: SparkSession, star: StarSchema, statement: str) -> DataFrame:
    """Register the three tables as temp views under their table names and run one statement."""
    for table, df in star.by_table():
        df.createOrReplaceTempView(table.name)
    return spark.sql(statement)
