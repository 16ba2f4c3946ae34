"""Input validation between extraction and cleaning: raw files must exist and contain rows."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patentloom.model import TABLE_NAMES
from patentloom.plans.outputs import csv_path
from patentloom.session import run_concurrently
from patentloom.sources import files
from patentloom.sources.delimited import scan_raw_csv

RAW_INPUTS = tuple(f"raw_{name}" for name in TABLE_NAMES)

_INPUT_STATUS_SCHEMA = pa.schema(
    {
        "input_name": pa.string(),
        "status": pa.string(),
        "row_count": pa.int64(),
        "column_names": pa.string(),
        "size_bytes": pa.int64(),
        "all_good": pa.bool_(),
    }
)


def check_inputs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report each raw file's status as ``missing``, ``empty`` or ``good``, without raising.

    Existing files are listed with their row count, column names and size in bytes. ``all_good`` is
    true only if every file is ``good``.
    """

    def describe_input(name: str) -> dict[str, object]:
        path = csv_path(raw_dir, name)
        if not files.exists(spark, path):
            return {"input_name": name, "status": "missing"}
        df = scan_raw_csv(spark, path)
        row_count = df.count()
        return {
            "input_name": name,
            "status": "good" if row_count else "empty",
            "row_count": row_count,
            "column_names": ",".join(df.columns),
            "size_bytes": files.size_in_bytes(spark, path),
        }

    results = run_concurrently(spark, RAW_INPUTS, describe_input).values()
    all_good = all(result["status"] == "good" for result in results)
    rows = [{**result, "all_good": all_good} for result in results]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _INPUT_STATUS_SCHEMA))


def require_valid_inputs(spark: SparkSession, raw_dir: str) -> None:
    """Raise :class:`MissingInputError` if any raw file is missing or empty; reads one row of each."""

    def get_input_error(name: str) -> str | None:
        path = csv_path(raw_dir, name)
        if not files.exists(spark, path):
            return f"{name} is missing"
        return f"{name} is empty" if scan_raw_csv(spark, path).isEmpty() else None

    if errors := ", ".join(
        filter(None, run_concurrently(spark, RAW_INPUTS, get_input_error).values())
    ):
        raise files.MissingInputError(f"{errors}. Run the extract job again.")
