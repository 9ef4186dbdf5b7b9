"""Tool-call log jobs: validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.tools import validate_calls
from tessera.session import work_dir
from tessera.sources.landed import read_table
from tessera.sources.tables import write_version


def validated_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_calls(read_table(spark, tables_dir, "tool_calls"))


def tool_call_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct call marked valid or not; invalid calls land in a quarantine table."""
    v = validated_calls(spark, tables_dir)
    quarantine = f"{work_dir(spark, 'tool_validation')}/quarantine"
    write_version(v.where(~F.col("valid")).select("call_id", "called_at", "tool", "arguments", "reason"),
                  quarantine)
    return v.select("call_id", "tool", "valid")
