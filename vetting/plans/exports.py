"""Jobs that bring the all-text HR export into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetting.operators.convert import convert_lines, decimal_number, short_date, split_lines, whole_number
from vetting.session import work_dir
from vetting.sources.warehouse import read_table

# How each column of the export that is not text is written.
STAFF_TYPES = {"emp_no": whole_number, "hire_date": short_date, "salary": whole_number, "commission_pct": decimal_number,
               "manager_id": whole_number, "department_id": whole_number}


def load_staff_export(spark: SparkSession, data_dir: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Write the sound lines of the HR export as typed rows to ``table`` and the others as they are to ``quarantine``.

    Both are folders of Parquet files, appended to; without a path each run
    writes to new ones.  Returns every line converted, with the columns that
    kept it out of the table.
    """
    converted = convert_lines(read_table(spark, data_dir, "staff_csv"), STAFF_TYPES, "emp_no")
    sound, rejected = split_lines(converted)
    sound.write.mode("append").parquet(table or work_dir(spark, "staff"))
    rejected.write.mode("append").parquet(quarantine or work_dir(spark, "staff_rejected"))
    return converted.drop("line")
