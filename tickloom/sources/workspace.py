"""An isolated workspace for the tables and files of a single run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickloom.scratch import new_scratch_path, register_cleanup
from tickloom.sources.tables import sql_text


class Workspace:
    """A temporary catalog database, stored with the run's other files under the shared folder."""

    def __init__(self, spark: SparkSession):
        self.database = f"tickloom_{uuid.uuid4().hex}"
        self.folder = new_scratch_path(spark, "workspace")
        spark.sql(
            f"CREATE DATABASE {self.database} LOCATION {sql_text(self.path('tables'))}"
        )
        register_cleanup(lambda: spark.sql(f"DROP DATABASE {self.database} CASCADE"))

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace."""
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        """Return the path of a folder in the workspace."""
        return f"{self.folder}/{name}"

    def view(self, df: DataFrame, name: str) -> str:
        """Register ``df`` as a temp view and return its name, for use as a job's source table."""
        view_name = f"{self.database}_{name}"
        df.createTempView(view_name)
        return view_name
