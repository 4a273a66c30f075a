"""Project tracker jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.change_log import changed_tasks, replay_changes
from ledgerline.session import job_folder
from ledgerline.sources.tables import read_table


def run_task_changes_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply the requested changes to the tasks and return the result of each.

    Writes the results, the tasks as they are afterwards and the rejected requests with their reason.
    """
    tasks, users = read_table(spark, root, "tracker_tasks"), read_table(spark, root, "tracker_users")
    projects = users.select(F.explode("projects").alias("p")).select("p.id")
    folder = job_folder(spark, "tracker_changes")
    replay_changes(tasks, read_table(spark, root, "tracker_changes"), projects, users).write.parquet(f"{folder}/results")
    results = spark.read.parquet(f"{folder}/results")
    changed_tasks(tasks, results).write.parquet(f"{folder}/tasks")
    results.filter("outcome != 'applied'").select("change_id", "action", "task_id", "outcome").write.parquet(
        f"{folder}/rejected")
    return results
