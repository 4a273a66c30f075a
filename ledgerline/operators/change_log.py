"""Replay of an ordered log of create, update and delete requests on tasks.

Whether a request succeeds, and what the task looks like afterwards, depends on the requests before it.
They are not applied in a loop: a task cannot come back after its deletion, and an update replaces only
the columns that it sends, so each result follows from the first earlier deletion and the last earlier
value of each column.  Both are running values over the task's requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SENDABLE = ["title", "description", "status", "assigned_to"]
TASK_COLUMNS = ["title", "description", "status", "project_id", "assigned_to"]
#: The log is cut into so many stretches, so that a task with very many requests is spread over tasks of the cluster.
STRETCHES = 64


def _sends(column: str) -> Column:
    return F.coalesce(F.array_contains("sent", column), F.lit(False))


def _with_faults(changes: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``fault``: what is wrong with a request whatever was done before; null if nothing is."""
    project = projects.select(F.col("id").alias("_project")).distinct()
    user = users.select(F.col("id").alias("_user")).distinct()
    create, update = F.col("action") == "create", F.col("action") == "update"
    sets = lambda column: create | (update & _sends(column))
    known = changes.join(project, F.col("project_id") == F.col("_project"), "left").join(
        user, F.col("assigned_to") == F.col("_user"), "left")
    fault = (F.when(~F.coalesce(F.col("action").isin("create", "update", "delete"), F.lit(False)), "unknown_action")
             .when(sets("title") & F.col("title").isNull(), "missing_title")
             .when(create & F.col("_project").isNull(), "unknown_project")
             .when(sets("assigned_to") & F.col("assigned_to").isNotNull() & F.col("_user").isNull(), "unknown_user"))
    return known.withColumn("fault", fault).drop("_project", "_user")


def _stretch(changes: DataFrame) -> Column:
    """Number of the stretch of the log that a request lies in."""
    shares = [i / STRETCHES for i in range(1, STRETCHES)]
    cuts = changes.agg(F.percentile_approx("change_id", shares)).first()[0] or []
    return F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"),
                           lambda cut: cut < F.col("change_id")))


def _replayed(moves: DataFrame) -> DataFrame:
    """Outcome of updates and deletions of known tasks, with the task as each leaves it.

    Running values are computed within each stretch of a task's requests; one row per stretch then carries
    what the earlier stretches left behind.
    """
    deletes = F.col("action") == "delete"
    value = {c: F.when((F.col("action") == "update") & F.col("fault").isNull() & _sends(c), F.struct(F.col(c).alias("v")))
             for c in SENDABLE}
    moves = moves.withColumns({f"_set_{c}": v for c, v in value.items()} | {"_stretch": _stretch(moves)})
    own = Window.partitionBy("task_id", "_stretch").orderBy("change_id")
    left = moves.groupBy("task_id", "_stretch").agg(
        F.max(deletes).alias("_gone"),
        *[F.max_by(f"_set_{c}", F.when(F.col(f"_set_{c}").isNotNull(), F.col("change_id"))).alias(c) for c in SENDABLE])
    earlier = Window.partitionBy("task_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select("task_id", "_stretch", F.max("_gone").over(earlier).alias("_was_gone"),
                          *[F.last(c, True).over(earlier).alias(f"_carried_{c}") for c in SENDABLE])
    running = moves.withColumns(
        {"_gone": F.max(deletes).over(own.rowsBetween(Window.unboundedPreceding, -1))}
        | {f"_now_{c}": F.last(f"_set_{c}", True).over(own.rowsBetween(Window.unboundedPreceding, 0)) for c in SENDABLE})
    state = running.join(carried, ["task_id", "_stretch"])
    gone = F.coalesce("_gone", F.lit(False)) | F.coalesce("_was_gone", F.lit(False))
    outcome = F.when(gone, "not_found").otherwise(F.coalesce("fault", F.lit("applied")))
    shown = (outcome == "applied") & ~deletes
    after = {c: F.coalesce(f"_now_{c}", f"_carried_{c}", F.struct(F.col(f"_old.{c}").alias("v")))["v"] for c in SENDABLE}
    after["project_id"] = F.col("_old.project_id")
    return state.select("change_id", "action", "task_id", outcome.alias("outcome"),
                        *[F.when(shown, after[c]).alias(c) for c in TASK_COLUMNS])


def replay_changes(tasks: DataFrame, changes: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """The result of each request when all are applied one by one, by ascending ``change_id``.

    ``changes`` has ``change_id``, ``action``, ``task_id``, ``sent`` (the columns that an update sets, nulls
    included) and the task columns.  ``outcome`` is ``applied`` or the first reason against it:
    ``unknown_action``, ``not_found``, ``missing_title``, ``unknown_project`` or ``unknown_user``; rejected
    requests alter nothing.  Created tasks get ids above all that tasks or requests name, in the order of the
    requests.  The task columns show the task right after the request, null if it was rejected or deleted.
    """
    checked = _with_faults(changes, projects, users)
    on_task = F.coalesce(F.col("action").isin("update", "delete"), F.lit(False))
    old = tasks.select(F.col("id").alias("_id"), F.struct(*TASK_COLUMNS).alias("_old"))
    known = checked.filter(on_task & F.col("task_id").isNotNull()).join(old, F.col("task_id") == F.col("_id"), "left")
    nothing = [F.lit(None).cast(tasks.schema[c].dataType).alias(c) for c in TASK_COLUMNS]
    unknown = known.filter(F.col("_id").isNull()).select("change_id", "action", "task_id").unionByName(
        checked.filter(on_task & F.col("task_id").isNull()).select("change_id", "action", "task_id")).select(
        "change_id", "action", "task_id", F.lit("not_found").alias("outcome"), *nothing)
    top = F.greatest(F.coalesce(tasks.agg(F.max("id")).scalar(), F.lit(0)),
                     F.coalesce(changes.agg(F.max("task_id")).scalar(), F.lit(0)))
    fine = F.col("fault").isNull()
    made = checked.filter(~on_task).select(
        "change_id", "action",
        F.when(F.col("action") != "create", F.col("task_id"))
        .when(fine, top + 1 + F.col("change_id") - changes.agg(F.min("change_id")).scalar()).alias("task_id"),
        F.coalesce("fault", F.lit("applied")).alias("outcome"),
        *[F.when(fine, F.coalesce("status", F.lit("pending")) if c == "status" else F.col(c)).alias(c)
          for c in TASK_COLUMNS])
    return _replayed(known.filter(F.col("_id").isNotNull())).unionByName(unknown).unionByName(made)


def changed_tasks(tasks: DataFrame, results: DataFrame) -> DataFrame:
    """The tasks after all requests in ``results``, as ``replay_changes`` returns them."""
    last = results.filter("outcome = 'applied'").groupBy(F.col("task_id").alias("id")).agg(
        F.max_by(F.struct("action", *TASK_COLUMNS), "change_id").alias("_last"))
    now = lambda c: F.when(F.col("_last").isNull(), F.col(c)).otherwise(F.col(f"_last.{c}")).alias(c)
    return tasks.join(last, "id", "full").filter("_last is null or _last.action != 'delete'").select(
        *[now(c) if c in TASK_COLUMNS else F.col(c) for c in tasks.columns])
