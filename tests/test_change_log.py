"""Replay of task changes against applying them one by one."""

import random

import pytest

from ledgerline.operators import change_log
from ledgerline.sources.tables import read_table

# Tasks and requests below are made up for the tests.
TASK = "id bigint, title string, description string, status string, project_id bigint, assigned_to bigint"
CHANGE = ("change_id bigint, action string, task_id bigint, sent array<string>, title string, description string, "
          "status string, project_id bigint, assigned_to bigint")
FIELDS = ["title", "description", "status", "project_id", "assigned_to"]


def one_by_one(tasks, changes, projects, users):
    state = {t["id"]: {c: t[c] for c in FIELDS} for t in tasks}
    top = max([0, *state, *[c["task_id"] or 0 for c in changes]])
    first, results = min((c["change_id"] for c in changes), default=0), {}
    for c in sorted(changes, key=lambda c: c["change_id"]):
        action, task, outcome = c["action"], c["task_id"], "applied"
        new = {f: c[f] for f in FIELDS if action == "create" or f in (c["sent"] or []) and f != "project_id"}
        if action not in ("create", "update", "delete"):
            outcome = "unknown_action"
        elif action != "create" and task not in state:
            outcome = "not_found"
        elif action != "delete" and "title" in new and new["title"] is None:
            outcome = "missing_title"
        elif action == "create" and c["project_id"] not in projects:
            outcome = "unknown_project"
        elif action != "delete" and new.get("assigned_to") is not None and new["assigned_to"] not in users:
            outcome = "unknown_user"
        if action == "create":
            task = top + 1 + c["change_id"] - first if outcome == "applied" else None
        if outcome == "applied" and action == "create":
            state[task] = {**new, "status": new["status"] or "pending"}
        elif outcome == "applied" and action == "update":
            state[task].update(new)
        elif outcome == "applied":
            del state[task]
        shown = state[task] if outcome == "applied" and action != "delete" else dict.fromkeys(FIELDS)
        results[c["change_id"]] = (action, task, outcome, *[shown[f] for f in FIELDS])
    return results, {(i, *[t[f] for f in FIELDS]) for i, t in state.items()}


def check(spark, tasks, changes, projects, users):
    t, c = spark.createDataFrame(tasks, TASK), spark.createDataFrame(changes, CHANGE)
    ids = lambda values: spark.createDataFrame([(v,) for v in values], "id bigint")
    results = change_log.replay_changes(t, c, ids(projects), ids(users))
    expected, state = one_by_one([r.asDict() for r in t.collect()], [r.asDict() for r in c.collect()], projects, users)
    assert {r[0]: tuple(r[1:]) for r in results.collect()} == expected
    assert {tuple(r) for r in change_log.changed_tasks(t, results).collect()} == state


def test_every_outcome_and_busy_tasks(spark):
    rand = random.Random(6)
    tasks = [(i, f"task {i}", None, rand.choice([None, "done"]), 1, None) for i in range(1, 30)]
    changes = []
    for i in rand.sample(range(10, 900), 600):
        action = rand.choice(["create", "update", "update", "update", "update", "delete" if rand.random() < 0.3 else "update", "Update"])
        task = None if action == "create" else rand.choice([1, 1, 1, rand.randint(1, 33), None])
        if action == "delete" and task == 1 and i < 700:
            task = 2
        sent = rand.choice([None, [], rand.sample(FIELDS + ["other"], 3), ["title"]]) if action == "update" else None
        changes.append((i, action, task, sent, rand.choice([None, f"t{i}", f"u{i}"]), rand.choice([None, "d"]),
                        rand.choice([None, "done"]), rand.choice([1, 2, 9, None]), rand.choice([None, 5, 6, 99])))
    check(spark, tasks, changes, {1, 2}, {5, 6})


@pytest.mark.parametrize("tasks,changes", [([], []), ([(1, "a", None, None, 1, None)], []),
                                           ([], [(1, "create", None, None, "t", None, None, 1, None)])])
def test_empty_tables(spark, tasks, changes):
    check(spark, tasks, changes, {1}, set())


def test_given_tables(spark, sf0001):
    users = read_table(spark, sf0001, "tracker_users").collect()
    check(spark, [tuple(r) for r in read_table(spark, sf0001, "tracker_tasks").select(
        "id", *FIELDS).collect()], [tuple(r) for r in read_table(spark, sf0001, "tracker_changes").select(
            "change_id", "action", "task_id", "sent", *FIELDS).collect()],
          {p.id for u in users for p in u.projects}, {u.id for u in users})
