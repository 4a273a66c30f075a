from ledgerline.operators import changes as C

# Users, projects and tasks below are made up for the tests.


def _users(spark):
    return spark.createDataFrame([(1, "ann", "Ann", "ann@example.com", True), (2, "bob", "Bob", "bob@example.com", True)],
                                 "id bigint, username string, name string, email string, is_active boolean")


def _projects(spark):
    return spark.createDataFrame([(10, "P10", None, 1), (11, "P11", "d", 1)],
                                 "id bigint, title string, description string, owner_id bigint")


def test_check_constraints_reasons(spark):
    tasks = spark.createDataFrame([("t", 10, None), (" ", 10, 1), ("t", 99, 1), ("t", 11, 7), (None, 99, 7)],
                                  "title string, project_id bigint, assigned_to bigint")
    got = [r.reason for r in C.check_constraints(tasks, C.TASKS, {"projects": _projects(spark), "users": _users(spark)})
           .orderBy("project_id", "assigned_to", "title").collect()]
    assert sorted(got, key=str) == sorted([None, "missing_title", "unknown_project", "unknown_assignee", "missing_title"], key=str)


def test_insert_users_unique_and_defaults(spark):
    new = spark.createDataFrame([("cy", "cy@example.com", None), ("ann", "a2@example.com", None),
                                 ("dd", "not-an-email", False), ("ee", "ee@example.com", False)],
                                "username string, email string, is_active boolean")
    table, rejected = C.insert_rows(_users(spark).drop("name"), new, C.USERS, {}, ["username"])
    rows = {r.username: (r.id, r.is_active) for r in table.collect()}
    assert rows["cy"] == (3, True) and rows["ee"] == (4, False) and len(rows) == 4
    assert {r.username: r.reason for r in rejected.collect()} == {"ann": "duplicate_username", "dd": "invalid_email"}


def test_patch_only_sent_fields(spark):
    patches = spark.createDataFrame([(10, "New", None, 5, ["title", "description"]), (11, None, None, 2, ["owner_id"]),
                                     (99, "X", None, None, ["title"]), (11, None, None, None, ["description"])],
                                    "id bigint, title string, description string, owner_id bigint, set_fields array<string>")
    table, rejected = C.patch_rows(_projects(spark), patches, C.PROJECTS)
    rows = {r.id: (r.title, r.description, r.owner_id) for r in table.collect()}
    assert rows == {10: ("New", None, 1), 11: ("P11", None, 1)}
    assert sorted((r.id, r.reason) for r in rejected.collect()) == [(11, "fixed_owner_id"), (99, "unknown_id")]


def test_delete_and_resolve(spark):
    remaining, outcomes = C.delete_rows(_users(spark), spark.createDataFrame([(1,), (2,), (3,), (2,)], "id bigint"),
                                        [(_projects(spark), "owner_id")])
    assert dict(map(tuple, outcomes.collect())) == {1: "referenced", 2: "deleted", 3: "unknown"}
    assert [r.id for r in remaining.collect()] == [1]
    tasks = spark.createDataFrame([(10, 1), (12, None), (11, 5)], "project_id bigint, assigned_to bigint")
    got = sorted((r.project_id, r.project_title, r.assignee_name) for r in C.resolve_names(tasks, _projects(spark), _users(spark)).collect())
    assert got == [(10, "P10", "Ann"), (11, "P11", "5"), (12, "12", "-")]


def test_refused_rows_block_nobody(spark):
    # The first "cy" has an e-mail address that is taken, so the second one may have the name.
    new = spark.createDataFrame([(1, "cy", "ann@example.com"), (2, "cy", "cy@example.com"), (3, "di", "cy@example.com"),
                                 (4, "di", "di@example.com"), (5, "cy", "new@example.com"), (6, "di", "di@example.com")],
                                "n int, username string, email string")
    checked = C.check_constraints(new, C.USERS, {}, _users(spark), ["n"])
    assert {r.n: r.reason for r in checked.collect()} == {
        1: "duplicate_email", 2: None, 3: "duplicate_email", 4: None, 5: "duplicate_username", 6: "duplicate_username"}


def test_patches_keep_names_unique(spark):
    patches = spark.createDataFrame(
        [(1, 1, "bob", ["username"]), (2, 1, "kim", ["username"]), (3, 2, "kim", ["username"]), (4, 1, "kim", ["username"]),
         (5, 2, "lee", ["username"]), (6, 2, "bob", ["username"]), (7, 1, "lee", [])],
        "seq int, id bigint, username string, set_fields array<string>")
    table, rejected = C.patch_rows(_users(spark), patches, C.USERS)
    assert {r.seq: r.reason for r in rejected.collect()} == {1: "duplicate_username", 3: "duplicate_username"}
    assert {r.id: r.username for r in table.collect()} == {1: "kim", 2: "bob"}
