"""Constraint-checked batch changes to users, projects and tasks.

Row-at-a-time create/update/delete calls are restated as jobs over a whole
batch of changes: each operator takes the table and a DataFrame of changes
and returns ``(new_table, rejected)``.  Constraint checks are joins against
the (distinct) keys of the parent tables and per-key counts inside the batch,
so nothing is collected and every check runs in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plausible e-mail address: something, '@', something, '.', something, no spaces.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


@dataclass
class TableSpec:
    """What a table requires: key, required and unique fields, e-mail fields,
    foreign keys ``{column: (parent_name, required, reason)}``, defaults, and
    fields that cannot change after insert."""
    key: str = "id"
    required: list[str] = field(default_factory=list)
    unique: list[str] = field(default_factory=list)
    emails: list[str] = field(default_factory=list)
    foreign: dict[str, tuple[str, bool, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    fixed: list[str] = field(default_factory=list)


USERS = TableSpec(required=["username", "email"], unique=["username", "email"], emails=["email"],
                  defaults={"is_active": True})
PROJECTS = TableSpec(required=["title"], foreign={"owner_id": ("users", True, "unknown_owner")}, fixed=["owner_id"])
TASKS = TableSpec(required=["title"], foreign={"project_id": ("projects", True, "unknown_project"),
                                               "assigned_to": ("users", False, "unknown_assignee")},
                  defaults={"status": "pending"}, fixed=["project_id"])


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c.cast("string")) == "")


def _clashes(rows: DataFrame, unique: list[str], owner: str, order_by: list[str]) -> DataFrame:
    """``rows`` with ``reason`` also set where a unique value belongs to an earlier accepted row.

    Rows without a reason count in ``order_by`` order; a row is refused if an accepted one of another
    ``owner`` came first with one of its values.  Refused rows block nobody, so in each pass the rows that no
    open row precedes are accepted, and those that clash with them refused, until none is open.  There are
    as many passes as the longest chain of rows that depend on each other, which is short in practice.
    """
    from ledgerline.operators.keys import _materialized, assign_keys
    numbered = assign_keys(rows, "_seq", order_by)
    own = F.col("_seq") if owner == "_seq" else F.col(owner)
    open_ = _materialized(numbered.filter("reason is null").select("_seq", own.alias("_own"), *unique), "open_rows")
    refused = []
    while not open_.isEmpty():
        free = open_
        for c in unique:
            first = open_.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min(F.struct("_seq", "_own")).alias("_first"))
            other = open_.join(first, c).filter(F.col("_own") != F.col("_first._own")).groupBy(c).agg(
                F.min("_seq").alias("_other"))
            free = free.join(first, c, "left").join(other, c, "left").filter(
                F.col(c).isNull() | ((F.col("_own") == F.col("_first._own"))
                                     & (F.col("_other").isNull() | (F.col("_seq") < F.col("_other"))))).drop("_first", "_other")
        free = _materialized(free.select("_seq", "_own", *unique), "accepted_rows")
        rest = open_.join(free.select("_seq"), "_seq", "left_anti")
        for c in unique:
            holder = free.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min("_own").alias("_a"), F.max("_own").alias("_b"))
            rest = rest.join(holder, c, "left").withColumn(
                f"_c_{c}", (F.col("_a") != F.col("_own")) | (F.col("_b") != F.col("_own"))).drop("_a", "_b")
        clash = F.coalesce(*[F.when(F.col(f"_c_{c}"), F.lit(f"duplicate_{c}")) for c in unique])
        rest = _materialized(rest.withColumn("_clash", clash).select("_seq", "_own", *unique, "_clash"), "open_rows")
        refused.append(rest.filter("_clash is not null").select("_seq", "_clash"))
        open_ = rest.filter("_clash is null").drop("_clash")
    if not refused:
        return numbered.drop("_seq")
    found = refused[0]
    for part in refused[1:]:
        found = found.unionByName(part)
    return numbered.join(found, "_seq", "left").withColumn("reason", F.coalesce("reason", "_clash")).drop("_seq", "_clash")


def check_constraints(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                      existing: DataFrame | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Add ``accepted`` and ``reason`` (the first failing check) to each row.

    Checks in order: required fields (``missing_<field>``), e-mail syntax
    (``invalid_<field>``), foreign keys (the spec's reason; a NULL required
    key fails too), uniqueness
    against the existing table and inside the batch (``duplicate_<field>``).
    Rows with unique fields count in ``order_by`` order (by default, that of all columns): one is refused
    only if an accepted row before it has one of its values; refused rows block nobody.
    """
    out = rows
    reasons: list[Column] = []
    for c in spec.required:
        reasons.append(F.when(_blank(F.col(c)), F.lit(f"missing_{c}")))
    for c in spec.emails:
        reasons.append(F.when(~F.col(c).rlike(EMAIL_PATTERN), F.lit(f"invalid_{c}")))
    for c, (parent, required, why) in spec.foreign.items():
        keys = parents[parent].select(F.col("id").alias(f"_fk_{c}")).distinct().withColumn(f"_ok_{c}", F.lit(True))
        out = out.join(keys, out[c] == keys[f"_fk_{c}"], "left").drop(f"_fk_{c}")
        missing = F.col(f"_ok_{c}").isNull() & (F.col(c).isNotNull() | F.lit(required))
        reasons.append(F.when(missing, F.lit(why)))
    if existing is not None:
        for c in spec.unique:
            taken = existing.select(c).distinct().withColumn(f"_t_{c}", F.lit(True))
            out = out.join(taken, c, "left")
            reasons.append(F.when(F.col(f"_t_{c}").isNotNull(), F.lit(f"duplicate_{c}")))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    helper = [c for c in out.columns if c.startswith(("_ok_", "_t_"))]
    out = out.withColumn("reason", reason).drop(*helper)
    if spec.unique:
        out = _clashes(out, spec.unique, "_seq", order_by or rows.columns)
    return out.withColumn("accepted", F.col("reason").isNull())


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame],
                order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows with fresh ids (after the table's largest id) and defaults.

    Ids are dense in ``order_by`` order, assigned without a global sort
    (``assign_keys`` offset by the table's max id, a scalar subquery).
    """
    from ledgerline.operators.keys import assign_keys
    filled = rows
    for c, v in spec.defaults.items():
        if c in filled.columns:
            filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
        else:
            filled = filled.withColumn(c, F.lit(v))
    checked = check_constraints(filled, spec, parents, existing=table, order_by=order_by)
    accepted = checked.where("accepted").select(*[c for c in table.columns if c != spec.key])
    keyed = assign_keys(accepted, "_new", order_by, start=0)
    top = table.agg(F.coalesce(F.max(spec.key), F.lit(0))).scalar()
    keyed = keyed.withColumn(spec.key, (top + F.col("_new") + 1).cast(table.schema[spec.key].dataType)) \
        .select(*table.columns)
    rejected = checked.where(~F.col("accepted")).drop("accepted")
    return table.unionByName(keyed), rejected


def patch_rows(table: DataFrame, patches: DataFrame, spec: TableSpec,
               parents: dict[str, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates: each patch row has ``id``, ``set_fields`` and new values.

    Only the fields listed in ``set_fields`` change (an explicit NULL is
    applied).  A patch for an unknown id, one that sets a fixed field, or
    one that breaks a required field, an e-mail's syntax or, with ``parents``, a
    foreign key is rejected.  Patches apply in ``seq`` order when a ``seq`` column is given, else in the order of
    all their columns; the last wins per field.  A patch may not set a unique value (``duplicate_<field>``)
    that another row of the table has, even if the batch changes that row, or that an earlier patch gives
    to another row.
    """
    key = spec.key
    known = table.select(F.col(key).alias("_kid")).withColumn("_known", F.lit(True))
    p = patches.join(known, patches[key] == known["_kid"], "left").drop("_kid")
    reasons = [F.when(F.col("_known").isNull(), F.lit("unknown_id"))]
    for c in spec.fixed:
        reasons.append(F.when(F.array_contains("set_fields", c), F.lit(f"fixed_{c}")))
    for c in spec.required:
        if c in patches.columns:
            reasons.append(F.when(F.array_contains("set_fields", c) & _blank(F.col(c)), F.lit(f"missing_{c}")))
    for c in spec.emails:
        if c in patches.columns:
            reasons.append(F.when(F.array_contains("set_fields", c) & ~F.col(c).rlike(EMAIL_PATTERN),
                                  F.lit(f"invalid_{c}")))
    for c, (parent, required, why) in spec.foreign.items():
        if c in patches.columns and c not in spec.fixed and parent in (parents or {}):
            keys = parents[parent].select(F.col("id").alias(f"_fk_{c}")).distinct()
            p = p.join(keys, F.col(c) == F.col(f"_fk_{c}"), "left")
            reasons.append(F.when(F.array_contains("set_fields", c) & F.col(f"_fk_{c}").isNull()
                                  & (F.col(c).isNotNull() | F.lit(required)), F.lit(why)))
    unique = [c for c in spec.unique if c in patches.columns]
    for c in unique:
        holder = table.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias(f"_h_{c}")).agg(
            F.min(key).alias(f"_a_{c}"), F.max(key).alias(f"_b_{c}"))
        p = p.join(holder, F.array_contains("set_fields", c) & (F.col(c) == F.col(f"_h_{c}")), "left")
        reasons.append(F.when((F.col(f"_a_{c}") != F.col(key)) | (F.col(f"_b_{c}") != F.col(key)), F.lit(f"duplicate_{c}")))
    order = ["seq"] if "seq" in patches.columns else patches.columns
    p = p.withColumn("reason", F.coalesce(*reasons)).drop(
        "_known", *[f"_fk_{c}" for c in spec.foreign], *[f"_{x}_{c}" for c in unique for x in "hab"])
    if unique:
        sent = {f"_u_{c}": F.when(F.array_contains("set_fields", c), F.col(c)) for c in unique}
        p = _clashes(p.withColumns(sent), list(sent), key, order).drop(*sent).withColumn(
            "reason", F.regexp_replace("reason", "^duplicate__u_", "duplicate_"))
    good = p.where(F.col("reason").isNull())
    order = F.struct(*order)
    value_cols = [c for c in table.columns if c != key and c in patches.columns]
    agg = good.groupBy(key).agg(*[
        F.max_by(F.struct(F.lit(True).alias("set"), F.col(c).alias("v")),
                 F.when(F.array_contains("set_fields", c), order)).alias(f"_p_{c}") for c in value_cols])
    merged = table.join(agg, key, "left")
    new_table = merged.select(*[
        F.when(F.col(f"_p_{c}.set").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c)
        if c in value_cols else F.col(c) for c in table.columns])
    return new_table, p.where(F.col("reason").isNotNull())


def delete_rows(table: DataFrame, ids: DataFrame, children: list[tuple[DataFrame, str]],
                key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Delete by id unless unknown or still referenced by a child row (no cascade).

    Returns ``(remaining, outcomes)`` where outcomes has one row per distinct
    requested id: ``deleted``, ``unknown`` or ``referenced``.
    """
    req = ids.select(F.col(key)).distinct()
    known = table.select(F.col(key)).distinct().withColumn("_known", F.lit(True))
    refs = None
    for child, fk in children:
        r = child.select(F.col(fk).alias(key)).where(F.col(key).isNotNull()).distinct()
        refs = r if refs is None else refs.unionByName(r)
    out = req.join(known, key, "left")
    if refs is not None:
        out = out.join(refs.distinct().withColumn("_ref", F.lit(True)), key, "left")
    else:
        out = out.withColumn("_ref", F.lit(None).cast("boolean"))
    outcome = (F.when(F.col("_known").isNull(), "unknown").when(F.col("_ref").isNotNull(), "referenced")
               .otherwise("deleted"))
    outcomes = out.select(F.col(key), outcome.alias("outcome"))
    gone = outcomes.where(F.col("outcome") == "deleted").select(key)
    return table.join(gone, key, "left_anti"), outcomes


def resolve_names(tasks: DataFrame, projects: DataFrame, users: DataFrame,
                  project_col: str = "project_id", assignee_col: str = "assigned_to") -> DataFrame:
    """Tasks with project title and assignee name; a miss shows the id, a NULL assignee '-'.

    Parent tables are made unique on their id before joining, so a repeated
    id can never multiply task rows.
    """
    p = projects.groupBy(F.col("id").alias("_pid")).agg(F.first("title").alias("_title"))
    u = users.groupBy(F.col("id").alias("_uid")).agg(F.first("name").alias("_name"))
    j = tasks.join(p, tasks[project_col] == p["_pid"], "left").join(u, tasks[assignee_col] == u["_uid"], "left")
    title = F.when(F.col("_pid").isNotNull(), F.col("_title")).otherwise(F.col(project_col).cast("string"))
    name = (F.when(F.col(assignee_col).isNull(), F.lit("-"))
            .when(F.col("_uid").isNotNull(), F.col("_name")).otherwise(F.col(assignee_col).cast("string")))
    return j.withColumn("project_title", title).withColumn("assignee_name", name) \
        .drop("_pid", "_title", "_uid", "_name")
