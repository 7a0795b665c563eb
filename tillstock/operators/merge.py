"""Upserts of staging batches into conformed tables (merge_*).

A staging extract lands in nightly batches: the calendar date of
``extracted_at``.  Applying the batches one after another to a table gives a
result that can be stated per key without a loop over batches:

* overwrite: a match always takes the incoming row, so a key holds its row
  from the last batch that carried it.
* if_newer: a match is updated only by a strictly higher version, so a key
  holds the first-applied row among those with the highest version.
* if_changed: a match is replaced when a compared column differs after NULL
  is read as a type default.  The stored row always compares equal to the
  last row seen, so the key holds the first row of its last run of equal rows.
* if_watched_changed: some compares are plain inequalities that a NULL never
  triggers.  That relation is not transitive, so each key's few rows are
  folded in order with a Spark higher-order ``aggregate``.

Every batch is applied in one Spark job: rows are collapsed within their
batch, only keys present in the batch are regrouped with the table, and each
key's history (at most one row per batch) is ranked in a window.  A key with
a NULL part never matches and is inserted as a new row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstock.operators.current import LANDED, VERSION, top_per_group
from tillstock.operators.keys import assign_surrogate_keys
from tillstock.session import work_root

MODES = ("overwrite", "if_newer", "if_changed", "if_watched_changed")
NULL_TIME = dt.datetime(1900, 1, 1)
NULL_DAY = dt.date(1900, 1, 1)


@dataclass(frozen=True)
class MergeSpec:
    """How one staging table is merged into its conformed table.

    keys: the match key.  columns: the stored columns, in order.
    compare: columns compared after NULL is read as '' / 0 / 1900-01-01.
    strict_compare: columns compared with a plain inequality.
    transform: applied to incoming rows on both update and insert.
    loaded_columns: if set, only these are taken from incoming rows; the
        other columns keep their stored value on update and are NULL on insert.
    surrogate_key: name of a generated key fixed at first insert.
    collapse_null_keys: collapse rows whose key has a NULL part within a
        batch too (a NULL part groups with NULL, as in PARTITION BY).
    null_keys_match: let NULL key parts match each other.
    delete_missing: the batches are a full extract, so stored keys they do
        not carry are removed (off by default: nothing is ever deleted).
    """

    keys: tuple[str, ...]
    mode: str
    columns: tuple[str, ...]
    compare: tuple[str, ...] = ()
    strict_compare: tuple[str, ...] = ()
    transform: Callable[[DataFrame], DataFrame] | None = None
    loaded_columns: tuple[str, ...] | None = None
    surrogate_key: str | None = None
    collapse_null_keys: bool = True
    null_keys_match: bool = False
    delete_missing: bool = False
    version: str = VERSION
    landed: str = LANDED

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"unknown merge mode {self.mode!r}")


@dataclass
class MergeResult:
    table: DataFrame
    actions: DataFrame  # one row per incoming row: _batch, _action


def batch_of(landed: str = LANDED) -> Column:
    """The batch of a staging row: the calendar date it was extracted."""
    return F.to_date(F.col(landed))


def _seq(batch: Column) -> Column:
    return (F.datediff(batch, F.lit("1970-01-01").cast("date")) + F.lit(100000)).cast("long")


def _default(dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.TimestampNTZType):
        return F.lit(NULL_TIME).cast("timestamp_ntz")
    if isinstance(dtype, T.TimestampType):
        return F.lit(NULL_TIME).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(NULL_DAY)
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _normalized(df: DataFrame, cols: Sequence[str], prefix: str = "") -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[F.coalesce(F.col(f"{prefix}{c}"), _default(types[c])).alias(c) for c in cols])


def _all_keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def newest_of_batch(rows: DataFrame, spec: MergeSpec) -> tuple[DataFrame, DataFrame]:
    """Rows with their ``_batch``, one per key and batch, and apart from them those that no key can match.

    Rows are dealt by key before anything sorts them: a sort of whole rows as
    they are read outgrows memory, and dealt by key they need no further shuffle
    to follow each key from batch to batch.
    """
    keys = list(spec.keys)
    rows = rows.withColumn("_batch", batch_of(spec.landed))
    matchable = F.lit(True) if spec.null_keys_match else _all_keys_present(keys)
    newest = [F.col(spec.version).desc_nulls_last(), F.col(spec.landed).desc_nulls_last()]
    if spec.collapse_null_keys:
        rows = top_per_group(rows.repartition(*keys), [*keys, "_batch"], newest)
        return rows.filter(matchable), rows.filter(~matchable)
    return top_per_group(rows.filter(matchable).repartition(*keys), [*keys, "_batch"], newest), rows.filter(~matchable)


def merge(target: DataFrame | None, source: DataFrame, spec: MergeSpec, counted: bool = True) -> MergeResult:
    """Apply every batch of ``source`` in date order to ``target`` (None for empty).

    Without ``counted`` only the table is worked out, without writing anything
    on the way; its actions are then not to be used.
    """
    work_root(source.sparkSession)
    keys = list(spec.keys)
    payload = [c for c in spec.columns]
    skey = spec.surrogate_key

    src = source
    if spec.transform is not None:
        src = spec.transform(src)
    if spec.loaded_columns is not None:
        for c in payload:
            if c not in spec.loaded_columns and c not in keys:
                src = src.withColumn(c, F.lit(None).cast(src.schema[c].dataType))
    matchable = F.lit(True) if spec.null_keys_match else _all_keys_present(keys)
    carried = payload + ([spec.landed] if spec.landed not in payload else [])
    src_match, src_loose = (part.withColumn("_seq", _seq(F.col("_batch"))) for part in newest_of_batch(src.select(*carried), spec))

    if target is not None:
        tgt = target.withColumn("_batch", F.lit(None).cast("date")).withColumn("_seq", F.lit(0).cast("long"))
        src_keys = src_match.select(*keys).distinct()
        kept = tgt.join(src_keys, keys, "left_anti")
        touched = tgt.join(src_keys, keys, "left_semi")
        history = touched.unionByName(src_match, allowMissingColumns=True)
        start = int(target.agg(F.max(skey)).first()[0] or 0) if skey else 0
    else:
        kept = None
        history, start = src_match, 0
        if skey is not None:
            history = src_match.withColumn(skey, F.lit(None).cast("long"))

    if spec.mode == "overwrite" and target is None and not counted:
        # the last batch wins, and within it the newest row: one window finds both
        latest = [batch_of(spec.landed).desc_nulls_last(), F.col(spec.version).desc_nulls_last(), F.col(spec.landed).desc_nulls_last()]
        final = top_per_group(src.select(*carried).filter(matchable).repartition(*keys), keys, latest)
        actions = history.select("_batch", F.lit("target").alias("_action"))
    elif spec.mode == "if_watched_changed":
        final, actions = _fold_watched(history, keys, payload, spec, skey, counted)
    else:
        final, actions = _rank_history(history, keys, payload, spec, skey, counted)

    loose = src_loose
    if skey is not None:
        loose = loose.withColumn(skey, F.lit(None).cast("long")).withColumn("_first_seq", F.col("_seq"))
        base = payload + [spec.landed] + ["_first_seq", skey]
        base = list(dict.fromkeys(base))
        # written once: key assignment reads it twice (ranks and bucket sizes)
        keyed = final.select(*base).unionByName(loose.select(*base)).checkpoint(eager=True)
        need = keyed.filter(F.col(skey).isNull())
        have = keyed.filter(F.col(skey).isNotNull())
        order = [F.col("_first_seq")] + [F.col(k).asc_nulls_first() for k in keys] + [
            F.col(spec.version).asc_nulls_first(), F.col(spec.landed).asc_nulls_first()]
        fresh = assign_surrogate_keys(need.drop(skey), skey, order, keys, start=start)
        out_cols = [skey] + payload
        result = have.select(*out_cols).unionByName(fresh.select(*out_cols))
    else:
        out_cols = payload
        result = final.select(*out_cols).unionByName(loose.select(*out_cols))
    if kept is not None and not spec.delete_missing:
        result = result.unionByName(kept.select(*out_cols))

    loose_actions = src_loose.select("_batch", F.lit("insert").alias("_action"))
    return MergeResult(result, actions.unionByName(loose_actions))


def _rank_history(history: DataFrame, keys, payload, spec: MergeSpec, skey, counted: bool):
    w = Window.partitionBy(*keys).orderBy("_seq")
    w_all = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    first = F.row_number().over(w) == 1
    is_target = F.col("_seq") == 0

    if spec.mode == "overwrite":
        changes = F.lit(True)
    elif spec.mode == "if_newer":
        first_version = F.first(F.col(spec.version)).over(w_all)
        prev_max = F.max(F.col(spec.version)).over(w_prev)
        changes = first_version.isNotNull() & F.coalesce(F.col(spec.version) > prev_max, F.lit(False))
    else:
        compare = list(spec.compare) or [c for c in payload if c not in keys and c != spec.landed]
        norm = _normalized(history, compare)
        changes = F.coalesce(norm != F.lag(norm).over(w), F.lit(False))

    kept_label = "ignored" if spec.mode == "if_newer" else "unchanged"
    classified = history.withColumn(
        "_action",
        F.when(is_target, F.lit("target")).when(first, F.lit("insert"))
        .when(changes, F.lit("update")).otherwise(F.lit(kept_label)),
    ).withColumn("_first_seq", F.min("_seq").over(w_all))
    if skey is not None:
        classified = classified.withColumn(skey, F.first(F.col(skey), ignorenulls=True).over(w_all))
    if spec.loaded_columns is not None:
        for c in payload:
            if c not in spec.loaded_columns and c not in keys:
                classified = classified.withColumn(
                    c, F.first(F.when(is_target, F.col(c)), ignorenulls=True).over(w_all))

    if counted:  # written once, so that the table and its counts do not merge twice
        classified = classified.checkpoint()
    stored = classified.filter(F.col("_action").isin("target", "insert", "update"))
    final = top_per_group(stored, keys, [F.col("_seq").desc()])
    actions = classified.filter(~is_target).select("_batch", "_action")
    return final, actions


def _fold_watched(history: DataFrame, keys, payload, spec: MergeSpec, skey, counted: bool):
    types = {f.name: f.dataType for f in history.schema.fields}
    row_cols = ["_seq", "_batch"] + payload + [spec.landed] * (spec.landed not in payload) + (
        [skey] if skey else [])
    rows = history.select(*keys, F.struct(*row_cols).alias("_r"))
    grouped = rows.groupBy(*keys).agg(F.array_sort(F.collect_list("_r")).alias("_rs"))

    def changed(cur: Column, new: Column) -> Column:
        cond = F.lit(False)
        for c in spec.strict_compare:
            cond = cond | F.coalesce(cur[c] != new[c], F.lit(False))
        for c in spec.compare:
            d = _default(types[c])
            cond = cond | (F.coalesce(cur[c], d) != F.coalesce(new[c], d))
        return cond

    head = F.col("_rs")[0]
    first_action = F.when(head["_seq"] == 0, F.lit("target")).otherwise(F.lit("insert"))
    act_type = "struct<_seq:bigint,_batch:date,_action:string>"
    init = F.struct(head.alias("cur"), F.array(F.struct(
        head["_seq"].alias("_seq"), head["_batch"].alias("_batch"), first_action.alias("_action"))
    ).cast(f"array<{act_type}>").alias("acts"))

    def step(acc: Column, x: Column) -> Column:
        upd = changed(acc["cur"], x)
        act = F.struct(x["_seq"].alias("_seq"), x["_batch"].alias("_batch"),
                       F.when(upd, F.lit("update")).otherwise(F.lit("unchanged")).alias("_action"))
        return F.struct(
            F.when(upd, x).otherwise(acc["cur"]).alias("cur"),
            F.array_append(acc["acts"], act).alias("acts"),
        )

    tail = F.slice(F.col("_rs"), 2, F.greatest(F.size("_rs") - 1, F.lit(1)))
    folded = grouped.select(
        F.when(F.size("_rs") > 1, F.aggregate(tail, init, step)).otherwise(init).alias("_f"),
        head["_seq"].alias("_first_seq"),
        *([head[skey].alias("_first_key")] if skey else []),
    )
    if counted:
        folded = folded.checkpoint()
    final = folded.select("_f.cur.*", "_first_seq", *(["_first_key"] if skey else []))
    if skey is not None:
        # the stored key was fixed by the first row of the key
        final = final.withColumn(skey, F.col("_first_key")).drop("_first_key")
    actions = (folded.select(F.explode("_f.acts").alias("_a"))
               .filter(F.col("_a._seq") != 0)
               .select(F.col("_a._batch").alias("_batch"), F.col("_a._action").alias("_action")))
    return final, actions


def action_counts(actions: DataFrame) -> DataFrame:
    """Per extract date: rows inserted, rows that took the place of a stored
    row, rows ignored as not newer, and rows left out as unchanged."""
    return actions.groupBy(F.col("_batch").alias("extract_date")).agg(
        F.count_if(F.col("_action") == "insert").alias("inserted"),
        F.count_if(F.col("_action") == "update").alias("updated"),
        F.count_if(F.col("_action") == "ignored").alias("ignored"),
        F.count_if(F.col("_action") == "unchanged").alias("unchanged"))
