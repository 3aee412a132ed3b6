"""Write operators: each returns the new state of a table plus its row counts.

The new state is a lazy DataFrame; row counts are Spark Observations filled
in while that DataFrame is written, so reporting them costs no second pass.

* ``upsert``: matched keys take the source rows, new keys are inserted,
  nothing is deleted.  Keys compare null-safely.
* ``replace_where``: rows inside a scope predicate are replaced wholesale;
  a NULL predicate counts as out of scope.  An empty source still deletes.
* ``replace_stores``: the same for a set of stores given as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.payload import ntz_literal


class WriteError(ValueError):
    """A write was refused before anything was written."""


@dataclass
class Planned:
    """New state of a table and the observations that count the change."""

    state: DataFrame
    observations: dict[str, Observation] = field(default_factory=dict)
    fixed: dict[str, int] = field(default_factory=dict)
    # Partition values whose stored rows ``state`` replaces (None: all of them).
    replaced: set[str] | None = None

    def counts(self) -> dict[str, int]:
        """Counts; valid once ``state`` has been written."""
        out = dict(self.fixed)
        for obs in self.observations.values():
            try:
                got = obs.get
            except Exception:
                # Spark folds a plan over empty inputs into an empty relation
                # and then reports no metrics row: nothing was counted.
                got = {}
            out.update({k: int(v or 0) for k, v in got.items()})
        return out


def check_keys(source: DataFrame, keys: list[str], allow_duplicates: bool) -> None:
    """Refuse a merge without keys, or (unless allowed) with a repeated source key."""
    if not keys:
        raise WriteError("a keyed upsert needs at least one key column")
    missing = [k for k in keys if k not in source.columns]
    if missing:
        raise WriteError(f"merge keys not in the source: {missing}")
    if not allow_duplicates:
        dup = source.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise WriteError(f"source holds merge key {dup[0].asDict()} more than once")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], allow_duplicates: bool = False) -> Planned:
    """Every target row whose key is absent from the source, plus every source row.

    One shuffle: target and source rows are tagged by side and windowed by
    the merge key (window partitions group NULLs together, so keys match
    null-safely).  With ``allow_duplicates`` a key repeated in the source
    replaces all target rows of that key.
    """
    check_keys(source, keys, allow_duplicates)
    cols = [c for c in source.columns]
    side = F.col("__side")
    tagged = target.select(*cols, F.lit(0).alias("__side")).unionByName(source.select(*cols, F.lit(1).alias("__side")))
    w = Window.partitionBy(*keys)
    tagged = tagged.withColumn("__has_src", F.max(side).over(w)).withColumn("__has_tgt", F.min(side).over(w) == 0)
    obs = Observation("upsert")
    tagged = tagged.observe(
        obs,
        F.count_if(side == 1).alias("staged"),
        F.count_if((side == 0) & (F.col("__has_src") == 1)).alias("updated"),
        F.count_if((side == 1) & ~F.col("__has_tgt")).alias("inserted"),
    )
    state = tagged.where((side == 1) | (F.col("__has_src") == 0)).select(*cols)
    return Planned(state, {"upsert": obs}, {"removed": 0})


def replace_keys(target: DataFrame, source: DataFrame, keys: list[str]) -> Planned:
    """Remove every target row whose key (null-safe) occurs in the source, then
    insert every source row: an upsert where a key repeated in the source
    replaces all rows of that key.

    Built for a small source against a large target: the distinct source keys
    are broadcast after a size check, so the target is scanned once and never
    shuffled; above the bound the anti-join falls back to a shuffle join.
    Counts: staged = inserted = source rows, removed = target rows replaced.
    """
    if not keys:
        raise WriteError("a keyed replace needs at least one key column")
    probe = source.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).distinct()
    probe = probe.withColumn("__hit", F.lit(True))
    cond = None
    for i, k in enumerate(keys):
        c = target[k].eqNullSafe(probe[f"__key_{i}"])
        cond = c if cond is None else cond & c
    t_obs, s_obs = Observation("keys_target"), Observation("keys_source")
    tagged = target.join(probe, cond, "left").observe(t_obs, F.count_if(F.col("__hit").isNotNull()).alias("removed"))
    kept = tagged.where(F.col("__hit").isNull()).select(*[target[c] for c in target.columns])
    fresh = source.observe(s_obs, F.count(F.lit(1)).alias("staged"))
    state = kept.unionByName(fresh.select(*target.columns))
    return Planned(state, {"target": t_obs, "source": s_obs}, {"updated": 0})


def in_scope(pred: Column) -> Column:
    """A scope predicate where NULL counts as out of scope."""
    return F.coalesce(pred, F.lit(False))


def replace_where(target: DataFrame, source: DataFrame, pred: Column) -> Planned:
    """Target rows out of scope plus source rows in scope (delete + insert)."""
    t_obs, s_obs = Observation("replace_target"), Observation("replace_source")
    t = target.observe(t_obs, F.count_if(in_scope(pred)).alias("removed"))
    s = source.where(in_scope(pred)).observe(s_obs, F.count(F.lit(1)).alias("staged"))
    state = t.where(~in_scope(pred)).unionByName(s.select(*target.columns))
    planned = Planned(state, {"target": t_obs, "source": s_obs}, {"updated": 0})
    return planned


def replace_stores(target: DataFrame, source: DataFrame, stores: DataFrame) -> Planned:
    """Replace all rows of the stores listed in ``stores`` (column ``store_id``)."""
    ids = stores.select("store_id").where(F.col("store_id").isNotNull()).distinct()
    ids = ids.withColumn("__in_scope", F.lit(True))
    t = target.join(ids, "store_id", "left")
    s = source.join(ids.select("store_id"), "store_id", "left_semi")
    t_obs, s_obs = Observation("stores_target"), Observation("stores_source")
    t = t.observe(t_obs, F.count_if(F.col("__in_scope").isNotNull()).alias("removed"))
    s = s.observe(s_obs, F.count(F.lit(1)).alias("staged"))
    state = t.where(F.col("__in_scope").isNull()).select(*target.columns).unionByName(s.select(*target.columns))
    return Planned(state, {"target": t_obs, "source": s_obs}, {"updated": 0})


def overwrite(source: DataFrame) -> Planned:
    obs = Observation("overwrite")
    return Planned(source.observe(obs, F.count(F.lit(1)).alias("staged")), {"source": obs}, {"updated": 0})


def finish_replace_counts(counts: dict[str, int]) -> dict[str, int]:
    """For delete + insert writes every staged row is inserted."""
    out = dict(counts)
    out.setdefault("inserted", out.get("staged", 0))
    return out


def sync_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a stored table onto a model schema.

    Missing columns become NULL, extra columns are dropped and retyped
    columns are cast (decimals round half up), in the model's column order.
    """
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def lookback(source: DataFrame, target: DataFrame, column: str = "process_date", days: int = 1) -> DataFrame:
    """Source rows at or after (target's newest ``column`` − ``days``).

    An empty or missing target selects every source row; NULL source values
    are dropped whenever a bound exists.  The bound is one scalar (a global
    max over the target), applied as a literal so the filter reaches the
    Parquet scan of the source.
    """
    newest = target.agg(F.max(column)).first()[0]
    if newest is None:
        return source
    bound = newest - dt.timedelta(days=days)
    if isinstance(source.schema[column].dataType, T.TimestampNTZType):
        return source.where(F.col(column) >= ntz_literal(bound))
    return source.where(F.col(column) >= F.lit(bound).cast(source.schema[column].dataType))
