"""Pointer chains: follow each row's pointer to the row it finally reaches.

Each node points to at most one other node of its group.  Pointer doubling
resolves every acyclic chain in O(log length) self-joins: after round r each
node points 2^r steps ahead, and a node is resolved once it points at a node
with no successor.  The number of unresolved nodes stops falling exactly when
only nodes that run into a cycle remain (paths are contiguous, so if no chain
of length in (2^r, 2^(r+1)] is left, no longer one is either).

A path that runs into a cycle stops before it would revisit a node: with
tail length m to its entry point e and cycle length L, it takes m + L - 1
steps and ends on the cycle node just before e.  Those few nodes are resolved
by three more doubling passes: one to land every node on its cycle and label
the cycle by its smallest node, one with the cycle edges cut to find each
node's entry point and tail length, and a join for the cycle predecessor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstock.session import work_root


def _on(left: DataFrame, right: DataFrame, group: Sequence[str], lcol: str, rcol: str):
    cond = left[lcol] == right[rcol]
    for g in group:
        cond = cond & (left[g] == right[f"_l_{g}"])
    return cond


def _lookup(state: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return state.select(*[F.col(g).alias(f"_l_{g}") for g in group], *[F.col(c).alias(f"_l{c}") for c in cols])


def _double_until_stable(state: DataFrame, group: Sequence[str], max_rounds: int = 64,
                         track_min: bool = False) -> tuple[DataFrame, int]:
    """Pointer doubling on (group, _x, _p, _d, _pt[, _mn]) until the unresolved count is stable."""
    previous = None
    unresolved = state.filter(~F.col("_pt")).count()
    for _ in range(max_rounds):
        if unresolved == 0 or unresolved == previous:
            break
        cols = ["_x", "_p", "_d", "_pt"] + (["_mn"] if track_min else [])
        look = _lookup(state, group, cols)
        joined = state.join(look, _on(state, look, group, "_p", "_l_x"), "left")
        nxt = [*group, "_x", F.col("_l_p").alias("_p"), (F.col("_d") + F.col("_l_d")).alias("_d"),
               F.col("_l_pt").alias("_pt")]
        if track_min:
            nxt.append(F.least(F.col("_mn"), F.col("_l_mn")).alias("_mn"))
        state = joined.select(*nxt).checkpoint(eager=True)
        previous, unresolved = unresolved, state.filter(~F.col("_pt")).count()
    return state, unresolved


def _double_rounds(state: DataFrame, group: Sequence[str], rounds: int) -> DataFrame:
    """A fixed number of doubling rounds tracking the smallest node seen."""
    for _ in range(rounds):
        look = _lookup(state, group, ["_x", "_p", "_mn"])
        joined = state.join(look, _on(state, look, group, "_p", "_l_x"), "left")
        state = joined.select(*group, "_x", F.col("_l_p").alias("_p"),
                              F.least(F.col("_mn"), F.col("_l_mn")).alias("_mn")).checkpoint(eager=True)
    return state


def _initial(nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """(group, _x, _nx) -> doubling state; _nx NULL marks a node with no successor."""
    term = nodes.select(*[F.col(g).alias(f"_l_{g}") for g in group], F.col("_x").alias("_l_x"),
                        F.col("_nx").isNull().alias("_l_term"))
    base = nodes.select(*group, "_x", F.coalesce(F.col("_nx"), F.col("_x")).alias("_p"),
                        F.when(F.col("_nx").isNull(), 0).otherwise(1).cast("long").alias("_d"))
    joined = base.join(term, _on(base, term, group, "_p", "_l_x"), "left")
    return joined.select(*group, "_x", "_p", "_d", F.col("_l_term").alias("_pt"))


def resolve_chains(rows: DataFrame, group: Sequence[str], node: str, pointer: str,
                   stop_values: Sequence[int] = (0,)) -> DataFrame:
    """Per row of ``rows`` (unique on group + node): the node its chain ends on
    (``root``) and the number of steps taken (``hops``).

    A pointer that is NULL, one of ``stop_values`` or names no node of the
    same group ends the chain.
    """
    work_root(rows.sparkSession)
    group = list(group)
    nodes = rows.select(*group, F.col(node).alias("_x"), F.col(pointer).alias("_ptr"))
    exists = nodes.select(*[F.col(g).alias(f"_l_{g}") for g in group], F.col("_x").alias("_l_x"))
    valid = F.col("_ptr").isNotNull() & ~F.col("_ptr").isin(*stop_values)
    # Most rows hold a value that ends the chain; joined, they would meet in one task.
    ends = nodes.filter(~F.coalesce(valid, F.lit(False))).select(*group, "_x", F.lit(None).cast(nodes.schema["_ptr"].dataType).alias("_nx"))
    nodes = nodes.filter(valid)
    linked = (nodes.join(exists, _on(nodes, exists, group, "_ptr", "_l_x"), "left")
              .select(*group, "_x", F.when(F.col("_l_x").isNotNull(), F.col("_ptr")).alias("_nx"))).unionByName(ends)
    linked = linked.checkpoint(eager=True)

    state, unresolved = _double_until_stable(_initial(linked, group), group)
    done = state.filter(F.col("_pt")).select(*group, F.col("_x").alias(node), F.col("_p").alias("root"),
                                             F.col("_d").cast("int").alias("hops"))
    if unresolved == 0:
        return done
    return done.unionByName(_resolve_cycles(linked, state.filter(~F.col("_pt")), group, node, unresolved))


def _resolve_cycles(linked: DataFrame, pending: DataFrame, group: Sequence[str], node: str,
                    count: int) -> DataFrame:
    """Exact answer for nodes whose path runs into a cycle."""
    cyc_nodes = linked.join(pending.select(*group, "_x"), list(group) + ["_x"], "left_semi")
    rounds = max(1, int(count).bit_length() + 1)
    st = cyc_nodes.select(*group, "_x", F.col("_nx").alias("_p"), F.col("_x").alias("_mn"))
    st = _double_rounds(st, group, rounds)
    on_cycle = st.select(*group, F.col("_p").alias("_c")).distinct()
    cyc_min = st.select(*group, F.col("_x").alias("_c"), F.col("_mn").alias("_label"))
    cycle = on_cycle.join(cyc_min, list(group) + ["_c"])
    lengths = cycle.groupBy(*group, "_label").agg(F.count(F.lit(1)).alias("_len"))
    # cut every cycle edge: cycle nodes become ends; distance = tail length
    cut = (cyc_nodes.join(cycle.select(*group, F.col("_c").alias("_x"), F.lit(True).alias("_oncyc")),
                          list(group) + ["_x"], "left")
           .select(*group, "_x", F.when(F.col("_oncyc").isNull(), F.col("_nx")).alias("_nx")))
    tails, _ = _double_until_stable(_initial(cut, group), group)
    entry = tails.select(*group, "_x", F.col("_p").alias("_e"), F.col("_d").alias("_m"))
    pred = cyc_nodes.join(cycle.select(*group, F.col("_c").alias("_x")), list(group) + ["_x"], "left_semi") \
        .select(*group, F.col("_nx").alias("_e"), F.col("_x").alias("_pred"))
    label = cycle.select(*group, F.col("_c").alias("_e"), "_label")
    return (entry.join(pred, list(group) + ["_e"]).join(label, list(group) + ["_e"])
            .join(lengths, list(group) + ["_label"])
            .select(*group, F.col("_x").alias(node), F.col("_pred").alias("root"),
                    (F.col("_m") + F.col("_len") - 1).cast("int").alias("hops")))
