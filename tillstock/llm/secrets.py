"""Secrets in texts, with weak candidates confirmed by linking credential parts.

Assignments, access key ids and long hex runs are reported on their own.  An
opaque token is a weak candidate: it is reported only where the other parts of
a credential stand near it, either an access key id, or both a named account
and an endpoint.  A part never confirms a token that it overlaps, such as one in
the path of its own URL, and an access key id is no such token.  Parts meet in an interval join: each text is cut into cells
as wide as a scope, and a candidate is joined with the parts of its own and
the two neighbouring cells.  A scope can hold only so many parts, so the join
grows with the text and not with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.rows import text_key
from tillstock.session import work_root

_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds reported on their own, in the order they are listed at one place.
STRONG = {
    "assign": _ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}

#: Parts that only count together: opaque tokens, named accounts, endpoints.
WEAK = {
    "linked": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])(?![A-Za-z0-9+/_-]*AKIA[A-Z0-9]{16})"
               r"[A-Za-z0-9+/_-]{20,}"),
    "account": r"""(?<![A-Za-z])(?i:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "endpoint": r"""https?://[^\s"'<>]+""",
}

_KINDS = [*STRONG, *WEAK]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the length of the text between it and the one before."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                          F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def part(piece: Column, at: Column) -> Column:
        keep = F.length(F.regexp_extract(piece["hit"], pattern, 1)) >= 6 if kind == "assign" else F.lit(True)
        return F.struct(F.lit(_KINDS.index(kind)).alias("kind"), at.alias("at"), F.length(piece["gap"]).alias("gap"),
                        F.length(piece["hit"]).alias("length"), keep.alias("keep"))

    return F.when(text.rlike(pattern), F.transform(pieces, part))


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Secret spans of ``docs`` (doc_id, text), at least one row for each text.

    Columns: row (one number for each row of ``docs``), doc_id, text_key (equal
    for equal doc_id and text), kind, and start and end in code points (end
    exclusive).  A text without secrets has one row with NULL kind, start and
    end; so have NULL and empty texts.  ``scope`` is the greatest distance in
    characters between the starts of the parts of one credential.  Columns of
    ``docs`` other than the two named are not read.
    """
    work_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    parts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), text_key().alias("text_key"),
                        text.alias("text"))
    found = F.filter(F.flatten(F.filter(
        F.array(*(_matches(F.col("text"), kind, pattern) for kind, pattern in (STRONG | WEAK).items())),
        lambda x: x.isNotNull())), lambda x: x["length"].isNotNull())
    parts = parts.select("row", "doc_id", "text_key", F.explode_outer(found).alias("part")).select(
        "row", "doc_id", "text_key", "part.*")
    before = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("gap") + F.col("length")).over(before)
    parts = parts.withColumn("end", end).select(
        "row", "doc_id", "text_key", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "keep",
    ).where(F.coalesce("keep", F.lit(True)) | (F.col("at") == 0)).checkpoint()

    number = {kind: _KINDS.index(kind) for kind in _KINDS}
    cell = F.floor(F.col("start") / scope)
    weak = parts.where(F.col("kind") == number["linked"]).select("row", "start", "end", cell.alias("cell"))
    others = parts.where(F.col("kind").isin(number["access"], number["account"], number["endpoint"]) & F.col("keep")).select(
        F.col("row").alias("other_row"), F.col("kind").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
        F.explode(F.array(cell - 1, cell, cell + 1)).alias("other_cell"))
    has = {kind: F.bool_or(F.col("other") == number[kind]) for kind in ("access", "account", "endpoint")}
    linked = weak.join(
        others,
        (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell"))
        & (F.abs(F.col("start") - F.col("other_start")) <= scope)
        & ((F.col("end") <= F.col("other_start")) | (F.col("other_end") <= F.col("start"))),
    ).groupBy("row", "start", "end").agg((has["access"] | (has["account"] & has["endpoint"])).alias("whole")).where("whole")

    strong = parts.withColumn("kind", F.when(F.col("keep") & (F.col("kind") < len(STRONG)), F.col("kind")))
    linked = parts.where(F.col("kind") == number["linked"]).join(linked, ["row", "start", "end"], "left_semi")
    names = F.coalesce(*(F.when(F.col("kind") == number[kind], kind) for kind in _KINDS))
    shown = F.col("kind").isNotNull()
    return strong.unionByName(linked).select(
        "row", "doc_id", "text_key", names.alias("kind"), F.col("kind").alias("kind_order"),
        F.when(shown, F.col("start")).alias("start"), F.when(shown, F.col("end")).alias("end"))


def secrets_by_text(docs: DataFrame, scope: int = 200) -> DataFrame:
    """One row for each row of ``docs``: counts by kind and all spans in order."""
    spans = find_secrets(docs, scope)
    one = F.struct("start", "kind_order", F.concat_ws(":", "kind", "start", "end").alias("span"))

    def listed(condition: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.when(condition, one))), lambda x: x["span"]), ",")

    base = F.col("kind").isin(*STRONG)
    return spans.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in (*STRONG, "linked")),
        listed(base).alias("base_spans"), listed(F.col("kind").isNotNull()).alias("spans")).drop("row")


def redact_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[kind]``; all columns stay.

    Where spans overlap, the one that starts first is replaced, and what
    stands out of a later one beyond it goes too.
    """
    spans = find_secrets(docs, scope).where(F.col("kind").isNotNull())
    at = Window.partitionBy("text_key").orderBy("start", "kind_order", "end").rowsBetween(Window.unboundedPreceding, -1)
    cuts = spans.select("text_key", "start", "kind_order", "end", "kind").distinct().withColumn(
        "done", F.coalesce(F.max("end").over(at), F.lit(0)),
    ).where(F.col("end") > F.col("done")).groupBy(F.col("text_key").alias("__text_key")).agg(
        F.array_sort(F.collect_list(F.struct("start", "done", "end", "kind"))).alias("__cuts"))
    text = F.col("text")

    def piece(cut: Column) -> Column:
        mark = F.when(cut["start"] >= cut["done"], F.concat(F.lit("["), cut["kind"], F.lit("]"))).otherwise("")
        return F.concat(text.substr((cut["done"] + 1).cast("int"), F.greatest(cut["start"] - cut["done"], F.lit(0)).cast("int")), mark)

    last = F.element_at("__cuts", -1)["end"]
    redacted = F.concat(F.array_join(F.transform("__cuts", piece), ""), text.substr((last + 1).cast("int"), F.length(text)))
    joined = docs.withColumn("__text_key", text_key()).join(cuts, "__text_key", "left")
    return joined.withColumn("text", F.when(F.col("__cuts").isNull(), text).otherwise(redacted)).select(*docs.columns)
