"""Find credentials in texts, and link the parts of those that come in several.

Strong patterns are reported wherever they stand. Weak ones, such as a 40-letter key without
a name, a login, a short password or an endpoint, are everywhere in ordinary text; they
are reported only where complementary parts stand close together. Parts of one document
are joined by their position: each part is filed under all cells that it touches and
looks into those that its scope reaches, so the join never pairs more than neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinoscope.session import materialize

NAMED = r"""["']?\x20*[:=]\x20*["']?"""
#: Strong kinds in order: pattern, and the least length of the match or of its value.
STRONG = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){NAMED}([A-Za-z0-9+/_.=-]+)", 8),
    "access": (r"AKIA[A-Z0-9]+()", 16),
    "hex": (r"[0-9a-f]{32,}()", 32),
}
#: Weak kinds; ``short`` is an ``assign`` whose value is below its least length.
WEAK = {
    "key": r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])()",
    "login": rf"(?i:username|user|login|client_?id){NAMED}([A-Za-z0-9@._-]+)",
    "endpoint": r"""https?://[^\s"'<>]+()""",
}
#: A password of any length.
SECRET = ("short", "assign")
#: What makes a credential together: a part, and what must all stand within its scope, each of one of some kinds.
TOGETHER = {"key": [("access",)], "login": [SECRET, ("endpoint",)], "short": [("login",), ("endpoint",)], "endpoint": [("login",), SECRET]}
#: Characters between two parts of a credential, at most.
SCOPE = 400


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches as an array of lengths: of the text before each, of the match and of its value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    parts = F.transform(F.arrays_zip(found.alias("found"), values.alias("value"), F.split(text, pattern, -1).alias("gap")),
                        lambda m: F.struct(F.lit(kind).alias("kind"), F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("size"),
                                           F.length(m["value"]).alias("value")))
    # The text after the last match has no match of its own.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(parts, lambda m: m["size"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:string,gap:int,size:int,value:int>>"))


def _near(parts: DataFrame, kind: str, partners: tuple[str, ...]) -> DataFrame:
    """Parts of one kind with a part of one of the other kinds in their scope."""
    cells = lambda first, last: F.explode(F.sequence(F.floor(first / SCOPE), F.floor(last / SCOPE)))
    a = parts.filter(F.col("kind") == kind).withColumn(
        "cell", cells(F.col("start") - SCOPE, F.col("end") + SCOPE))
    b = parts.filter(F.col("kind").isin(*partners)).select(
        F.col("row").alias("its_row"), cells(F.col("start"), F.col("end")).alias("its_cell"), F.col("start").alias("its_start"), F.col("end").alias("its_end"))
    close = (F.col("its_start") <= F.col("end") + SCOPE) & (F.col("its_end") >= F.col("start") - SCOPE)
    return (a.join(b, (F.col("row") == F.col("its_row")) & (F.col("cell") == F.col("its_cell")) & close, "left_semi")
            .drop("cell").distinct())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of each document, as spans.

    Returns one row per input row: ``<id_col>`` and ``spans``, an array of ``start, rank, kind, end``
    by start, then kind. Positions count code points, the end exclusive; ``rank`` orders the kinds, those of
    ``STRONG`` first.

    Matches of a kind do not overlap, those of different kinds may. NULL texts are empty, rows that
    repeat an identifier are searched each for itself, and other columns are ignored. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = {k: p for k, (p, _) in STRONG.items()} | WEAK
    found = materialize(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                    F.concat(*[_matches(text, k, p) for k, p in patterns.items()]).alias("found")))
    order = Window.partitionBy("row", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("size")).over(order)
    parts = found.select("row", F.posexplode("found").alias("nth", "part")).select("row", "nth", "part.*").withColumn("end", end)
    kind, value = F.col("kind"), F.col("value")
    short = (kind == "assign") & (value < STRONG["assign"][1])
    parts = materialize(parts.select("row", F.when(short, "short").otherwise(kind).alias("kind"), (F.col("end") - F.col("size")).alias("start"), "end")
                        .filter((F.col("kind") != "access") | (F.col("end") - F.col("start") >= STRONG["access"][1])))

    spans = parts.filter(F.col("kind").isin(*STRONG))
    for weak, partners in TOGETHER.items():
        linked = parts
        for partner in partners:
            near = _near(parts, weak, partner)
            linked = near if linked is parts else linked.intersect(near)
        spans = spans.union(linked)
    ranks = F.create_map(*[F.lit(x) for i, k in enumerate([*STRONG, *TOGETHER]) for x in (k, i)])
    by_row = spans.groupBy(F.col("row").alias("of")).agg(F.sort_array(F.collect_list(
        F.struct("start", ranks[F.col("kind")].alias("rank"), "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return (found.select("id", "row").join(by_row, F.col("row") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("spans", none).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
