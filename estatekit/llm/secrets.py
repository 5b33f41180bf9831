"""Secrets in texts, with the parts of multipart credentials linked by position.

Three kinds of span are secrets on their own: ``assign`` (a value given to a
password-like name), ``access`` (a cloud access key id) and ``hex`` (a long
hexadecimal run). Two kinds are weak and would flag much ordinary text alone:

- ``secret``: a bare token of mixed letters and digits with its closing ``=``,
  reported only when an access key id or a login lies in its scope;
- ``login``: a user or client name, reported only when both a secret of any
  kind and an endpoint lie in its scope.

Two parts share a scope when their starts are at most ``scope`` characters
apart. The interval join is an equi-join on blocks of that width: each block
of a text is first reduced to the outermost start of each role, so a block
joins its neighbours with one row and no pairs of parts are ever listed.
Everything runs as column functions.

Each row counts as a document of its own, also when ids repeat or are null;
a null text has no spans. Columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm.work import read_table, staged

SCOPE = 400

#: kind: pattern, group that holds the value, least characters of the value, role.
ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
          1, 6, "secret")
ACCESS = (r"AKIA[A-Z0-9]{16,}", 0, 20, "id")
HEX = (r"[0-9a-f]{24,}", 0, 24, "secret")
MIXED = (r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])"
         r"[A-Za-z0-9+/_-]{20,}+={0,2}+(?![A-Za-z0-9+/_=-])", 0, 20, "secret")
LOGIN = (r"""(?i:\b(?:user(?:name)?|login|client_?id|account))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""",
         1, 3, "id")
ENDPOINT = (r"""(?i:\b[a-z][a-z0-9+]{1,20}://[^\s"'<>]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[a-z0-9.:-]+)""",
            0, 4, "endpoint")
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX,
         "secret": MIXED, "login": LOGIN, "endpoint": ENDPOINT}
BASE_KINDS = ("assign", "access", "hex")
SPAN = "array<struct<start:bigint,kind:int,end:bigint>>"


def find_spans(text: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches of a kind, in code points.

    Positions are running sums over the gaps between matches and the matches
    themselves; texts without a match skip that work. A growing list is copied at
    every step, so matches are taken in about as many groups as a group has matches.
    """
    pattern, group, least, _ = KINDS[kind]
    number = list(KINDS).index(kind)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    steps = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
                         F.transform(whole, F.length).alias("hit"), F.transform(value, F.length).alias("value"))

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda at, i: at + i["gap"] + F.coalesce(i["hit"], F.lit(0)))

    def step(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.coalesce(item["hit"], F.lit(0))
        span = F.struct(begin.cast("bigint").alias("start"), F.lit(number).alias("kind"), end.cast("bigint").alias("end"))
        return F.struct(end.alias("at"), F.when(item["value"] >= least, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).cast(SPAN).alias("spans"))

    def spans(group: Column) -> Column:
        return F.aggregate(group["items"], F.struct(group["at"].alias("at"), F.array().cast(SPAN).alias("spans")), step)["spans"]

    def grouped(steps: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(steps))).cast("int")
        first = F.sequence(F.lit(1), F.size(steps), width)
        groups = F.transform(first, lambda at: F.slice(steps, at, width))
        begins = F.aggregate(groups, F.array(F.lit(0)), lambda at, g: F.concat(at, F.array(F.element_at(at, -1) + total(g))))
        return F.flatten(F.transform(F.arrays_zip(groups.alias("items"), F.slice(begins, 1, F.size(groups)).alias("at")), spans))

    # One element, so that the matches are found once and then named.
    return F.when(text.rlike(pattern), F.element_at(F.transform(F.array(steps), grouped), 1)).otherwise(F.array().cast(SPAN))


def _text(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def linked_spans(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(row, linked): weak spans whose complementary parts lie in their scope.

    ``parts`` has one row per span: row, start, kind, end.
    """
    roles = F.array(*[F.lit(role) for *_, role in KINDS.values()])
    parts = parts.withColumn("block", F.floor(F.col("start") / scope)) \
        .withColumn("role", F.element_at(roles, F.col("kind") + 1))
    outer = parts.groupBy("row", "block", "role").agg(F.min("start").alias("low"), F.max("start").alias("high"))
    near = outer.select("row", "role", "low", "high", "block",
                        F.explode(F.array(*[F.col("block") + d for d in (-1, 0, 1)])).alias("seen_from"))
    sides = []
    for role in ("id", "secret", "endpoint"):
        same_role = F.col("role") == role
        sides += [F.max(F.when(same_role & (F.col("block") < F.col("seen_from")), F.col("high"))).alias(f"{role}_before"),
                  F.max(F.when(same_role & (F.col("block") == F.col("seen_from")), F.lit(True))).alias(f"{role}_here"),
                  F.min(F.when(same_role & (F.col("block") > F.col("seen_from")), F.col("low"))).alias(f"{role}_after")]
    around = near.groupBy("row", F.col("seen_from").alias("block")).agg(*sides)

    def close(role: str) -> Column:
        return F.coalesce(F.col(f"{role}_here"), F.lit(False)) \
            | F.coalesce(F.col("start") - F.col(f"{role}_before") <= scope, F.lit(False)) \
            | F.coalesce(F.col(f"{role}_after") - F.col("start") <= scope, F.lit(False))

    secret, login = list(KINDS).index("secret"), list(KINDS).index("login")
    weak = parts.filter(F.col("kind").isin(secret, login)).select("row", "block", "start", "kind", "end")
    return weak.join(around, ["row", "block"]) \
        .filter(F.when(F.col("kind") == secret, close("id")).otherwise(close("secret") & close("endpoint"))) \
        .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def scan_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: doc_id, counts and texts of its spans.

    ``spans`` lists kind:start:end by start, then kind (assign, access, hex,
    secret, login), joined by commas; ``base_spans`` only the first three kinds.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = documents.select("doc_id", *[find_spans(text, k).alias(k) for k in KINDS])
    # A bare token inside a span that counts anyway is not a second finding.
    sure = F.concat(*BASE_KINDS)
    found = found.withColumn("secret", F.filter("secret", lambda s: ~F.exists(
        sure, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "secret-spans")
    parts = found.select("row", F.inline(F.concat(*KINDS)))
    base = F.concat(*BASE_KINDS)
    return found.join(linked_spans(parts, scope), "row", "left").select(
        "doc_id", *[F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        _text(base).alias("base_spans"),
        _text(F.concat(base, F.coalesce(F.col("linked"), F.array().cast(SPAN)))).alias("spans"))


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    return scan_secrets(read_table(spark, folder)).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2("base_spans", 256).alias("base_sha256"), "spans")
