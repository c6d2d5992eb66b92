"""Secrets in texts, told apart by who owns them.

Candidates are assignments to password-like names, access keys, long
hexadecimal strings and free-standing random-looking strings.  Every
candidate's hash is counted over the whole corpus by the distinct repositories
and owners that hold it: a string that many owners share, or that fills many
repositories of a few owners, is a copied example; one that stays in few places
is likely a live credential.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.storage import stored, table

#: Kinds in the order in which they are listed at the same start.
KINDS = ("assign", "access", "hex", "random")
EXAMPLE_OWNERS = 3
#: Repositories an owner, on average, from which a value is a copied example; an owner's own key is in fewer.
EXAMPLE_REPOSITORIES = 20
_ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}")


def _random_looking(value: str) -> bool:
    """Small and capital letters and digits, as evenly spread as in generated keys."""
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3.5


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, end, kind, value)`` of each candidate, in code points and in order.

    ``kind`` is a position in KINDS; ``value`` is the secret without its name.
    Random-looking strings count only outside the other kinds.
    """
    found = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    taken = sorted(found)
    found += [
        (m.start(), m.end(), 3, m[0]) for m in _RANDOM.finditer(text)
        if _random_looking(m[0]) and not any(a < m.end() and m.start() < b for a, b, *_ in taken)
    ]
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("hash", pa.binary())])
    for batch in batches:
        found = [
            [{"start": a, "end": b, "kind": k, "hash": hashlib.blake2b(v.encode(), digest_size=16).digest()} for a, b, k, v in find_secrets(t or "")]
            for t in batch.column(0).to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found, pa.list_(span))], [*batch.schema.names[1:], "found"])


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    repository_col: str = "doc_id", owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: its candidates with their spread.

    A span has ``start``, ``end`` (exclusive), ``kind``, the number of distinct
    ``owners`` and ``repositories`` that hold its value, and ``live``: fewer than
    ``example_owners`` owners have it, in fewer than ``example_repositories``
    repositories each on average.  Random-looking strings are reported only
    when live.  A null owner is one owner.  Documents without candidates, and
    null texts, have no spans; rows that repeat stay.
    """
    names = {"doc_id": id_col, "repository": repository_col, "owner": owner_col}
    given = docs.select(F.col(text_col).cast("string"), *(F.col(c).cast("string").alias(n) if n != "doc_id" else F.col(c).cast("bigint").alias(n) for n, c in names.items()))
    scanned = given.mapInArrow(
        _scan, "doc_id bigint, repository string, owner string, found array<struct<start:bigint,end:bigint,kind:int,hash:binary>>"
    )
    rows = stored(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.select("row", "repository", F.coalesce("owner", F.lit("")).alias("owner"), F.explode("found").alias("span"))
    # By owner first: a value that fills the corpus shrinks to a row for each owner before it is counted.
    spread = (
        each.select("span.hash", "owner", "repository").distinct()
        .groupBy("hash", "owner").agg(F.count("repository").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories * F.col("owners"))
    judged = each.select("row", "span.*").join(spread, "hash").where(live | (F.col("kind") < KINDS.index("random")))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", live.alias("live")))).alias("spans"))
    none = F.expr("cast(array() as array<struct<start:bigint,kind:int,end:bigint,owners:bigint,repositories:bigint,live:boolean>>)")
    return rows.join(spans, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every live-looking secret in ``text`` replaced by ``mark``.

    Values that several owners share, or that fill many repositories, are examples and stay.  Rows with the same
    id get the replacements found in their own text.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    live = scan_secrets(keyed, id_col="_key", **options).selectExpr(
        "doc_id as _key", "transform(filter(spans, s -> s.live), s -> struct(s.start, s.end)) as _live"
    )
    # Few documents hold any; written out, their list has a known size when it is joined to the texts.
    found = stored(live.where("size(_live) > 0").dropDuplicates(["_key"]), "secrets")

    # Spans come in order of their start; those that overlap are replaced as one, up to the furthest end.
    cut = F.expr(f"""aggregate(_live, named_struct('text', '', 'upto', 0L),
        (a, s) -> named_struct(
            'text', if(s.start < a.upto, a.text, concat(a.text, substring(text, cast(a.upto as int) + 1, cast(s.start - a.upto as int)), '{mark}')),
            'upto', greatest(a.upto, s.end)), a -> concat(a.text, substring(text, cast(a.upto as int) + 1)))""")
    marked = keyed.join(found, "_key", "left")
    return marked.withColumn("text", F.when(F.col("_live").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all ``documents``: counts by kind, and the places of all spans."""
    found = scan_secrets(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), count("random").alias("n_random"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"),
    )
