"""Secret scan: candidates in every text, sorted out by how widely their values are copied.

Each text is searched once for assignments, access keys, hex strings and known token formats. The
values' hashes are then counted over the whole corpus by distinct repository and owner, where equal texts count as
one text of one owner: copying a document does not make the key in it an example. A value is a widely copied
example if many owners hold it, or so many repositories that no one would use it as a key; others look live.
Base kinds are always reported; the further kinds only where their value looks live.

Null texts count as empty. A null repository or owner counts as one more value. Repeated rows get
equal results; other columns are not read.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callflow.llm.common import map_texts, stored, texts

#: Base kinds in the order in which spans with an equal start are listed.
BASE = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Further kinds: a string that must occur, and the pattern whose whole match is the value.
FORMATS = {
    "github": ("gh", re.compile(r"\bgh[pousr]_[A-Za-z0-9]{36,}")),
    "gitlab": ("glpat-", re.compile(r"\bglpat-[A-Za-z0-9_-]{20,}")),
    "slack": ("xox", re.compile(r"\bxox[abeprs]-[A-Za-z0-9-]{10,}")),
    "stripe": ("k_live_", re.compile(r"\b[rs]k_live_[A-Za-z0-9]{16,}")),
    "google": ("AIza", re.compile(r"\bAIza[A-Za-z0-9_-]{35}")),
    "jwt": ("eyJ", re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
    "private-key": ("PRIVATE KEY", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+")),
    "url-login": ("://", re.compile(r"\b[a-z][a-z0-9+.-]*://[^\s:/@]+:[^\s:/@]+@[^\s/@]+")),
}
KINDS = (*BASE, *FORMATS)


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every candidate, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    for kind, (needed, pattern) in FORMATS.items():
        if needed in text:
            found += [(kind, *m.span(), m[0]) for m in pattern.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan_secrets(docs: DataFrame, *, repository: str = "doc_id", owner: str = "source", id_column: str = "doc_id",
                 text_column: str = "text", most_owners: int = 5, most_repositories: int = 100) -> DataFrame:
    """Secrets in each text.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the base spans), ``spans``
    (``kind:start:end`` in code points, comma-joined), ``n_live`` and ``n_copied``: candidates whose value
    at most ``most_owners`` owners and ``most_repositories`` repositories hold, and the rest.
    """
    def rows(batch):
        out = {k: [] for k in ("n_assign", "n_access", "n_hex", "base_sha256", "found")}
        for text in texts(batch):
            found = candidates(text.decode())
            base = [x for x in found if x[0] in BASE]
            for kind in BASE:
                out[f"n_{kind}"].append(sum(x[0] == kind for x in base))
            out["base_sha256"].append(hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b, _ in base).encode()).hexdigest())
            out["found"].append([{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v.encode()).digest()[:16]}
                                 for k, a, b, v in found])
        return out | {c: batch.column(c) for c in ("id", "repository", "owner", "same")}

    kind = docs.schema[id_column].dataType.simpleString()
    scanned = stored(map_texts(
        docs, {"id": id_column, "text": text_column, "repository": F.col(repository).cast("string"),
               "owner": F.col(owner).cast("string"), "same": F.xxhash64(text_column)},
        f"id {kind}, repository string, owner string, same bigint, n_assign bigint, n_access bigint, n_hex bigint, "
        "base_sha256 string, found array<struct<kind: string, start: bigint, end: bigint, value: binary>>", rows),
        "secret-candidates").withColumn("row", F.monotonically_increasing_id())
    counts = ["n_assign", "n_access", "n_hex", "base_sha256"]
    hits = scanned.where(F.size("found") > 0).select("id", "row", *counts, "repository", "owner", "same",
                                                     F.explode("found").alias("hit")).select("*", "hit.*").drop("hit")
    # one row for each distinct text first (partial aggregates), so a document copied a million times is one holder
    holders = hits.groupBy("value", "same").agg(F.min(F.coalesce("owner", F.lit(""))).alias("owner"),
                                                F.min(F.coalesce("repository", F.lit(""))).alias("repository"))
    number = lambda column: holders.groupBy("value", column).agg(F.count(F.lit(1)).alias("texts")) \
        .groupBy("value").agg(F.count(F.lit(1)).alias(f"{column}s"))
    spread = number("owner").join(number("repository").withColumnRenamed("repositorys", "repositories"), "value")
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    order = F.create_map(*[F.lit(x) for k, name in enumerate(KINDS) for x in (name, k)])
    shown = F.when(F.col("kind").isin(*BASE) | live, F.struct(
        "start", order[F.col("kind")].alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span")))
    with_hits = hits.join(spread, "value").groupBy("row").agg(
        F.first("id").alias("id"), *[F.first(c).alias(c) for c in counts],
        F.array_join(F.transform(F.array_sort(F.collect_list(shown)), lambda x: x["span"]), ",").alias("spans"),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"),
        F.max("repositories").alias("most_repositories")).drop("row")
    without = scanned.where(F.size("found") == 0).select(
        "id", *counts, F.lit("").alias("spans"), F.lit(0).cast("bigint").alias("n_live"),
        F.lit(0).cast("bigint").alias("n_copied"), F.lit(0).cast("bigint").alias("most_repositories"))
    return with_hits.unionByName(without).withColumnRenamed("id", id_column)
