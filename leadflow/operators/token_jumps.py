"""Token issuance, parallel within an IP.

An ordered pass over each IP's requests would make a busy IP one long task, so the
issuances are found without any per-IP sequential step:

1. For every request, the first request of the same IP at or after its expiry
   (``received_at + ttl``): the request that issues next if this one issues.
   This as-of lookup runs as a running window partitioned by (ip, hour), and
   falls back to the first request of the next busy hour, found on a table
   with one row per (ip, hour).
2. The issuances of an IP are its first request (or, with a seed token, the
   first request at or after the seed's expiry) and the chain of "next"
   pointers from it. The chain is enumerated by pointer doubling: after round
   k the set holds the first 2^k issuances, so about log2(issuances per IP)
   rounds of joins suffice. A request that is not among them and that no pointer names
   can't issue, and is left out of later rounds.
3. Each request gets the latest issuance at or before it. An issuance is listed
   under every time bucket from its start to its expiry, so this is an equi-join
   on (ip, bucket), also for stored tokens of another lifetime.
"""

import datetime as dt

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from leadflow.functions.time import micros_since_epoch
from leadflow.sources.workspace import cut_lineage


def _bucket(col, width: dt.timedelta):
    """Index of the width-sized time bucket of a timestamp_ntz value."""
    micros = micros_since_epoch(col)
    return F.floor(micros / int(width.total_seconds() * 1_000_000))


def _first_at_or_after(reqs: DataFrame, probes: DataFrame, width: dt.timedelta) -> DataFrame:
    """For each probe (ip, p, probe_id): the smallest request (t, seq) with t >= p."""
    req_rows = reqs.select(
        "ip",
        _bucket(F.col("t"), width).alias("b"),
        F.col("t").alias("time"),
        F.lit(1).alias("kind"),
        F.col("seq").alias("req_seq"),
        F.lit(None).cast("string").alias("probe_id"),
    )
    probe_rows = probes.select(
        "ip",
        _bucket(F.col("p"), width).alias("b"),
        F.col("p").alias("time"),
        F.lit(0).alias("kind"),
        F.lit(None).cast("bigint").alias("req_seq"),
        "probe_id",
    )
    # Descending order with a running frame: the last request seen before a
    # probe is the smallest one at or after it. At equal times requests come
    # first, so a request exactly at the probe time is found.
    w = (
        Window.partitionBy("ip", "b")
        .orderBy(F.col("time").desc(), F.col("kind").desc(), F.col("req_seq").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = F.last(F.when(F.col("kind") == 1, F.struct("time", "req_seq")), ignorenulls=True).over(w)
    in_bucket = (
        req_rows.unionByName(probe_rows)
        .withColumn("found", found)
        .filter(F.col("kind") == 0)
        .select("ip", "b", "probe_id", F.col("found.req_seq").alias("next_seq"))
    )
    # Probes with nothing later in their hour: the first request of the next
    # busy hour. One row per (ip, hour) on both sides, however busy the IP.
    firsts = reqs.groupBy("ip", _bucket(F.col("t"), width).alias("b")).agg(
        F.min(F.struct("t", "seq")).alias("first")
    )
    open_buckets = in_bucket.filter(F.col("next_seq").isNull()).select("ip", "b").distinct()
    w2 = (
        Window.partitionBy("ip")
        .orderBy(F.col("b").desc(), F.col("kind").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    later = (
        firsts.select("ip", "b", F.lit(1).alias("kind"), "first")
        .unionByName(open_buckets.select("ip", "b", F.lit(0).alias("kind"), F.lit(None).alias("first")))
        .withColumn("later", F.last(F.col("first"), ignorenulls=True).over(w2))
        .filter(F.col("kind") == 0)
        .select("ip", "b", F.col("later.seq").alias("later_seq"))
    )
    return in_bucket.join(later, ["ip", "b"], "left").select(
        "probe_id", F.coalesce(F.col("next_seq"), F.col("later_seq")).alias("next_seq")
    )


def issuing_requests(reqs: DataFrame, seeds: DataFrame, ttl: dt.timedelta,
                     width: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Sequence numbers of the requests that issue a token (column seq).

    reqs: ip, t, seq. seeds: ip, expires_at of each IP's stored live token
    (may be empty).
    """
    probes = reqs.select(
        "ip", (F.col("t") + F.expr(f"INTERVAL {int(ttl.total_seconds())} SECONDS")).alias("p"),
        F.concat(F.lit("r"), F.col("seq").cast("string")).alias("probe_id"),
    ).unionByName(
        seeds.select("ip", F.col("expires_at").alias("p"), F.concat(F.lit("s"), F.col("ip")).alias("probe_id"))
    )
    nxt = cut_lineage(_first_at_or_after(reqs, probes, width))
    pointers = nxt.filter(F.col("probe_id").startswith("r")).select(
        F.substring(F.col("probe_id"), 2, 1 << 20).cast("bigint").alias("seq"), "next_seq"
    )
    seeded_roots = nxt.filter(F.col("probe_id").startswith("s")).select(F.col("next_seq").alias("seq"))
    first = reqs.join(seeds.select("ip"), "ip", "left_anti").groupBy("ip").agg(
        F.min(F.struct("t", "seq")).alias("f")
    ).select(F.col("f.seq").alias("seq"))
    roots = first.unionByName(seeded_roots).filter(F.col("seq").isNotNull()).withColumn("issues", F.lit(True))
    state = pointers.join(roots, "seq", "left").select("seq", "next_seq", F.coalesce("issues", F.lit(False)).alias("issues"))
    while True:
        # One table per round: who issues as far as known, and who comes 2^k
        # issuances later.
        counts = Observation()
        state = cut_lineage(state.observe(counts, F.count_if(F.col("issues") & F.col("next_seq").isNotNull()).alias("open")))
        if not counts.get["open"]:
            return state.filter("issues").select("seq")
        named = state.filter(F.col("next_seq").isNotNull()).groupBy(F.col("next_seq").alias("seq")).agg(F.max("issues").alias("reached"))
        further = state.select(F.col("seq").alias("next_seq"), F.col("next_seq").alias("after"))
        state = (
            state.join(named, "seq", "left")
            .filter(F.col("issues") | F.col("reached").isNotNull())
            .join(further, "next_seq", "left")
            .select("seq", F.col("after").alias("next_seq"), (F.col("issues") | F.coalesce("reached", F.lit(False))).alias("issues"))
        )


def assign_tokens(reqs: DataFrame, issuances: DataFrame, ttl: dt.timedelta, carry=()) -> DataFrame:
    """For each request (ip, t, seq): its issuance (the latest at or before it).

    issuances: ip, issued_at, expires_at, issuer_seq, token; an IP's lifetimes don't
    overlap. Returns seq, issued_at, expires_at, issuer_seq, token.
    """
    buckets = F.sequence(_bucket(F.col("issued_at"), ttl), _bucket(F.col("expires_at"), ttl))
    cand = issuances.withColumn("b", F.explode(buckets))
    req = reqs.withColumn("b", _bucket(F.col("t"), ttl))
    joined = req.join(cand, ["ip", "b"]).filter(
        (F.col("issued_at") < F.col("t"))
        | ((F.col("issued_at") == F.col("t")) & (F.col("issuer_seq") <= F.col("seq")))
    )
    best = F.max_by(
        F.struct("issued_at", "expires_at", "issuer_seq", "token", *carry),
        F.struct("issued_at", "issuer_seq"),
    )
    return joined.groupBy("seq").agg(best.alias("i")).select(
        "seq", "i.issued_at", "i.expires_at", "i.issuer_seq", "i.token", *[f"i.{c}" for c in carry]
    )
