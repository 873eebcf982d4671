"""Mixing sources to target weights along a training run.

Each source gets a target number of words. Its weight may rise or fall during training: integrated over time, the
schedule says how many of its words are due by each moment, and inverting that gives every document its place. Words
are counted up in the order of the documents' hashes, over a fixed number of bins per source. The bin in which a source
reaches its target is cut again and again, until the last document taken is known. So only a bounded table of sums leaves
the executors, and texts move once, when they are sorted into training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.staging import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS, DRIFTS = (5, 2, 1), (-0.5, 0.0, 0.5)
STEP = 10  # bits of a hash that tell bins apart
LEVELS = 6  # of bins within bins


def targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Splits ``share`` times all words by weight; no source gets over ``most`` times its size, others take the excess."""
    out, rest = [0.0] * len(sizes), share * sum(sizes)
    open_ = [k for k, s in enumerate(sizes) if s]
    while open_:
        unit = rest / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > most * sizes[k]]
        for k in full or open_:
            out[k] = most * sizes[k] if full else unit * weights[k]
            rest -= out[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return out


def _bits(level: int) -> Column:
    """The bin of a document on a level: the next STEP bits of its hash."""
    return F.shiftrightunsigned("hash", 64 - STEP * (level + 1)).bitwiseAND((1 << STEP) - 1).alias("bin")


def _limits(narrow: DataFrame, sources: list, bins: dict, rests: list[float]) -> list[int]:
    """For each source, the limit of its hashes (their first LEVELS * STEP bits) below which its documents hold about
    ``rests`` words. ``bins`` has the words and rows of each bin of the first level."""
    limits = [0] * len(sources)
    open_ = {k: (0, rests[k], own) for k, own in bins.items()}  # bins so far, words still wanted, the bins inside
    for level in range(LEVELS):
        wanted = []
        for k, (outer, rest, own) in open_.items():
            for b in sorted(own):
                words, rows = own[b]
                if words > rest:
                    break
                rest -= words
            else:
                limits[k] = 1 << STEP * LEVELS  # all the rest
                continue
            here = outer << STEP | b
            limits[k] = (here + (words / 2 < rest)) << STEP * (LEVELS - 1 - level)
            if rows > 1:
                wanted.append((sources[k], k, here, float(rest)))
        if not wanted or level == LEVELS - 1:
            break
        inner = F.broadcast(narrow.sparkSession.createDataFrame(wanted, "name string, k int, outer long, rest double"))
        same = F.col("source").eqNullSafe(F.col("name")) & (F.shiftrightunsigned("hash", 64 - STEP * (level + 1)) == F.col("outer"))
        open_ = {k: (outer, rest, {}) for _, k, outer, rest in wanted}
        for k, b, words, rows in narrow.join(inner, same).groupBy("k", _bits(level + 1)).agg(F.sum("size"), F.count("*")).collect():
            open_[k][2][b] = words, rows
    return limits


def _mixed(docs: DataFrame, weights: Sequence[float], drifts: Sequence[float], share: float, most: float) -> DataFrame:
    """The rows of ``docs`` as ``doc`` with size, source_size, target and places."""
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long").alias("size")
    hashed = F.xxhash64("doc_id", "text").alias("hash")
    narrow = stage(docs.select("source", hashed, size), "sizes")
    found: dict = {}
    for source, b, words, rows in narrow.groupBy("source", _bits(0)).agg(F.sum("size"), F.count("*")).collect():
        found.setdefault(source, {})[b] = words, rows
    sources = sorted(found, key=lambda s: (s is None, s or ""))
    bins = {k: found[s] for k, s in enumerate(sources)}
    sizes = [sum(words for words, _ in own.values()) for own in bins.values()]
    goal = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, most)
    passes = [int(g // s) if s else 0 for g, s in zip(goal, sizes)]
    limits = _limits(narrow, sources, bins, [g - p * s for g, p, s in zip(goal, passes, sizes)])
    plan = []
    for k, source in enumerate(sources):
        before = 0
        for b, (words, _) in sorted(bins[k].items()):
            plan.append((source, b, before, words, sizes[k], goal[k], float(drifts[k % len(drifts)]), passes[k], limits[k]))
            before += words
    table = F.broadcast(docs.sparkSession.createDataFrame(
        plan, "name string, bin long, before long, words long, source_size long, target double, drift double, passes int, last long"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("source").alias("of"), hashed, size)
    known = rows.withColumn("in_bin", _bits(0)).join(table, F.col("of").eqNullSafe(F.col("name")) & (F.col("in_bin") == F.col("bin")))
    # The words of the source that come before the document, about: a bin's words lie evenly over its hashes.
    middle = F.expr(f"before + words * (shiftrightunsigned(hash, {64 - 3 * STEP}) % {1 << 2 * STEP}) / {float(1 << 2 * STEP)}D")
    taken = F.expr(f"if(size = 0, 0, passes + int(shiftrightunsigned(hash, {64 - STEP * LEVELS}) < last))")
    due = F.expr("""transform(filter(sequence(0, taken), p -> p < taken),
                    p -> least((p * source_size + middle) / target, 1D))""")
    # Words due by time t, as a share of the target: t + d (t^2 - t). Its inverse gives the place.
    place = F.expr("""transform(due, x -> if(drift = 0, x,
                      (drift - 1 + sqrt(pow(1 - drift, 2) + 4 * drift * x)) / (2 * drift)))""")
    return known.withColumn("middle", middle).withColumn("taken", taken).withColumn("due", due).select(
        "doc", "size", "source_size", "target", place.alias("places"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS, share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """Takes documents (doc_id, text, source) so that each source's words come near its target.

    Sources in order of code points, null last, take ``weights`` and ``drifts`` in turn. A drift d in [-1, 1] moves a
    source's weight linearly from 1-d times its mean at the start to 1+d times at the end. Returns the rows of
    ``docs`` with mix_size (words), mix_source_size, mix_target and mix_places, the training time (0 to 1) of each
    time the document is taken. A document is taken whole, never more than ``most`` times rounded up; null and empty
    texts have size 0 and are not taken, nor is anything of a source without words; repeated rows are taken or left
    together. Reruns agree. The sources, with a thousand sums each, must fit the driver.
    """
    return _mixed(docs, weights, drifts, share, most).select(
        "doc.*", *[F.col(c).alias(f"mix_{c}") for c in ("size", "source_size", "target", "places")])


def training_order(docs: DataFrame, weights: Sequence[float] = WEIGHTS, drifts: Sequence[float] = DRIFTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """The same mixture with the columns of ``docs``: one row for each time a document is taken, sorted by its place."""
    mixed = _mixed(docs, weights, drifts, share, most).select("doc", F.explode("places").alias("place"))
    return mixed.orderBy("place", "doc.doc_id").select("doc.*")
