"""Document quality from the text and from where it was published.

A classifier judges each text alone.  Its mean chance over a host, and over a
path of that host, says what to expect of the next text there.  Each mean is
shrunk toward the level above, the more the fewer documents it has and the
less hosts (or paths) differ; how much they differ is estimated from all of
them.  A document's final chance combines its own evidence with what its path
leads to expect."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import linear
from tidemark.llm.frames import map_batches, stored, texts
from tidemark.llm.word_hashes import Words

SURE = 1e-4        # chances are kept this far from 0 and 1
MOST_WEIGHT = 1e6  # documents an expectation is worth where groups don't differ


def _byte_classes() -> np.ndarray:
    """Each byte's class: 0 lower case and other letters, 1 upper case, 2 digit, 3 white space, 4 line end, 5 usual mark, 6 other mark."""
    out = np.zeros(256, np.int64)
    for b in range(128):
        c = chr(b)
        out[b] = (1 if c.isupper() else 2 if c.isdigit() else 4 if c == "\n" else 3 if c.isspace()
                  else 0 if c.islower() else 5 if c in ",.'-" else 6)
    return out


BYTE_CLASSES = _byte_classes()


def traits(text: str) -> np.ndarray:
    """Numbers that tell prose from shouting, tables, symbol noise and repetition."""
    raw = text.encode("utf-8")
    words = Words(raw)
    kinds = np.bincount(BYTE_CLASSES[words.bytes], minlength=7) / max(1, len(raw))
    n = len(words)
    if n:
        counts = np.unique(words.hashes(), return_counts=True)[1]
        lengths = words.ends - words.starts
        spread = [len(counts) / n, counts.max() / n, np.log1p(lengths.mean()), np.log1p(lengths.max())]
    else:
        spread = [0.0] * 4
    values = np.array([*kinds[1:], *spread, np.log1p(n)])
    return np.concatenate([values, np.sqrt(values), values**2])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> linear.LinearModel:
    """Learns good (1) from poor (0) texts from ``docs`` (doc_id, text) and
    ``labels`` (doc_id, quality).  At most ``sample`` labelled texts, picked by
    a hash of their doc_id, are brought to the driver, as traits."""
    marked = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = F.broadcast(marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = map_batches(docs.select("doc_id", "text").join(picked, "doc_id").select("quality", "text"),
                       lambda b: {"quality": b.column("quality"), "traits": [traits(t) for t in texts(b)]},
                       "quality int, traits array<double>").toPandas()
    x = np.array(rows["traits"].tolist(), float).reshape(len(rows), len(traits("")))
    return linear.fit(x, rows["quality"].to_numpy(int), 2)


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - SURE)), F.lit(SURE))
    return F.log(p / (1 - p))


def _weight(groups: DataFrame, expected: str) -> float:
    """How many documents the expectation from the level above is worth: the
    spread of chances inside ``groups`` (n, sum, squares) over the spread of
    the groups' own means around ``expected``, both estimated from all of them."""
    inside = F.col("squares") - F.pow("sum", F.lit(2)) / F.col("n")
    around = F.col("n") * F.pow(F.col("sum") / F.col("n") - F.col(expected), 2)
    s = groups.agg(F.sum(inside).alias("inside"), F.sum(around).alias("around"), F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    if not s["n"] or s["n"] == s["groups"]:
        return MOST_WEIGHT
    variance = max(s["inside"], 0.0) / (s["n"] - s["groups"])
    between = (s["around"] - s["groups"] * variance) / s["n"]  # what chance alone doesn't explain
    return min(max(variance / between, 1e-3), MOST_WEIGHT) if between > 0 else MOST_WEIGHT


def judge(docs: DataFrame, model: linear.LinearModel, host: str, path: str, least: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text and the named host and path
    columns): doc_id, text_chance (of being good, by the text alone),
    host_chance and path_chance (what the other documents of its host and path
    lead to expect),
    quality (all combined, 0 to 1) and kept (quality of at least ``least``).

    A null host or path is a group of its own; a null text is empty; repeated
    rows count and are judged each; an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch):
        found = np.array([traits(t) for t in texts(batch)])
        return {**{c: batch.column(c) for c in ("doc_id", "host", "path")}, "text_chance": shared.value.chances(found)[:, 1]}

    scored = stored(map_batches(docs.select("doc_id", "text", F.col(host).cast("string").alias("host"),
                                            F.col(path).cast("string").alias("path")),
                                rows, "doc_id long, host string, path string, text_chance double"), "quality")
    overall = scored.agg(F.avg("text_chance")).first()[0] or 0.5
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("text_chance").alias("sum"),
                                               F.sum(F.pow("text_chance", F.lit(2))).alias("squares"))
    hosts = stored(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "squares")])
                   .withColumn("overall", F.lit(float(overall))), "hosts")
    host_weight = _weight(hosts, "overall")
    shrunk = (F.col("sum") + host_weight * overall) / (F.col("n") + host_weight)
    hosts = hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("sum").alias("host_sum"), shrunk.alias("host_mean"))
    paths = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h"), "paths")
    path_weight = _weight(paths, "host_mean")
    paths = paths.select(F.col("host").alias("h"), F.col("path").alias("p"), "n", "sum", "host_n", "host_sum")

    # What a document's host and path lead to expect comes from their other documents.
    same = F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p"))
    host_chance = (F.col("host_sum") - F.col("text_chance") + host_weight * overall) / (F.col("host_n") - 1 + host_weight)
    path_chance = (F.col("sum") - F.col("text_chance") + path_weight * F.col("host_chance")) / (F.col("n") - 1 + path_weight)
    combined = _logit(F.col("text_chance")) - _logit(F.lit(float(overall))) + _logit(F.col("path_chance"))
    return (scored.join(paths, same).withColumn("host_chance", host_chance).withColumn("path_chance", path_chance)
            .withColumn("quality", 1 / (1 + F.exp(-combined)))
            .select("doc_id", "text_chance", "host_chance", "path_chance", "quality", (F.col("quality") >= least).alias("kept")))
