"""URL filters: rules for hosts and paths, and character language models for the rest.

A list of rules decides the URLs that it fits. What the rules accepted and rejected also
teaches two character models, and any other URL is judged by which of them finds it more
likely: the difference of the log-likelihoods per character, against a limit calibrated on
URLs set aside.

The models are Markov chains of variable order. The probability of a character after its
last k characters leans on the count of that context, and where the context is rare, on the
probability after the last k - 1. Every context is counted exactly, in a stored table that
grows with the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.sources.outputs import materialize

ORDER = 4
LEAN = 2.0
ASIDE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for null and for a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule, as a struct of ``rule`` and ``verdict``; null if none fits.

    Each of ``rules`` is (host and path prefix, verdict), such as ``("example.org/news/",
    "allow")``; it also fits the host's subdomains.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(url: Column) -> Column:
    """Each character of the URL, and its end, with the ``ORDER`` characters before it."""
    mark = "\x02"
    folded = F.translate(url, "123456789", "000000000")  # one digit is like another
    marked = F.array(F.concat(F.lit(mark * ORDER), folded, F.lit(mark)))
    places = lambda m: F.sequence(F.lit(1), F.length(m) - ORDER)
    return F.transform(marked, lambda m: F.transform(places(m), lambda i: m.substr(i, F.lit(ORDER + 1))))[0]


def _likelihoods(runs: DataFrame) -> DataFrame:
    """For each run of characters, the logarithm of how much likelier its last one is after
    the others in accepted URLs than in rejected ones.

    ``runs`` has one row per ``run``, with its counts ``n0`` in rejected URLs and ``n1`` in
    accepted ones. Returns ``run`` and ``ratio``.
    """
    shorter = None
    for order in range(ORDER + 1):
        end = F.substring("run", ORDER + 1 - order, order + 1)
        counts = runs.groupBy(end.alias("end")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        counts = counts.withColumn("context", F.substring("end", 1, order))
        contexts = counts.groupBy("context").agg(F.sum("n0").alias("of0"), F.sum("n1").alias("of1"))
        counts = counts.join(contexts, "context")
        if shorter is None:
            counts = counts.withColumns({"q0": F.lit(1 / 256), "q1": F.lit(1 / 256)})
        else:
            counts = counts.withColumn("less", F.substring("end", 2, order)).join(shorter, "less")
        p = [((F.col(f"n{k}") + LEAN * F.col(f"q{k}")) / (F.col(f"of{k}") + LEAN)) for k in (0, 1)]
        shorter = counts.select(F.col("end").alias("less"), p[0].alias("q0"), p[1].alias("q1"))
    return shorter.select(F.col("less").alias("run"), (F.log("q1") - F.log("q0")).alias("ratio"))


def score_urls(urls: DataFrame, labelled: DataFrame) -> tuple[DataFrame, float] | None:
    """Score the distinct ``urls`` (``url``) by two models, fitted on rows of ``labelled``
    (``url``, ``accepted``); None unless there are both kinds.

    Returns ``url`` and ``score``, how much likelier the URL is among the accepted, as a
    logarithm per character, and the limit from which a URL is to be accepted. Every fifth
    labelled URL by hash is set aside. On these, the limit is put where the shares of accepted
    and of rejected URLs judged rightly are largest together.
    """
    aside = F.pmod(F.xxhash64("url"), F.lit(ASIDE)) == 0
    # Repeated URLs are cut into runs once.
    taught = labelled.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count_if(~F.col("accepted")).alias("n0"), F.count_if("accepted").alias("n1")
    )
    taught = materialize(taught.withColumn("aside", aside), "labelled-urls")
    kinds = taught.where(~F.col("aside")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).first()
    if not kinds.n0 or not kinds.n1:
        return None
    none = F.lit(0).cast("long")
    wanted = urls.select("url").where(F.col("url").isNotNull()).union(taught.where("aside").select("url")).distinct()
    wanted = wanted.select("url", F.explode(_runs(F.col("url"))).alias("run"))
    wanted = materialize(wanted.groupBy("url", "run").agg(F.count(F.lit(1)).alias("times")), "url-runs")
    counted = taught.where(~F.col("aside")).select("n0", "n1", F.explode(_runs(F.col("url"))).alias("run"))
    runs = counted.select("run", "n0", "n1").union(wanted.select("run", none, none))
    runs = materialize(runs.groupBy("run").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "run-counts")
    ratios = materialize(_likelihoods(runs), "run-likelihoods")
    summed = wanted.join(ratios, "run").groupBy("url")
    scores = summed.agg((F.sum(F.col("times") * F.col("ratio")) / F.sum("times")).alias("score"))
    scores = materialize(scores, "url-scores")
    tried = taught.where("aside").join(scores, "url").groupBy(F.round("score", 2).alias("score"))
    tried = tried.agg(F.sum("n0").alias("0"), F.sum("n1").alias("1")).toPandas()
    tried = tried.melt("score", var_name="accepted", value_name="n").query("n > 0").astype({"accepted": int})
    return scores, _best_limit(tried)


def _best_limit(scores: pd.DataFrame) -> float:
    table = scores.pivot_table(index="score", columns="accepted", values="n", aggfunc="sum", fill_value=0)
    if table.shape[1] < 2:
        return 0.0
    shares = (table / table.sum()).sort_index()
    # Accepted from the limit up, rejected below it.
    right = shares[1][::-1].cumsum()[::-1] + shares[0].cumsum().shift(fill_value=0)
    best = right[right >= right.max() - 1e-12].index
    below = shares.index[shares.index < best[0]]
    return float((best[0] + below[-1]) / 2) if len(below) else float(best[0])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """Judge every URL: ``row`` (a struct of all input columns), ``host``, ``path``, ``rule``
    (null if none fits), ``score`` (null where a rule decides) and ``verdict``.

    The verdict is ``allow`` or ``block``. A URL without a host, or null, names nothing to
    fetch and is blocked unless a rule fits. If the rules accepted or rejected nothing, there
    is nothing to learn from, and what no rule fits is allowed. Repeated URLs are judged
    alike; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("row")[url])
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"))
    rows = rows.withColumn("host", host).withColumn("path", path)
    rows = rows.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    # The rules read host and path; the models also what follows, such as a redirect's target.
    known = F.concat("host", F.regexp_extract(F.col("row")[url], r"(?s)^.*?://[^/?#]*(.*)$", 1))
    ruled = rows.where(F.col("_rule").isNotNull()).select(known.alias("url"), (F.col("_rule.verdict") == "allow").alias("accepted"))
    free = F.col("_rule").isNull() & (F.col("host") != "")
    scored = score_urls(rows.where(free).select(known.alias("url")), ruled)
    if scored:
        scores, limit = scored
        rows = rows.withColumn("url", F.when(free, known)).join(scores, "url", "left")
    else:
        rows, limit = rows.withColumn("score", F.lit(None).cast("double")), 0.0
    judged = F.when(F.col("host") == "", "block").when(F.col("score") < limit, "block").otherwise("allow")
    return rows.select(
        "row", "host", "path", F.col("_rule.rule").alias("rule"), "score", F.coalesce(F.col("_rule.verdict"), judged).alias("verdict")
    )
