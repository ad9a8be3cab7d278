"""URL filter: site rules first, then a ratio of two character language models.

One model learns accepted URLs, the other rejected ones. Each is a Markov model of
variable order: a character's probability after its longest known context is
smoothed with those after ever shorter contexts. A URL is blocked if the mean
log-likelihood difference per character exceeds a threshold, which is set so
that at most ``MAX_LOSS`` of the URLs not known as unwanted would be blocked.

No host vouches for itself: hosts are dealt into ``FOLDS``, and a URL is scored by
a model of accepted URLs that never saw its host. So an unwanted site that no
word tells of can still stand out from the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import written
from lastmile.operators.joins import dimension_join

ORDER = 5  # longest context in characters
SMOOTHING = 2.0
MAX_LOSS = 0.02
FOLDS = 4
# Words that mark a host as unwanted and so give the rejected examples.
UNWANTED = ("spam", "casino", "pills", "bets", "adult", "ads-")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.substring(url, start + 3, F.length(url))
    part = lambda k: F.when(start > 0, F.regexp_extract(rest, r"\A([^/?#]*)([^?#]*)", k)).otherwise("")
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def site_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, like ``example.com/de/``, that fits the host or a domain above it and the path's start."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, rest = rule.partition("/")
        fits.append(F.when(((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _grams(urls: DataFrame, columns: list[str]) -> DataFrame:
    """Each character of ``site`` with the ``ORDER`` characters before it."""
    padded = urls.select(*columns, F.concat(F.lit("\n" * ORDER), "site", F.lit("\n")).alias("p"))
    at = padded.select(*columns, "p", F.explode(F.expr(f"sequence(1, length(p) - {ORDER})")).alias("i"))
    return at.select(*columns, F.expr(f"substring(p, i, {ORDER + 1})").alias("gram"))


def character_odds(urls: DataFrame) -> DataFrame:
    """``gram`` and ``odds``: how much likelier its last character is among rejected URLs, as a log,
    for each fold of hosts against the accepted URLs of the other folds.

    ``urls`` has ``site``, ``fold`` and ``bad`` (whether it is an example of rejected URLs).
    """
    models = ["bad", *[f"good{fold}" for fold in range(FOLDS)]]
    learned = [F.count_if("bad").alias("bad"), *[F.count_if(~F.col("bad") & (F.col("fold") != fold)).alias(f"good{fold}") for fold in range(FOLDS)]]
    full = written(_grams(urls, ["fold", "bad"]).groupBy("gram").agg(*learned), "grams")
    known = None
    for order in range(ORDER + 1):  # contexts of 0, 1, 2 ... characters
        short = full.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(*[F.sum(m).alias(m) for m in models])
        context = F.expr("left(gram, length(gram) - 1)")
        totals = short.groupBy(context.alias("context")).agg(*[F.sum(m).alias(f"all_{m}") for m in models])
        short = short.withColumn("context", context).join(totals, "context")
        if known is None:
            lower = short.select("*", *[F.lit(1 / 128).alias(f"low_{m}") for m in models])
        else:
            lower = short.withColumn("next", F.expr(f"right(gram, {order})")).join(known, "next")
        known = lower.select(F.col("gram").alias("next"), *[
            ((F.col(m) + SMOOTHING * F.col(f"low_{m}")) / (F.col(f"all_{m}") + SMOOTHING)).alias(f"low_{m}") for m in models])
    odds = F.array(*[F.log(F.col("low_bad") / F.col(f"low_{m}")) for m in models[1:]])
    return written(known.select(F.col("next").alias("gram"), odds.alias("odds")), "odds")


def filter_urls(pages: DataFrame, rules: dict[str, str], unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score``.

    ``pages`` has ``page_id`` (unique) and ``url``; ``rules`` map a site and the start of a
    path to a verdict, and win over the models. Null URLs and those without a host
    have the score 0 and are allowed, as all are if no URL is an example of unwanted ones.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(url)
    # Models see the whole URL behind the scheme, with 0 for every number, since its value says nothing about a site.
    behind_host = F.regexp_extract(url, r"(?s)://[^/?#]*(.*)", 1)
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), F.concat(
        host, F.regexp_replace(behind_host, "[0-9]+", "0")).alias("site")).withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
    marked = F.greatest(F.lit(False), *[F.contains("host", F.lit(w)) for w in unwanted])
    fold = F.pmod(F.xxhash64(F.regexp_replace("host", r"\A(?:www|m)\.", "")), F.lit(FOLDS)).cast("int")
    sites = written(parsed.where("host <> ''").groupBy("site").agg(F.min("page_id").alias("id"), F.first("host").alias("host"))
                    .select("id", "site", marked.alias("bad"), fold.alias("fold")), "sites")
    grams = _grams(sites, ["id", "fold"])
    by_id = dimension_join(grams, character_odds(sites), "gram", "inner").groupBy("id").agg(F.avg(F.expr("odds[fold]")).alias("score"))
    scored = written(sites.join(by_id, "id").select("site", "bad", "score"), "scores")
    limits = scored.agg(F.expr(f"percentile_approx(score, {1 - MAX_LOSS}, 10000) filter (where not bad)"), F.count_if("bad")).first()
    threshold = max(0.0, limits[0] or 0.0) if limits[1] else float("inf")
    judged = parsed.join(scored.select("site", "score"), "site", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        by_rule, F.when(F.col("score") > threshold, "block").otherwise("allow")).alias("verdict"), "score")
