"""Filter web pages by their address: short rule lists first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted to a small
table of labelled addresses. Spark runs it inside the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Made-up addresses that show the vocabulary of pages to keep out and of pages to let in.
BLOCKED_URLS = """
http://cheap-meds.example/buy  https://online-pills.example/order/12  http://discount-pharmacy-pills.example/  https://pills4less.example/en/3
https://casino-royal.example/play  http://slots-casino.example/bonus  https://free-spins.example/slots/77  http://bet-poker.example/win
https://adult-cams.example/live  http://xxx-videos.example/watch/9  https://hot-porn.example/free  http://escort-girls.example/de/4
http://spam-links.example/en/1  https://linkfarm.example/page/2  http://seo-spam.example/fr/88  https://content-farm.example/es/15  http://farm-of-links.example/
https://payday-loans.example/apply  http://fast-cash-loan.example/now  https://free-money.example/claim  http://crypto-doubler.example/invest
https://cracked-software.example/download  http://warez-keygen.example/get/5  https://torrent-movies.example/free/8  http://serial-crack.example/
https://replica-watches.example/cheap  http://cheap-handbags.example/sale  https://weight-loss-miracle.example/buy  http://cheap-viagra.example/en/6
""".split()
ALLOWED_URLS = """
https://www.city-library.example/catalogue  http://blog.gardening.example/en/12  https://news.harbour.example/2023/story.html  https://history-museum.example/visit
http://m.weather.example/en/52  https://university.example/physics/notes  https://docs.compiler.example/guide/  http://recipes.example/soup/41.html
https://www.townhall.example/fr/31  https://science-journal.example/articles/7  http://blog.travels.example/es/90/  https://orchestra.example/programme
https://wiki.astronomy.example/moons  http://www.school.example/de/14  https://forum.cycling.example/thread/63  https://railway.example/timetable
https://theatre.example/en/5  http://thatcher.example/de/44  https://www.norton.example/fr/9.html  https://m.henderson.example/es/120  http://blog.anderson.example/en/73
https://open-data.example/sets/4  http://hospital.example/contact  https://archive.example/letters/1890  http://radio.example/schedule  https://bakery.example/fr/2
""".split()


class Rule(NamedTuple):
    """``host`` and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _grams(text: Column, mark: str, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """Character n-grams of a text with marked ends; ``mark`` keeps those of host and path apart."""
    whole = F.concat(F.lit("^"), text, F.lit("$"))
    grams = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(whole) - n + 1, F.lit(1))), lambda i, n=n: F.concat(F.lit(mark), F.substring(whole, i, F.lit(n)))) for n in sizes]
    return F.concat(*grams)


def _with_grams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("grams", F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p")))


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses above: ``url`` and ``label`` (1: block)."""
    rows = [F.struct(F.lit(url).alias("url"), F.lit(label).alias("label")) for label, urls in ((1.0, BLOCKED_URLS), (0.0, ALLOWED_URLS)) for url in urls]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fit_urls(labelled: DataFrame, features: int = 1 << 14) -> PipelineModel:
    """Fit the classifier to a small table with ``url`` and ``label`` (1: block, 0: allow)."""
    rows = _with_grams(labelled.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    return PipelineModel([hashing, LogisticRegression(regParam=0.01, maxIter=100).fit(hashing.transform(rows))])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[Rule]) -> DataFrame:
    """Allow or block every page.

    Of the rules that fit, the longest decides (host and path together); otherwise the classifier does.
    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; the path
    follows it up to ``?``, ``#`` or the end. Both are empty for a null address or one without ``://``, which
    no rule fits. ``rules`` is a short list: each becomes a condition of the query.

    Returns one row per row of ``pages``: ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``block_score``, the classifier's probability.
    """
    rows = _with_grams(pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")))
    scored = model.transform(rows)
    host, path = F.col("host"), F.col("path")

    def first(value) -> Column:
        fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r))) for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
        return F.coalesce(*fits, F.lit(None).cast("string"))

    judged = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", first(lambda r: r.host + r.path).alias("rule"), F.coalesce(first(lambda r: r.verdict), judged).alias("verdict"), score.alias("block_score"))
