"""URL filter: host and path rules, then a logistic regression for the rest.

The regression reads hashed character n-grams of host and path and is trained
on a small table of labelled URLs.  Features, training and scoring are
DataFrame operations of Spark SQL and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict): a host with all its subdomains, then the start of a path.
RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]

#: Invented hosts and paths that stand for the two classes.
BLOCKED_URLS = """
spam-farm.example.org/win/1 spam.example.com/offer/22 cheap-pills.example.com/buy/9 casino-bonus.example.org/play
free-prizes.example.com/claim/55 link-farm.example.org/page/310 click-bait.example.com/top/10 hot-deals.example.org/sale/7
xxx-videos.example.com/watch/8 porn-tube.example.org/v/91 best-casino.example.com/slots spam-blog.example.org/post/4
crack-download.example.com/keygen warez.example.org/serial/12 payday-loan.example.com/apply spam-farm.example.com/en/730
content-farm.example.org/es/42 bonus-poker.example.com/join cheap-replica.example.org/bags seo-links.example.com/buy
""".split()
ALLOWED_URLS = """
www.library.example.com/en/825 blog.garden.example.org/es/214 m.news.example.com/fr/77 www.school.example.org/de/511
docs.tools.example.com/guide/3 www.museum.example.org/en/visit blog.travel.example.com/es/90 m.weather.example.org/today
www.recipes.example.com/soup/18 news.city.example.org/en/2021 www.health.example.com/fr/advice blog.science.example.org/en/6
www.thonre.example.com/en/107 m.tierhe.example.org/de/63 blog.andrest.example.com/es/742 www.erstion.example.org/en/29
forum.cycling.example.com/topic/5 www.history.example.org/es/1848 wiki.maths.example.com/algebra m.radio.example.org/en/live
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def _grams(urls: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """``urls`` (host, path) with their character n-grams as ``grams``; a text shorter than n gives none of that size."""
    urls = urls.withColumn("_characters", F.regexp_extract_all(F.concat(F.lit("^"), "host", "path"), F.lit("(?s)."), F.lit(0)))
    for n in sizes:
        urls = NGram(n=n, inputCol="_characters", outputCol=f"_grams_{n}").transform(urls)
    parts = [f"_grams_{n}" for n in sizes]
    return urls.withColumn("grams", F.concat(*parts)).drop("_characters", *parts)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url, label (1 to block)."""
    return spark.createDataFrame([(f"http://{u}", 1.0) for u in BLOCKED_URLS] + [(f"http://{u}", 0.0) for u in ALLOWED_URLS],
                                 "url string, label double")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]] | None = None, labelled: DataFrame | None = None,
                max_labelled: int = 10_000, features: int = 4096, sizes: tuple[int, ...] = (3, 4, 5),
                threshold: float = 0.5) -> DataFrame:
    """Verdict on each row of ``pages`` (page_id, url), one row for each.

    The longest rule that fits decides; ``rule`` names it.  Other URLs are
    blocked when the regression gives them a probability of at least
    ``threshold`` (column ``block_probability``, NULL without a host).  URLs
    without a host are allowed unless a rule says otherwise.  ``labelled`` has
    url and label (1 to block); of a larger table, the ``max_labelled`` rows
    with the smallest hash are used.  Without labelled rows of both classes
    every other URL is allowed.  Further columns of ``pages`` are not read.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))

    fitting = []
    for rule, verdict in sorted(RULES if rules is None else rules, key=lambda x: -len(x[0])):
        name, slash, rest = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + rest)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    ruled = F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")

    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=features, binary=True)
    labelled = labelled_urls(pages.sparkSession) if labelled is None else labelled
    host, path = host_and_path(F.col("url"))
    sample = labelled.where(F.col("label").isin(0, 1)).orderBy(F.xxhash64("url"), "url", "label").limit(max_labelled).select(
        host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label"))
    pages = pages.withColumn("ruled", ruled)
    if sample.select("label").distinct().count() == 2:
        training = hashing.transform(_grams(sample, sizes))
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(training)
        pages = model.transform(hashing.transform(_grams(pages, sizes)))
        pages = pages.withColumn("block_probability", F.when(F.col("host") != "", vector_to_array("probability")[1]))
    else:
        pages = pages.withColumn("block_probability", F.lit(None).cast("double"))
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return pages.select("page_id", "host", "path", F.col("ruled.rule").alias("rule"),
                        F.coalesce("ruled.verdict", learned).alias("verdict"), "block_probability")
