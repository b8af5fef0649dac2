"""Allow or block web pages by their URL: listed rules first, then a learned model.

The model is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.  Everything runs in Spark's own
expressions and Spark ML; only the ``url`` column is read.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm.exact_dedup import fold_ascii_case

NGRAM_SIZES = (3, 4)
HASH_BUCKETS = 2 ** 14

# Made-up URLs on reserved example domains, as a reviewer would label them.
BLOCKED_EXAMPLES = """
casino-royal.example/play casino-bonus.example/slots/free win-jackpot.example/casino online-poker.example/win
best-bets.example/odds free-spins.example/casino/bonus sport-bets.example/free lucky-win.example/lottery
cheap-meds.example/pills/order pills-online.example/buy discount-pills.example/cheap viagra-shop.example/cheap
cheap-watches.example/replica replica-bags.example/cheap/buy payday-cash.example/loan fast-loans.example/free/cash
ads-server.example/click click-track.example/ads/banner track-ads.example/pixel ad-tracker.example/redirect
link-farm.example/links spam-links.example/farm seo-farm.example/backlinks spam-blog.example/links/free
free-downloads.example/crack cracked-games.example/free/keygen adult-cams.example/free xxx-videos.example/adult
free-gifts.example/win/prize spam-mail.example/offer win-prizes.example/free hot-bets.example/win/casino
""".split()
ALLOWED_EXAMPLES = """
cityherald.example/en/news/412 thetimes.example/world/2041 www.weather.example/de/berlin school.example/lessons/7
university.example/research/papers library.example/en/catalog/88 museum.example/fr/visite garden.example/tips/roses
www.cooking.example/recipes/soup blog.travel.example/es/madrid hospital.example/departments thereader.example/en/510
m.football.example/results/12 history.example/en/rome/77 science.example/articles/303 www.theatre.example/en/program
bakery.example/about docs.python.example/en/3/tutorial m.thestation.example/de/fahrplan music.example/albums/19
housing.example/en/rent/33 blog.nature.example/fr/oiseaux courts.example/decisions/2019 transport.example/es/rutas
www.theory.example/en/physics/93 blog.writing.example/en/245 parents.example/health/2 another.example/en/714
thing.example/de/600 blog.thinking.example/en/18 www.station.example/fr/77 m.earth.example/es/430
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return fold_ascii_case(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct ``rule, verdict``, or null.

    A rule is a verdict and a host with the start of a path, like ``("block",
    "example.com/ads/")``.  It fits the host itself and all its subdomains.
    """
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    fitting = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rule_path)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"),
                                             F.lit(verdict).alias("verdict"))))
    best = F.array_max(F.array(*fitting))
    return F.when(best.isNotNull(), F.struct(best["rule"].alias("rule"), best["verdict"].alias("verdict")))


def character_ngrams(text: Column) -> Column:
    """All n-grams of ``text``; none if it is shorter than the smallest size."""
    def of_size(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1))
        return F.coalesce(F.transform(starts, lambda i: text.substr(i, F.lit(n))), F.array().cast("array<string>"))
    return F.flatten(F.array(*[of_size(n) for n in NGRAM_SIZES]))


def train_url_model(spark: SparkSession, labelled: list[tuple[str, float]] | None = None) -> PipelineModel:
    """Fit the classifier on ``(host and path, label)`` rows; label 1 means block."""
    rows = labelled or [(u, 1.0) for u in BLOCKED_EXAMPLES] + [(u, 0.0) for u in ALLOWED_EXAMPLES]
    table = spark.createDataFrame(rows, "address string, label double").coalesce(1)
    stages = [HashingTF(inputCol="ngrams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True),
              LogisticRegression(regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(table.withColumn("ngrams", character_ngrams(F.col("address"))))


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages``.

    The verdict is that of the longest fitting rule, else ``block`` if the model
    gives a probability above one half, else ``allow``.  A null URL, or one without
    ``://``, has empty host and path, fits no rule and is judged by the model.
    Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    scored = model.transform(parts.withColumn("ngrams", character_ngrams(F.concat("host", "path"))))
    found = scored.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                        F.coalesce("found.verdict", learned).alias("verdict"))
