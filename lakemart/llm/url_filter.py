"""URL filter: rules for known hosts and folders, a trained classifier for all others.

The classifier is a logistic regression on hashed character n-grams of host and path,
fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rules: a host with its path prefix, and what to do with it. The longest fitting rule wins.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Labelled hosts for the classifier, all invented: gambling, adult, drug and loan shops, fraud, advertising and spam.
BLOCKED = """
casino-royal best-casino online-casino-bonus casino-club casino-games free-bets sport-bets bets-online bet-winner poker-bets
jackpot-win slots-win lucky-poker roulette-live win-big xxx-videos adult-cams porn-tube hot-sex-chat sexy-dating nude-pics
escort-girls cheap-pills pills-shop viagra-shop buy-cialis pharma-pills diet-pills fast-loans payday-loans easy-cash
free-iphone win-prize crypto-doubler get-rich cheap-replica crack-keygen warez-torrent free-movies-hd click-here hot-deals
ads-server ad-track track-clicks popup-ads banner-ads spam-links link-farm seo-farm spam-mail bulk-mail free-download
""".split()
#: And of news, schools, authorities, clubs and people with ordinary names.
ALLOWED = """
morning-herald riverton anders library openbook tribune university museum northfield weather-station kitchen marlen theater
health-institute journal gardening bookstore travel-guide council thornton westbrook alexander serena theodore archive
project gazette parliament chemistry history-society hathaway stanford photography law-review reading farmers-market
preston ingrid saunders winston manning eastwood orchestra philharmonic observatory botanic carpenter newsroom radio
brewster hollander winterthur montaigne sevilla hamburg lisbon anthropology linguistics tischler boulanger
""".split()
#: What comes before a name, and after it: alike for both labels, so that only names tell them apart.
PLACES = "{}.test/en/1203 www.{}.test/de/897.html m.{}.test/fr/3431?page=2 blog.{}.test/es/5168/".split()

#: Lengths of the n-grams, and buckets that they are hashed to.
GRAMS, BUCKETS = (3, 4, 5), 1 << 14
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A to Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a domain above it, and whose path the URL's starts with; else null."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, slash, folder = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + folder)
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of the host's name (without its last label) and of the path, each marked by its part."""

    def cut(mark: str, text: Column, n: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(padded, i, F.lit(n))))

    # Digits carry no meaning but their being there.
    texts = {"h": F.regexp_replace(host, r"\.[^.]*$", ""), "p": F.regexp_replace(path, "[0-9]+", "0")}
    return F.concat(*[cut(mark, text, n) for mark, text in texts.items() for n in GRAMS])


def labelled_urls(spark: SparkSession, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED) -> DataFrame:
    """The training table ``(url, label)``: 1 to block, 0 to allow."""
    urls = [(place.format(name), label) for label, names in ((1.0, blocked), (0.0, allowed)) for name in names for place in PLACES]
    pairs = [F.struct(F.lit(f"http://{url}").alias("url"), F.lit(label).alias("label")) for url, label in urls]
    return spark.range(1).select(F.inline(F.array(*pairs)))


def fit(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``(url, label)``."""
    table = labelled.select(grams(host_of(F.col("url")), path_of(F.col("url"))).alias("grams"), "label").coalesce(1)
    stages = [
        HashingTF(inputCol="grams", outputCol="counts", numFeatures=BUCKETS, binary=True),
        LogisticRegression(featuresCol="counts", regParam=0.01, maxIter=30),
    ]
    return Pipeline(stages=stages).fit(table)


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str] | None = None, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_score`` to every page.

    A URL that no rule fits is blocked if the classifier gives it a probability of 0.5 or more.
    One that is null or has no ``://`` has an empty host and path. Columns of these names are replaced.
    """
    rules = RULES if rules is None else rules
    parted = pages.withColumn("url_parts", F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")))
    kept = [c for c in pages.columns if c.lower() not in {"host", "path", "rule", "verdict", "block_score"}]
    parted = parted.select(F.struct(*kept).alias("page"), F.col("url_parts.host").alias("host"), F.col("url_parts.path").alias("path"))
    scored = model.transform(parted.withColumn("grams", grams(F.col("host"), F.col("path"))))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    guess = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    scored = scored.select("page.*", "host", "path", rule.alias("rule"), F.element_at(vector_to_array("probability"), 2).alias("block_score"))
    return scored.withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), guess) if rules else guess)
