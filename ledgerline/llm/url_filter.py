"""Judging page addresses: host rules first, a small classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled addresses, made from words for what unwanted
and ordinary sites are about, and recognises these in other names. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host, path): a rule holds for the host and all its subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# What unwanted sites are usually about: gambling, drugs, sex, spam, loans, fakes, stolen goods.
UNWANTED = """
casino poker roulette slots jackpot lottery betting bets gambling bingo pills viagra meds steroids botox
porn xxx escort cams adult hookup singles spam ads popup tracker clicks loans payday forex replica
counterfeit crack keygen warez torrent malware phishing prizes miracle
"""
ORDINARY = """
news daily garden weather library museum university physics kitchen travel chairs wiki software cycling
school theatre station hospital coast farmers winter bridge river table mother brother nation session
meeting morning evening spring house mountain forest island harbour village castle orchard meadow lantern
window paper letters history science biology chemistry geology astronomy music painting sculpture poetry
cinema radio television journal magazine archive gallery concert festival football tennis rowing swimming
climbing running bakery butcher grocer tailor carpenter plumber builders architect engineer doctor dentist
pharmacy clinic nurse teacher student college academy institute council parliament ministry embassy court
police railway airport ferry
"""
# Sites of both kinds add such words to their names, so these tell nothing.
ADDED = "best online top now club shop world my the zone".split()
UNWANTED_PATHS = ("/", "/en/", "/index.html", "/play/bonus", "/order/now", "/win")
ORDINARY_PATHS = ("/", "/en/", "/index.html", "/about.html", "/history/2021", "/contact")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: url, label (1.0 for unwanted). Each word makes three
    host names: by itself, after an added word and before another."""
    rows = []
    for label, words, paths in ((1.0, UNWANTED.split(), UNWANTED_PATHS), (0.0, ORDINARY.split(), ORDINARY_PATHS)):
        for i, word in enumerate(words):
            before, after = ADDED[i % len(ADDED)], ADDED[(i + 3) % len(ADDED)]
            for k, host in enumerate((word, f"{before}-{word}", f"{word}-{after}")):
                rows.append((f"https://www.{host}.org{paths[(i + k) % len(paths)]}", label))
    return spark.createDataFrame(rows, "url string, label double")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_url_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """Replace all columns but ``url`` parts: adds host and path, empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return pages.withColumns({"host": ascii_lower(part(1)), "path": part(2)})


def grams(text: Column, width: int) -> Column:
    last = F.length(text) - width + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: text.substr(i, F.lit(width)))


def with_grams(parts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Character n-grams of the host without its last label, and of the path with its
    numbers made equal, marked by the part they come from."""
    host = F.concat(F.lit("."), F.regexp_replace("host", r"\.?[^.]*$", ""), F.lit("."))
    path = F.regexp_replace("path", r"[0-9]+", "0")
    found = [F.transform(grams(host, w), lambda g: F.concat(F.lit("h"), g)) for w in widths]
    found += [F.transform(grams(path, w), lambda g: F.concat(F.lit("p"), g)) for w in widths]
    return parts.withColumn("grams", F.concat(*found))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    widths: Sequence[int] = (3, 4, 5),
    buckets: int = 1 << 16,
    threshold: float = 0.5,
) -> DataFrame:
    """Every page with host, path, rule, score and verdict (``allow`` or ``block``).

    The longest fitting rule decides; where none fits, ``rule`` is null and the
    classifier's score of 0 to 1 is held against ``threshold``. A null url, or one
    without ``://``, has an empty host and path and is scored as such. Repeated pages
    are judged alike. ``pages`` needs page_id and url; other columns are not returned.
    """
    terms = HashingTF(numFeatures=buckets, binary=True, inputCol="grams", outputCol="terms")
    train = terms.transform(with_grams(with_url_parts(labelled), widths))
    model = LogisticRegression(featuresCol="terms", labelCol="label", regParam=0.01, maxIter=50).fit(train)
    parts = with_url_parts(pages.select("page_id", "url"))
    scored = model.transform(terms.transform(with_grams(parts, widths)))

    rule = verdict = None
    for said, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule = (F if rule is None else rule).when(fits, f"{host}{path}")
        verdict = (F if verdict is None else verdict).when(fits, said)
    score = vector_to_array("probability")[1]
    by_model = F.when(score >= threshold, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        (F.lit(None).cast("string") if rule is None else rule).alias("rule"),
        (by_model if verdict is None else verdict.otherwise(by_model)).alias("verdict"),
        score.alias("score"),
    )
