"""Allow or block web pages by their address.

Rules come first. Where none fits, a multinomial naive Bayes classifier judges
the words of host and path. Both often join words, so the most probable split
into known words is found first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.sources.workspace import stage

#: (host and path prefix, verdict); a rule holds for the host and all its subdomains.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Words of gambling, drug and adult sites. An address with one of them is an example of what to block.
UNWANTED = [
    "adult", "bet", "bets", "betting", "bonus", "casino", "cheap", "escort", "gambling", "jackpot", "lottery",
    "pills", "poker", "porn", "replica", "sex", "slots", "viagra", "warez", "xxx",
]
#: Letters of the longest word that is looked for in joined ones.
LONGEST = 24


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits as a struct (rule, verdict); null if none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda x: (-len(x[0]), x[0])):
        name, slash, start = rule.partition("/")
        fit = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + start))
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def split_words(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The most probable split of joined letters into words.

    ``costs`` has the negative log-probability of each known word. A letter
    that no known word covers costs ``unknown``; such letters stay together.
    """
    best = [(0.0, 0, True)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown, end - 1, False)]
        for start in range(max(0, end - LONGEST), end):
            if (cost := costs.get(name[start:end])) is not None:
                options.append((best[start][0] + cost, start, True))
        best.append(min(options))
    words, end, joined = [], len(name), False
    while end:
        _, start, known = best[end]
        if not known and joined:
            words[-1] = name[start:end] + words[-1]
        else:
            words.append(name[start:end])
        end, joined = start, not known
    return words[::-1]


def _split(total: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A letter outside known words costs more than any word, so known words win where they cover a name.
        unknown = math.log(4 * total)
        for batch in batches:
            found = []
            for name, known in zip(batch["name"].to_pylist(), batch["known"].to_pylist()):
                counts = {x["word"]: x["n"] for x in known or ()}
                counts |= {word: max(counts.get(word, 0), total / 1000) for word in UNWANTED if word in name}
                found.append(split_words(name, {word: -math.log(n / (2 * total)) for word, n in counts.items()}, unknown))
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(found, pa.list_(pa.string()))], ["name", "split"])

    return run


def address_words(addresses: DataFrame, texts: DataFrame) -> DataFrame:
    """host, path and their words in order, joined ones split; those of the path begin with a slash.

    Every word of ``texts`` counts by its frequency, and the unwanted ones as
    if each were common. Each distinct run of letters meets only the words
    that it contains, so no dictionary is cut or sent to all tasks.
    """
    tokens = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("length(word) > 1")
    counts = stage(tokens.groupBy("word").agg(F.count("*").alias("n")), "words")
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 1

    letters = lambda text: F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))
    runs = F.concat(
        F.transform(letters(F.col("host")), lambda x: F.struct(x.alias("name"), F.lit("").alias("mark"))),
        F.transform(letters(F.lower("path")), lambda x: F.struct(x.alias("name"), F.lit("/").alias("mark"))),
    )
    parts = stage(addresses.select("host", "path", F.posexplode_outer(runs).alias("at", "part")).select("host", "path", "at", "part.*"), "words")
    names = parts.where("name is not null").select("name").distinct()
    starts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    most = F.least(F.lit(LONGEST), F.length("name") - F.col("start") + 1)
    inside = starts.select("name", "start", F.explode(F.sequence(F.lit(1), most)).alias("size"))
    inside = inside.select("name", F.substring("name", F.col("start"), F.col("size")).alias("word")).distinct()
    known = inside.join(counts, "word").groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known"))
    split = stage(names.join(known, "name", "left").mapInArrow(_split(total), "name string, split array<string>"), "words")

    marked = F.transform("split", lambda word: F.concat("mark", word))
    each = parts.join(split, "name", "left").select("host", "path", F.struct("at", marked.alias("words")).alias("part"))
    words = F.flatten(F.sort_array(F.collect_list("part"))["words"])
    return each.groupBy("host", "path").agg(F.coalesce(words, F.array().cast("array<string>")).alias("words"))


def judge_urls(pages: DataFrame, texts: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """A verdict for every page.

    ``pages`` needs page_id and url, ``texts`` a column text whose words tell
    how host names split; other columns are ignored. Returns page_id, host,
    path, rule, verdict (allow or block), words and blocked, the classifier's
    probability. It learns from each distinct address once. A url that is null
    or has no ``://`` has an empty host and path. Equal probabilities allow.
    Texts and addresses of any length are read whole; repeated pages get a row
    each.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))

    found = stage(address_words(parts.select("host", "path").distinct(), texts), "addresses")

    # Learn which words go with the unwanted ones. One count each is added to words of either class.
    unwanted = F.arrays_overlap("words", F.array(*(F.lit(x + word) for x in ("", "/") for word in UNWANTED)))
    seen = found.select(unwanted.cast("long").alias("bad"), F.explode("words").alias("word"))
    seen = seen.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    sums = seen.agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    bad, good, size = (float(x or 0) for x in sums)
    some, every = found.agg(F.coalesce(F.sum(unwanted.cast("long")), F.lit(0)), F.count("*")).first()
    prior = math.log((some + 1) / (every - some + 1))
    odds = F.log((F.col("bad") + 1) / (bad + size + 1)) - F.log((F.col("good") + 1) / (good + size + 1))
    odds = seen.select("word", odds.alias("odds"))
    scores = found.select("host", "path", F.explode("words").alias("word")).join(odds, "word")
    scores = scores.groupBy("host", "path").agg((F.sum("odds") + prior).alias("odds"))

    rule = rule_of(F.col("host"), F.col("path"), rules)
    blocked = 1 / (1 + F.exp(-F.coalesce("odds", F.lit(prior))))
    judged = parts.join(found.join(scores, ["host", "path"], "left"), ["host", "path"])
    judged = judged.withColumns({"fit": rule, "blocked": blocked})
    verdict = F.coalesce("fit.verdict", F.when(F.col("blocked") > 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "fit.rule", verdict.alias("verdict"), "words", "blocked")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the pages table; the words of the pages tell how host names split."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, pages.select(F.regexp_replace("html", "<[^>]*>", " ").alias("text")))
