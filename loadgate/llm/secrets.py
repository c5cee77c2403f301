"""Secrets in texts: known patterns, and strings that look random.

A string is called random when a character-level Markov model trained on random
strings explains it better than one trained on ordinary identifiers. All work is
done by Spark functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import bound, running_sums, whole_text
from loadgate.plans.tables import table

#: Known patterns in the order in which spans that start together are listed: kind, pattern, group, least length of it.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)

#: Strings that the models judge, in characters from + to z.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
FIRST, SPAN = ord("+"), ord("z") - ord("+") + 1

#: Log-likelihood ratio (natural logarithm) from which a string counts as random: about 1 in 3,000 odds.
THRESHOLD = 8.0

#: Share of character pairs in ordinary strings that no sample foretells, such as in names from other languages.
FOREIGN_PAIRS = 0.03

#: Numbers whose digests are samples of random strings.
RANDOM_SAMPLES = 2000


def labelled_samples(docs: DataFrame) -> DataFrame:
    """Strings labelled as random or ordinary: columns ``sample``, ``random`` and ``times``, how often it counts.

    Random are digests in hexadecimal and base64. Ordinary are the strings of all
    documents that the models would judge, and their words of 4 letters or more
    as they stand in paths, hyphenated, snake and camel case names, settings,
    capitals, and names with numbers, whether or not the documents have such.
    """
    spark = docs.sparkSession
    strings = docs.select(F.explode(F.regexp_extract_all(whole_text(), F.lit(CANDIDATE), F.lit(0))).alias("string")).groupBy(
        "string").agg(F.count("*").alias("times"))
    words = F.regexp_extract_all("string", F.lit("[A-Za-z]{4,}"), F.lit(0))
    parts = strings.select("times", F.posexplode(F.concat(F.array("string"), words)).alias("place", "word"))
    number = F.pmod(F.xxhash64("word"), F.lit(10_000)).cast("string")
    names = [F.concat("word", F.lit(mark), "word") for mark in "/-_="] + [
        F.concat("word", F.initcap("word")), F.upper("word"), F.concat("word", number), F.concat(number, F.lit("-"), "word")]
    ordinary = parts.select(F.explode(F.when(F.col("place") == 0, F.array("word")).otherwise(F.array(*names))).alias("sample"), "times")
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = spark.range(RANDOM_SAMPLES, numPartitions=1).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)))).alias("sample"), F.lit(1).cast("long").alias("times"))
    return ordinary.withColumn("random", F.lit(False)).union(random.withColumn("random", F.lit(True)))


def train(samples: DataFrame) -> list[int]:
    """Log-likelihood ratios, in hundredths, of each pair of neighbouring characters.

    The entry for characters a and b stands at ``SPAN * (a - FIRST) + b - FIRST``.
    Each model mixes the frequency of b after a with that of b anywhere, so pairs
    that were never seen have a ratio too; without any samples all ratios are 0.
    A sample counts once, or as often as its column ``times`` says. At most ``(SPAN + 1) ** 2`` counts per model reach the driver.
    """
    times = F.col("times") if "times" in samples.columns else F.lit(1)
    # one mark for all characters that the models do not know keeps the number of different pairs small
    known = samples.select("random", F.regexp_replace("sample", "[^+-z]", " ").alias("sample"), times.alias("times"))
    pairs = known.filter(F.length("sample") > 1).select(
        "random", "sample", "times", F.explode(F.sequence(F.lit(1), F.length("sample") - 1)).alias("i"))
    counts = pairs.groupBy("random", F.substring("sample", F.col("i"), F.lit(2)).alias("pair")).agg(F.sum("times").alias("count")).collect()
    models = []
    for label in (True, False):
        after = [[0] * SPAN for _ in range(SPAN)]
        for row in counts:
            if row["random"] == label and " " not in row["pair"]:
                first, second = (ord(character) - FIRST for character in row["pair"])
                after[first][second] = row["count"]
        anywhere = [sum(column) + 0.5 for column in zip(*after)]
        share = [n / sum(anywhere) for n in anywhere]
        models.append([(n + s) / (sum(row) + 1) for row in after for n, s in zip(row, share)])
    return [round(100 * math.log(random / ((1 - FOREIGN_PAIRS) * ordinary + FOREIGN_PAIRS * random))) for random, ordinary in zip(*models)]


def randomness(string: Column, ratios: Column) -> Column:
    """The log-likelihood ratio of a string of characters from + to z."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - FIRST)
    return bound(codes, lambda c: F.aggregate(
        F.transform(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda b, i: F.get(ratios, SPAN * F.get(c, i) + b)),
        F.lit(0), lambda total, ratio: total + F.coalesce(ratio, F.lit(0)))) / 100


#: Type of the matches of a pattern in a text.
MATCHES = "array<struct<start:int,end:int,match:string>>"


def _matches(text: Column, pattern: str) -> Column:
    """All matches as structs (start, end, match); positions count characters.

    Splitting at the pattern gives the texts between the matches, whose lengths
    give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(MATCHES)

    def locate(matches: Column) -> Column:
        pairs = F.slice(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), 1, F.size(matches))
        ends = running_sums(F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["match"])))
        spans = F.zip_with(matches, ends, lambda match, end: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
        return F.when(F.size(matches) > 0, spans).otherwise(none)

    return bound(found, locate)


def _spans(found: Column, order: int, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, ratios: list[int], threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: ``doc_id``, ``known`` and ``random``, the spans found by patterns and by the models.

    A span is a struct (start, order, end, kind) in characters, end exclusive.
    Random strings need 8 characters or more, a letter among them, and do not
    overlap a known span. A null text counts as empty and has no spans. Repeated
    rows get a row each; other columns are left out.
    """
    text, model = F.col("text"), F.array(*map(F.lit, ratios))
    known = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found = _matches(text, pattern)
        if group:
            found = F.filter(found, lambda m: F.length(F.regexp_extract(m["match"], pattern, group)) >= least)
        else:
            found = F.filter(found, lambda m: F.length(m["match"]) >= least)
        known = F.concat(known, _spans(found, order, kind))

    def looks_random(string: Column) -> Column:
        return string.rlike("[A-Za-z]") & (randomness(string, model) >= threshold)

    # Most texts hold no random string. Only in the others are the places of all candidates worked out.
    candidates = F.array_distinct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)))
    likely = F.when(F.exists(candidates, looks_random), F.filter(
        _matches(text, CANDIDATE), lambda m: looks_random(m["match"]))).otherwise(F.array().cast(MATCHES))
    spans = bound(F.sort_array(known), lambda k: F.struct(k.alias("known"), F.filter(
        _spans(likely, len(PATTERNS), "random"),
        lambda r: ~F.exists(k, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"]))).alias("random")))
    return docs.select("doc_id", whole_text().alias("text")).select("doc_id", spans.alias("spans")).select("doc_id", "spans.*")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = table(spark, data_dir, "documents")
    found = find_secrets(docs, train(labelled_samples(docs)))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"),
                        span_list(F.sort_array(F.concat("known", "random"))).alias("spans"),
                        F.size("random").cast("long").alias("n_random"))
