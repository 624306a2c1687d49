"""Secrets in every version of every file, each content looked at once for each rule.

A ledger holds what was found in which content by which version of which rule.  Contents are
named by their SHA-256, so copies, renamed files and restored versions are one entry.  A scan
looks only for pairs of content and rule version that the ledger lacks: a new file is searched
by all rules, a changed rule searches all contents anew, and everything else costs a hash.
Findings are joined back to every path and version whose content has them.

The ledger only ever grows, and equal entries count once.  A scan that failed, or two at the
same time, can therefore simply be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackflow.session import checkpoint_root


@dataclass(frozen=True)
class Rule:
    """A Java regular expression; a match counts if its ``group`` has ``at_least`` characters.

    Raise ``version`` with every change, or contents seen before aren't searched again.
    """

    kind: str
    pattern: str
    at_least: int = 1
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),  # whole runs of such characters
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login", r"://[A-Za-z0-9_.%-]{1,64}:[A-Za-z0-9_.%!$*+-]{4,128}@"),
)

SCHEMA = "blob binary, rule string, spans array<struct<start:long,stop:long>>"


def blob(text: str = "text") -> Column:
    """The name of a content; null and empty ones are the same."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def _read(spark: SparkSession, ledger: str) -> DataFrame:
    spark.createDataFrame([], SCHEMA).write.mode("ignore").parquet(ledger)
    return spark.read.schema(SCHEMA).parquet(ledger)


def _matches(rule: Rule) -> Column:
    """For each match, the lengths of the text before it, of itself and of its group; null if there is none."""
    pattern = F.lit(rule.pattern)
    before = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    whole, group = (F.transform(F.regexp_extract_all("text", pattern, F.lit(g)), F.char_length) for g in (0, rule.group))
    return F.when(F.col("text").rlike(rule.pattern), F.arrays_zip(before.alias("before"), whole.alias("size"), group.alias("group")))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Search the texts of ``docs`` for secrets and add what is new to the ``ledger`` folder.

    Contents that these versions of the rules have searched before are left alone.  A null
    text is an empty one, and an empty table adds nothing.
    """
    known = _read(docs.sparkSession, ledger).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    contents = docs.select(blob().alias("blob"), "text").groupBy("blob").agg(F.any_value("text").alias("text"))
    contents = contents.join(known, "blob", "left").withColumn("known", F.coalesce("known", F.array().cast("array<string>")))
    searched = F.array(*[
        F.when(~F.array_contains("known", r.key), F.struct(F.lit(r.key).alias("rule"), F.lit(r.at_least).alias("at_least"), _matches(r).alias("matches")))
        for r in rules
    ])
    pairs = contents.select("blob", F.explode(searched).alias("pair")).where("pair is not null").select("blob", "pair.*")
    matches = pairs.select("blob", "rule", "at_least", F.posexplode_outer("matches").alias("number", "match"))
    so_far = Window.partitionBy("blob", "rule").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    stop = F.sum(F.col("match.before") + F.col("match.size")).over(so_far)
    placed = matches.withColumn("stop", stop).withColumn("span", F.when(F.col("match.group") >= F.col("at_least"), F.struct((F.col("stop") - F.col("match.size")).alias("start"), "stop")))
    placed.groupBy("blob", "rule").agg(F.sort_array(F.collect_list("span")).alias("spans")).write.mode("append").parquet(ledger)


def findings(docs: DataFrame, ledger: str, paths: list[str], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The columns ``paths`` of each row of ``docs``, and its ``secrets`` by the ledger.

    ``secrets`` has start, rule_number, stop and kind of each match, in this order; places are
    numbers of characters, and the stop is the one after the last.  It is empty where nothing was
    found, and for contents not scanned yet.  ``paths`` may not include ``secrets``.  Repeated
    rows each get their findings.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    numbers = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    found = _read(spark, ledger).where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
    one = F.explode("spans").alias("span")
    found = found.select("blob", F.element_at(numbers, F.col("rule")).alias("rule_number"), F.substring_index("rule", "@", 1).alias("kind"), one)
    found = found.groupBy(F.col("blob").alias("_blob")).agg(F.sort_array(F.collect_set(F.struct("span.start", "rule_number", "span.stop", "kind"))).alias("_secrets"))
    rows = docs.select(*paths, blob().alias("_blob"))
    empty = F.array().cast(found.schema["_secrets"].dataType)
    return rows.join(found, "_blob", "left").select(*paths, F.coalesce("_secrets", empty).alias("secrets"))
