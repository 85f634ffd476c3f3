"""URL filtering with association rules mined from labelled pages, under a fixed policy.

A URL is a set of tokens: the labels of its host, the words of its path and the
keys of its query string.  FP-growth finds the token combinations that are
frequent among labelled URLs; a combination whose URLs are mostly unwanted
becomes a blocking rule, if chance alone would hardly make their share so much
larger than that of all URLs.  The explicit policy always goes first.

Tokens that the same labelled URLs hold say the same, so they are mined as one
and a rule asks for any of them.  Tokens that make a rule on their own, or that
all labelled URLs hold, are left out of longer combinations: those would block
nothing more.  Each rule is indexed by its rarest tokens.

A null URL, or one without ``://``, has an empty host and path, no tokens, and
is allowed; so is everything else when there are no labels to learn from.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Unwanted URLs that must hold a combination, whatever the number of labels, and their share of all URLs that hold it.
MIN_URLS = 10
MIN_CONFIDENCE = 0.6
#: Standard errors by which that share must exceed the unwanted share of all labelled URLs.
MIN_ERRORS = 3
UNWANTED = "label=unwanted"


@dataclass(frozen=True)
class PolicyRule:
    """Block or allow a host with its subdomains, for paths that begin with ``path``."""

    action: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


POLICY = (
    PolicyRule("block", "net"),
    PolicyRule("allow", "example.net", "/en/"),
    PolicyRule("block", "example.com", "/de/"),
    PolicyRule("allow", "org", "/fr/"),
)


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), ascii_uppercase, ascii_lowercase)
    return df.withColumns(
        {"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))}
    )


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Sorted distinct tokens; numbers say which page it is, not what kind, and are left out."""
    keys = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([^=&#]+)"), F.lit(1))
    named = F.concat(
        F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x)),
        F.transform(F.split(F.lower(path), r"[/.]"), lambda x: F.concat(F.lit("path="), x)),
        F.transform(keys, lambda x: F.concat(F.lit("query="), x)),
    )
    return F.array_sort(F.array_distinct(F.filter(named, lambda x: ~x.rlike(r"=[0-9]*$"))))


def token_groups(baskets: DataFrame) -> DataFrame:
    """The tokens of ``baskets`` (``tokens``, ``unwanted``), grouped if the same rows hold them.

    Columns ``item`` (the group's first token), ``members``, ``holders`` and
    ``bad`` (rows that hold it, and unwanted ones).  Two digests over the
    distinct token sets that hold a token stand for its rows.
    """
    sets = baskets.groupBy("tokens").agg(F.count("*").alias("n"), F.count_if("unwanted").alias("bad"))
    digests = [F.xxhash64("tokens", F.lit(i)).alias(f"digest{i}") for i in range(2)]
    tokens = sets.select(F.explode("tokens").alias("token"), "n", "bad", *digests).groupBy("token")
    held = tokens.agg(F.sum("n").alias("holders"), F.sum("bad").alias("bad"), *[F.bit_xor(f"digest{i}").alias(f"digest{i}") for i in range(2)])
    members = F.array_sort(F.collect_list("token"))
    return held.groupBy("digest0", "digest1", "holders", "bad").agg(members.alias("members")).select(
        F.col("members")[0].alias("item"), "members", "holders", "bad"
    )


def mine_rules(
    labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame | None:
    """Blocking rules from ``tokens`` (distinct) and boolean ``unwanted``.

    Columns ``rule``, ``holders`` and ``bad``.  A rule is an array of token
    groups, the rarest first; a URL fits if it holds a token of every group.
    None if there is no labelled row.
    """
    baskets = labelled.where(F.col("unwanted").isNotNull() & (F.size("tokens") > 0)).select("tokens", "unwanted")
    total, share = baskets.agg(F.count("*"), F.avg(F.col("unwanted").cast("int"))).first()
    if not total:
        return None
    confidence = F.col("bad") / F.col("holders")
    clear = confidence - share > MIN_ERRORS * F.sqrt(share * (1 - share) / F.col("holders"))
    is_rule = (F.col("bad") >= min_urls) & (confidence >= min_confidence) & clear
    groups = token_groups(baskets).where(F.col("bad") >= min_urls)
    single = groups.where(is_rule).select(F.array("members").alias("rule"), "holders", "bad")

    combined = groups.where(~is_rule & (F.col("holders") < total)).select("item", "members", "holders")
    sets = baskets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("item"))
    items = sets.join(combined.select("item"), "item").groupBy("tokens").agg(F.collect_list("item").alias("items"))
    marked = F.when(F.col("unwanted"), F.array_append("items", UNWANTED)).otherwise(F.col("items"))
    rows = baskets.join(items, "tokens").select(marked.alias("items"))
    left = rows.count()
    if not left:
        return single
    # Half a URL less, so that rounding never asks for one more.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_urls - 0.5) / left), minConfidence=min_confidence).fit(rows)
    bad = F.round(F.col("support") * left)
    mined = model.associationRules.where(F.col("consequent") == F.array(F.lit(UNWANTED))).select(
        F.array_sort("antecedent").alias("items"), bad.alias("bad"), F.round(bad / F.col("confidence")).alias("holders")
    )
    named = mined.where(is_rule).select("items", "holders", "bad", F.explode("items").alias("item"))
    group = F.struct(combined["holders"].alias("rows"), "members")
    longer = named.join(combined, "item").groupBy("items", named["holders"], named["bad"]).agg(F.array_sort(F.collect_list(group)).alias("groups"))
    return single.unionByName(longer.select(F.col("groups.members").alias("rule"), F.col("holders").cast("long"), F.col("bad").cast("long")))


def match_rules(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` that fit at least one rule."""
    index = rules.select("rule", F.explode(F.col("rule")[0]).alias("token"))
    postings = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    fits = F.forall("rule", lambda group: F.arrays_overlap(group, F.col("tokens")))
    return postings.join(index, "token").where(fits).select("tokens").distinct()


def judge_urls(urls: DataFrame, rules: DataFrame | None, policy: tuple[PolicyRule, ...] = POLICY) -> DataFrame:
    """Add ``rule`` (the longest fitting policy rule, if any) and ``verdict`` to rows with ``host``, ``path`` and ``tokens``."""
    name, action = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(policy, key=lambda x: len(x.name)):
        fits = rule.fits(F.col("host"), F.col("path"))
        name, action = F.when(fits, F.lit(rule.name)).otherwise(name), F.when(fits, F.lit(rule.action)).otherwise(action)
    blocked = F.lit(False)
    if rules is not None:
        urls = urls.join(match_rules(urls, rules).withColumn("_mined", F.lit(True)), "tokens", "left")
        blocked = F.coalesce("_mined", F.lit(False))
    judged = urls.withColumns({"rule": name, "verdict": F.coalesce(action, F.when(blocked, F.lit("block")).otherwise(F.lit("allow")))})
    return judged.drop("_mined")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow every page by its URL.

    A page shows the document whose number ends its path; pages of documents
    labelled as low quality or toxic are the unwanted ones to learn from.
    """
    pages = with_host_and_path(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url"))
    urls = pages.withColumn("tokens", url_tokens(F.col("url"), F.col("host"), F.col("path")))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    unwanted = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    number = F.try_to_number(F.nullif(F.regexp_extract("path", r"/(\d{1,18})(?:\.\w+)?/?$", 1), F.lit("")), F.lit("9" * 18))
    labelled = urls.withColumn("doc_id", number.cast("long")).join(unwanted, "doc_id")
    return judge_urls(urls, mine_rules(labelled)).select("page_id", "host", "path", "rule", "verdict")
