"""Judge URLs by host and path rules with one sorted sweep.

A host is written with its labels reversed, each followed by a dot: `com.example.`.
Then all subdomains of a rule's host form one interval of the sorted keys, and the
intervals of nested rules lie inside each other. Where an interval begins or ends,
the stack of rules that apply from there on is known from the rules alone. A sweep
over URLs and these boundaries, sorted together, hands every URL the stack of the
last boundary before it; the longest rule of the stack whose path fits decides.

URLs are dealt evenly to many sweeps, and the boundaries are copied to each, so a
host that most URLs share is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Sweeps per shuffle partition.
SWEEPS_PER_PARTITION = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Rules of the default list: host, path and verdict.
DEFAULT_RULES = """
    SELECT * FROM VALUES
        ('com', '/', 'allow'),
        ('example.com', '/en/', 'block'),
        ('www.example.com', '/en/', 'allow'),
        ('net', '/es/', 'block'),
        ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def url_host(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for NULL or a text without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty for NULL or a text without `://`."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _reversed_host(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): the keys where a rule's interval begins or ends, and the rules
    that apply from there on."""
    labels = F.split("host", r"\.")
    hosts = rules.select("host").distinct().select("host", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))).alias("parent"))
    nested = hosts.join(rules.withColumnRenamed("host", "_host"), F.col("parent") == F.col("_host")).select(
        "host", F.struct(F.length(F.concat("_host", "path")).alias("length"), F.length("_host").alias("host_length"),
                         (F.col("verdict") == BLOCK).alias("blocks"), F.concat("_host", "path").alias("rule"),
                         "path", "verdict").alias("entry"))
    stacks = nested.groupBy("host").agg(F.collect_set("entry").alias("stack"))
    outer = F.filter("stack", lambda entry: entry["host_length"] < F.length("host"))
    start = _reversed_host(F.col("host"))
    # "/" follows "." in the sort order and is in no host, so it ends the interval.
    end = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit("/"))
    return stacks.select(F.inline(F.array(F.struct(start.alias("key"), F.col("stack")),
                                          F.struct(end.alias("key"), outer.alias("stack")))))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    `rules` has the columns `host`, `path` (beginning with `/`) and `verdict`. A rule
    fits its host and all subdomains when the URL's path starts with the rule's path.
    The rule with the longest host and path wins, then the one with the longer host,
    then a blocking one. Without a fitting rule, or for a NULL or malformed URL,
    `rule` is NULL and the verdict is `otherwise`. Rules with a NULL are ignored.
    Columns of `pages` with these names are replaced; repeated rows are all judged.
    """
    spark = pages.sparkSession
    sweeps = SWEEPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    url = F.col(url_column)
    boundaries = _boundaries(rules.select("host", "path", "verdict").dropna())
    points = pages.select(F.struct(*kept).alias("page"), url_host(url).alias("host"), url_path(url).alias("path"),
                          F.pmod(F.xxhash64(*kept), F.lit(sweeps)).alias("sweep"),
                          _reversed_host(url_host(url)).alias("key"), F.lit(1).alias("kind"))
    edges = boundaries.select("key", "stack", F.lit(0).alias("kind"),
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"))
    sweep = W.partitionBy("sweep").orderBy("key", "kind").rowsBetween(W.unboundedPreceding, W.currentRow)
    swept = points.unionByName(edges, allowMissingColumns=True).withColumn(
        "active", F.last("stack", ignorenulls=True).over(sweep)).filter(F.col("kind") == 1)
    # Structs compare by their fields in order: length, then host length, then blocking.
    best = F.array_max(F.filter("active", lambda entry: F.startswith(F.col("path"), entry["path"])))
    return (swept.withColumn("best", best)
            .select("page.*", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the default rules on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, spark.sql(DEFAULT_RULES)).select("page_id", "host", "path", "rule", "verdict")


#: The verdicts of `page_verdicts`, by comparing every URL with every rule.
PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
)
SELECT p.page_id, p.host, p.path, r.rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict FROM rules
    WHERE (p.host = rule_host OR ends_with(p.host, '.' || rule_host)) AND starts_with(p.path, rule_path)
    ORDER BY length(rule_host || rule_path) DESC LIMIT 1
) r ON true
"""
