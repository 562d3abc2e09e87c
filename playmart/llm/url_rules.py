"""Allow and block rules for URLs, found through an index of their rarest words.

A rule is a pattern over the URL without its scheme: ``||`` at its beginning
stands for a host and all its subdomains, ``*`` for any characters, ``^`` for a
separator or the end, ``|`` for the beginning or the end.  Everything else is
literal.  Each rule is indexed by the one of its words that is rarest among the
URLs.  A URL's words fetch the rules that could match, and only those are run
as regular expressions.
"""
from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    pattern: str
    verdict: str  # allow or block
    name: str | None = None

    def regex(self) -> str:
        text = self.pattern
        begin = r"(?s)^(?:[^/?#]*\.)?" if text.startswith("||") else "(?s)^" if text.startswith("|") else "(?s)"
        end = "$" if text.endswith("|") and text.strip("|") else ""
        middle = text.lstrip("|").removesuffix("|" if end else "")
        special = {"*": ".*", "^": "(?:[^A-Za-z0-9_.%-]|$)"}
        return begin + "".join(special.get(c) or re.sub(r"([^A-Za-z0-9])", r"\\\1", c) if c.isascii() else c
                               for c in middle) + end

    def words(self) -> list[str]:
        """Words that every matching URL has whole: those with a literal separator or an anchor on both sides."""
        anchored = re.sub(r"^\|\|?|\|$", "|", self.pattern)
        return sorted(set(re.findall(rf"(?<![A-Za-z0-9*]){_WORD}(?![A-Za-z0-9*])", "*" + anchored + "*")))


#: Pages that carry no prose, whatever their host.
GENERAL_RULES = (UrlRule("/login^", "block"), UrlRule("/signup^", "block"), UrlRule("/cart^", "block"),
                 UrlRule("/checkout^", "block"), UrlRule("/wp-admin/", "block"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; '' without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Each distinct URL with ``host``, ``path``, the ``rule`` that decides (its name) and the ``verdict``.

    Of several matching rules a named one goes before a general one, then the
    longest pattern wins, then ``block``.  A URL that no rule matches, a null
    one or one without ``://`` gets ``default``.
    """
    spark = pages.sparkSession
    url = F.col("url")
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    urls = (pages.select(F.col(url_col).alias("url")).distinct()
            .select("url", url_host(url).alias("host"), url_path(url).alias("path"), rest.alias("rest")))
    words = (urls.where("host <> '' or rest <> ''").withColumn("target", F.concat("host", "rest")).select(
        "url", "target", F.explode(F.array_union(F.array(F.lit("")), F.regexp_extract_all(
            "target", F.lit(f"({_WORD})")))).alias("word")))

    listed = spark.createDataFrame(
        [(i, r.regex(), r.verdict, r.name, r.name is not None, len(r.pattern), r.words() or [""])
         for i, r in enumerate(rules)],
        "id int, regex string, verdict string, name string, named boolean, length int, words array<string>")
    choices = listed.select("id", F.explode("words").alias("word"))
    seen = (words.join(choices.select("word").distinct(), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    rarest = (choices.join(seen, "word", "left")
              .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("n", F.lit(0)), "word")))
              .where("rank = 1").select("id", "word"))
    index = listed.drop("words").join(rarest, "id")

    hits = words.join(index, "word").where(F.expr("target rlike regex"))
    best = hits.groupBy("url").agg(F.max(F.struct("named", "length", F.col("verdict").alias("verdict"), "name")).alias("r"))
    return urls.join(best, "url", "left").select(
        "url", "host", "path", F.col("r.name").alias("rule"), F.coalesce("r.verdict", F.lit(default)).alias("verdict"))


def judged_pages(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` columns as ``page``, with the host, path, rule and verdict of each page's URL."""
    verdicts = judged_urls(pages.where(F.col(url_col).isNotNull()), rules, url_col, default)
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"), F.col(url_col).alias("url"))
    nothing = F.lit("")
    return rows.join(verdicts, "url", "left").select(
        "page", F.coalesce("host", nothing).alias("host"), F.coalesce("path", nothing).alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
