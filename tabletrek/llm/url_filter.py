"""URL filtering by rules and, where none applies, by what its kind of path is like.

Per host, paths form a tree of segments. Segments that vary (numbers, ids, file
names with digits) become wildcards at once. From the top down, sibling branches
whose share of blocked pages doesn't differ statistically from all siblings' are
merged into one, and so are what lies below them. A branch that no rule covers
joins them if its siblings are many and agree. The rules' verdicts label the pages
they cover; a template is rejected if its smoothed share of blocked pages is high.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.session import cut

#: A segment that varies from page to page.
VARIABLE = r"[0-9]|%[0-9A-Fa-f]{2}|.{40}"
#: Stands for merged branches in a template; paths end before their first question mark.
MERGED = "?"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path up to its query; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def first_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does.

    ``rules`` maps a host with the beginning of a path, such as
    ``example.net/en/``, to ``allow`` or ``block``. It fits the host and all its
    subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def templates(shapes: DataFrame, most_apart: float, alike_z: float) -> DataFrame:
    """Template of every shape of a path, from merging similar branches at every depth.

    ``shapes`` has a row per ``host`` and ``shape`` (segments joined by slashes),
    with its number of ``labelled`` and of ``blocked`` pages. They come back with
    their ``template``. Each turn goes down to where the shapes under a branch next
    differ, with those only that still have labelled pages beside them. So the
    number of turns is that of the forks on a path, not of its segments.
    """
    rest = F.when(F.col("shape") == "", F.array().cast("array<string>")).otherwise(F.split("shape", "/"))
    tree = cut(shapes.select("*", F.lit("").alias("template"), rest.alias("rest")))
    done, under = [tree.filter(F.size("rest") == 0)], ["host", "template"]
    tree = tree.filter(F.size("rest") > 0)
    while not tree.isEmpty():
        tree = tree.withColumn("branch", F.get("rest", F.lit(0)))
        branches = tree.groupBy(*under, "branch").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"), F.min("rest").alias("least"), F.max("rest").alias("most"))
        # The least and the greatest of sorted paths begin as all between them do.
        alike_so_far = F.array_position(F.zip_with("least", "most", lambda a, b: a.eqNullSafe(b)), F.lit(False)) - 1
        shared = F.when(alike_so_far < 0, F.size("least")).otherwise(alike_so_far).cast("int")
        share = F.try_divide("bad", "n")
        siblings = branches.groupBy(*under).agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("rate"), F.sum(share).alias("shares"), F.count_if(F.col("n") > 0).alias("known"), F.count("*").alias("branches"))
        rate = F.col("rate")
        alike = F.abs(share - rate) <= alike_z * F.sqrt(F.try_divide(rate * (1 - rate) + 1e-6, F.col("n")))
        # A branch without labels counts as an allowed one: it joins if that hardly changes the siblings' mean.
        joins = F.when(F.col("n") > 0, alike).otherwise(F.abs(F.col("shares") / (F.col("known") + 1) - rate) <= most_apart)
        kinds = branches.join(siblings.filter("known > 0"), under).select(*under, "branch", F.when(joins, MERGED).otherwise(F.col("branch")).alias("kind"), F.when(F.col("branches") == 1, shared).otherwise(1).alias("steps"))
        below = F.when(F.col("kind").isNotNull(), F.slice("rest", F.coalesce("steps", F.lit(1)) + 1, F.size("rest"))).otherwise(F.array().cast("array<string>"))
        # Without a labelled page among the siblings nothing can be told further down.
        onwards = F.repeat(F.lit("/" + MERGED), F.coalesce("steps", F.lit(1)) - 1)
        template = F.concat("template", F.lit("/"), F.coalesce("kind", F.array_join("rest", "/")), onwards)
        tree = cut(tree.join(kinds, [*under, "branch"], "left").select("host", "shape", "labelled", "blocked", template.alias("template"), below.alias("rest")))
        done.append(tree.filter(F.size("rest") == 0))
        tree = tree.filter(F.size("rest") > 0)
    found = reduce(DataFrame.unionByName, done)
    return found.select("host", "shape", "labelled", "blocked", F.when(F.col("template") == "", "/").otherwise(F.col("template")).alias("template"))


def judge(pages: DataFrame, rules: dict[str, str], least_purity: float = 0.9, prior_pages: float = 10.0, alike_z: float = 2.0) -> DataFrame:
    """Verdict on every page's URL.

    ``pages`` has ``page_id`` and ``url``. Returns a row per input row:
    ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``allow`` or ``block``: the rule's, else its template's), ``template`` and
    ``purity``, the template's share of blocked pages among those under a rule.
    In templates ``*`` stands for segments that vary and ``?`` for merged branches.

    Purity is smoothed by ``prior_pages`` pages blocked at the overall rate, or at
    half if most are blocked, so a template with few labelled pages is allowed.
    Branches merge if they lie within ``alike_z`` standard errors of their
    siblings' common share. One without labelled pages merges if the siblings' mean
    share, with one allowed branch added, is within ``1 - least_purity`` of it; so
    a few blocked siblings don't get it blocked. Null URLs have an empty host and
    path and are allowed; repeated rows are judged and counted as often as they occur.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    segments = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.when(s.rlike(VARIABLE), "*").otherwise(s))
    judged = parts.select("*", rule.alias("rule"), verdict.alias("by_rule"), F.array_join(segments, "/").alias("shape"))
    # One row per shape of a path; each holds counts alone, however many pages a host has.
    shapes = judged.groupBy("host", "shape").agg(F.count("by_rule").alias("labelled"), F.count_if(F.col("by_rule") == "block").alias("blocked"))
    known = templates(shapes, 1 - least_purity, alike_z)
    totals = known.agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("bad")).first()
    prior = min(0.5, (totals.bad or 0) / max(1, totals.n or 0))
    purity = (F.sum("blocked") + prior * prior_pages) / (F.sum("labelled") + prior_pages)
    scored = known.select("host", "shape", "template").join(known.groupBy("host", "template").agg(purity.alias("purity")), ["host", "template"])
    return judged.join(scored, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(F.col("purity") >= least_purity, "block"), F.lit("allow")).alias("verdict"), "template", "purity",
    )
