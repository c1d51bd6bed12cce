"""Secrets in texts: those that stand for themselves, and credentials in several parts.

Assignments to names such as ``password``, cloud access identifiers and long hex
runs are secrets by their form. A login name, a random-looking string or an
address isn't, unless its counterparts stand near by. Such weak parts are linked
by an interval join: each is compared with the parts that begin within a scope of
it in the same text, and reported only if the complementary ones are among them.
One search finds all parts, so they never overlap and no string counts as two.

Everything runs as built-in expressions over whole texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.session import cut

#: What follows an assignment's name up to its value.
SIGN = r"""["']?\x20*[:=]\x20*["']?"""
NAMES = "(password|passwd|secret|token|api_?key)"
ASSIGN = rf"(?i){NAMES}{SIGN}([A-Za-z0-9+/_.=-]+)"
#: A run of these characters that has a digit and letters of both cases looks random.
RUN = "A-Za-z0-9+/_-"
RANDOM = rf"(?<![{RUN}])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[{RUN}]{{20,}}"

#: Secrets by their form, in the order they are listed at one place.
CERTAIN = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
#: Parts of credentials: pattern and role. Where several fit at one place, the first counts.
PARTS = {
    "access": ("AKIA[A-Z0-9]{16,}", "identifier"),
    "assign": (rf"(?i:{NAMES}{SIGN}[A-Za-z0-9+/_.=-]{{6,}})", "secret"),
    "hex": ("[0-9a-f]{24,}", "secret"),
    "endpoint": (r"(?i:\b(?:(?:https?|ftp|mysql|postgres|postgresql|mongodb|redis|amqp|s3)://[^\s\"'<>]+|[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b))", "endpoint"),
    "login": (rf"(?i:\b(?:user|user_?name|user_?id|login|account|client_?id){SIGN}(?!{NAMES}{SIGN}|[a-z0-9]+://)[A-Za-z0-9@._-]{{3,}})", "identifier"),
    "random": (RANDOM, "secret"),
}
ANY_PART = "|".join(pattern for pattern, _ in PARTS.values())
#: Names of all kinds; a span holds a kind's position here.
KINDS = (*CERTAIN, "login", "random", "endpoint")
SPAN = "struct<start:int,kind:int,stop:int>"
#: Matches whose places are summed up together, so that long lists aren't copied for each.
BLOCK = 256


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def in_blocks(items: Column, fold: Callable[[Column, Column], Column], start: Column) -> Column:
    """Fold an array block by block: ``fold(end of the block before, block)`` gives each block's result.

    Returns the array of all results. ``start`` stands for the end before the first.
    """
    def over(all_items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_items), F.lit(BLOCK))
        step = lambda done, first: F.array_append(done, fold(F.element_at(done, -1), F.slice(all_items, first, BLOCK)))
        return F.when(F.size(all_items) > 0, F.aggregate(firsts, F.array(start), step)).otherwise(F.array(start))

    # Within transform, the items are computed once and have a name.
    return F.element_at(F.transform(F.array(items), over), 1)


def located(text: Column, pattern: str, kind: Callable[[Column], Column]) -> Column:
    """Spans of a pattern's leftmost matches that don't overlap, in characters.

    ``kind`` gives a match's position in :data:`KINDS`, or null to leave it out.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    steps = F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("size"), kind(m).alias("kind")))

    def step(so_far: Column, s: Column) -> Column:
        begin = so_far.at + s["skip"]
        span = F.struct(begin.alias("start"), s["kind"].alias("kind"), (begin + s["size"]).alias("stop"))
        return F.struct((begin + s["size"]).alias("at"), F.array_append(so_far.spans, span).alias("spans"))

    start = lambda at: F.struct(at.alias("at"), no_spans().alias("spans"))
    blocks = in_blocks(steps, lambda before, block: F.aggregate(block, start(before.at), step), start(F.lit(0)))
    spans = F.filter(F.flatten(F.transform(blocks, lambda b: b.spans)), lambda s: s.kind.isNotNull())
    return F.when(text.rlike(pattern), spans).otherwise(no_spans())


def certain_spans(text: Column, kind: str) -> Column:
    """Secrets of one kind in :data:`CERTAIN`; assigned values have six characters or more."""
    number = F.lit(KINDS.index(kind))
    long_enough = lambda m: F.when(F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6, number)
    return located(text, CERTAIN[kind], long_enough if kind == "assign" else lambda m: number)


def part_spans(text: Column) -> Column:
    """All parts of credentials in a text. None overlap."""
    def kind(match: Column) -> Column:
        fits = [F.when(match.rlike(f"^(?:{pattern})$"), KINDS.index(name)) for name, (pattern, _) in PARTS.items()]
        return F.coalesce(*fits)

    return located(text, ANY_PART, kind)


def linked(parts: DataFrame, scope: int) -> DataFrame:
    """Weak spans whose complementary parts begin within ``scope`` characters, by ``key``.

    ``parts`` has a ``key`` and its ``spans``, which don't overlap. Spans are filed
    by stretches of ``scope`` characters, so what meets in the join is bounded by a
    stretch's length, whatever the text's.
    """
    of_role = lambda name: F.col("kind").isin([KINDS.index(k) for k, (_, role) in PARTS.items() if role == name])
    spans = parts.select("key", F.explode("spans").alias("span")).select("key", "span", "span.start", "span.kind", F.floor(F.col("span.start") / scope).alias("stretch"))
    near = spans.select(
        F.col("key").alias("near_key"), F.col("start").alias("near_start"), of_role("identifier").alias("identifier"), of_role("secret").alias("secret"),
        F.explode(F.array(*(F.col("stretch") + i for i in (-1, 0, 1)))).alias("near_stretch"),
    ).filter("identifier or secret")
    met = (F.col("key") == F.col("near_key")) & (F.col("stretch") == F.col("near_stretch")) & (F.abs(F.col("start") - F.col("near_start")) <= scope)
    # A part's own role is met by itself, so needing both asks for the complementary one.
    complete = spans.filter(F.col("kind") >= len(CERTAIN)).join(near, met).groupBy("key", "span").agg(F.max("identifier").alias("identifier"), F.max("secret").alias("secret"))
    return complete.filter("identifier and secret").groupBy("key").agg(F.collect_set("span").alias("linked"))


def scan(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Secret spans of every document.

    ``docs`` has ``doc_id`` and ``text``. Returns a row per input row: ``doc_id``,
    ``text_hash``, ``certain`` (spans that are secrets by their form) and
    ``spans`` (those and the linked parts), each an array of ``start``, ``kind``
    (position in :data:`KINDS`) and ``stop``, by start and kind, counted in
    characters from 0. Null and empty texts have none; repeated rows have equal
    results.
    """
    text = F.coalesce("text", F.lit(""))
    raw = docs.select(
        F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"),
        F.concat(*(certain_spans(text, k) for k in CERTAIN)).alias("certain"), part_spans(text).alias("parts"),
    )
    table = cut(raw)
    weak = F.exists("parts", lambda s: s.kind >= len(CERTAIN))
    links = linked(table.filter(weak & (F.size("parts") > 1)).select("key", F.col("parts").alias("spans")).distinct(), scope).withColumnRenamed("key", "linked_key")
    both = table.join(links, table.key == links.linked_key, "left")
    return both.select("key.doc_id", "key.text_hash", F.array_sort("certain").alias("certain"), F.array_sort(F.concat("certain", F.coalesce("linked", no_spans()))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.stop)), ",")


def redact(docs: DataFrame, scope: int = 200, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret span of ``text`` replaced by ``mark``; all rows and columns stay.

    Spans that overlap or touch become one mark.
    """
    spans = scan(docs, scope).filter(F.size("spans") > 0).select(F.struct("doc_id", "text_hash").alias("key"), "spans").distinct()

    def of_block(before: Column, block: Column) -> Column:
        # Places are found by counting characters, so each block works on its own stretch of the text.
        stretch = F.substring("text", before.at + 1, F.greatest(F.array_max(F.transform(block, lambda s: s.stop)) - before.at, F.lit(0)))
        start = F.struct(before.at.alias("at"), F.lit("").alias("out"))
        return F.element_at(F.transform(F.array(stretch), lambda part: F.aggregate(block, start, lambda so_far, s: marked(so_far, s, part, before.at))), 1)

    def marked(so_far: Column, s: Column, part: Column, first: Column) -> Column:
        gap = F.substring(part, so_far.at - first + 1, s.start - so_far.at)
        apart = (s.start > so_far.at) | (s.start == 0)
        return F.struct(F.greatest(so_far.at, s.stop).alias("at"), F.when(apart, F.concat(so_far.out, gap, F.lit(mark))).otherwise(so_far.out).alias("out"))

    blocks = in_blocks(spans.spans, of_block, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")))
    tail = F.substring("text", F.element_at(blocks, -1).at + 1, F.length("text"))
    clean = F.concat(F.array_join(F.transform(blocks, lambda b: b.out), ""), tail)
    key = F.struct(docs.doc_id, F.xxhash64(docs.text).alias("text_hash"))
    rest = [docs[c] if c != "text" else F.coalesce(clean, docs.text).alias("text") for c in docs.columns]
    return docs.join(spans, key == spans.key, "left").select(*rest)
