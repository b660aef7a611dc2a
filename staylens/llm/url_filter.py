"""URL filtering by host and path rules, looked up in a cascade of Bloom filters.

The first level encodes the listed keys.  The next encodes the keys of the corpus that the first takes for listed, the
next the listed keys that this one takes for those, and so on until no key errs.  Over the corpus the cascade was built
for, its answers are exact, and a lookup is a few hash tests on constants: no join, no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4
BITS_PER_KEY = 8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass
class Level:
    """One Bloom filter: its number and its bits in 64-bit words."""

    number: int
    words: list[int]

    def positions(self, key: Column) -> list[Column]:
        bits = F.lit(64 * len(self.words))
        return [F.pmod(F.xxhash64(key, F.lit(self.number * HASHES + i)), bits) for i in range(HASHES)]

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")  # folded to one constant
        tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.positions(key)]
        found = tests[0]
        for test in tests[1:]:
            found = found & test
        return found


def bloom_level(keys: DataFrame, number: int, others: int = 0) -> Level | None:
    """A filter over ``keys(key)``; none if there are no keys.  Only its set words reach the driver.

    It is large enough that of ``others`` further keys no more pass by mistake than there are keys.
    """
    n = keys.count()
    if not n:
        return None
    bits = max(n * BITS_PER_KEY, int(n * HASHES * (others / n) ** (1 / HASHES)))
    level = Level(number, [0] * (bits // 64 + 1))
    placed = keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("at"))
    placed = placed.withColumn("bit", F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int")))
    words = placed.groupBy(F.floor(F.col("at") / 64).cast("int").alias("word")).agg(F.bit_or("bit").alias("bits"))
    for row in words.collect():
        level.words[row["word"]] = row["bits"]
    return level


def member(levels: list[Level], key: Column) -> Column:
    """Whether ``key`` is listed: the first level that lacks it decides."""
    found = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        found = F.when(~levels[i].holds(key), F.lit(i % 2 == 1)).otherwise(found)
    return found


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed(key)`` from all others in ``universe(key)`` without error.

    ``universe`` may repeat keys: it is filtered by the first level where it lies, and only the few keys that pass are
    made distinct.
    """
    inside = listed.where("key is not null").distinct()
    first = bloom_level(inside, 0, universe.count())
    if first is None:
        return []
    levels = [first]
    outside = universe.where(first.holds(F.col("key"))).distinct().join(inside, "key", "left_anti")
    sides = [outside, inside]
    while (level := bloom_level(sides[0], len(levels))) is not None:
        levels.append(level)
        sides = [sides[1].where(level.holds(F.col("key"))), sides[0]]
    return levels


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null url or one without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return pages.withColumns({"host": F.coalesce(host, F.lit("")), "path": F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))})


def _keys(lengths: list[int]) -> Column:
    """Every rule that could fit a url: each domain above its host with each start of its path as long as a rule's."""
    parts = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    sizes = F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length("path"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(sizes, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every row of ``pages(page_id, url)`` by ``rules(rule, verdict)``.

    A rule is a host and the start of a path, like ``example.com/en/``; it fits the host and its subdomains.  The
    longest fitting rule gives the verdict ``allow`` or ``block``.  A url that fits none is not listed and gets
    ``otherwise``; so do null and odd urls, whose ``host`` and ``path`` are empty.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null without one) and ``verdict``, one row per input row; repeated urls are judged alike, and
    further columns are ignored.  The lists of rules must fit into a query's constants: a few bytes a rule.
    """
    known = rules.where("rule is not null").select(F.col("rule").alias("key"), "verdict")
    path_size = F.length("key") - F.length(F.substring_index("key", "/", 1))
    lengths = sorted(r[0] for r in known.select(path_size).distinct().collect())
    urls = with_host_and_path(pages.select("page_id", F.col("url").cast("string").alias("url"))).drop("url")
    keyed = urls.withColumn("keys", _keys(lengths)) if lengths else urls.withColumn("keys", F.array().cast("array<string>"))
    listed = bloom_cascade(known.select("key"), keyed.select(F.explode("keys").alias("key")))
    blocked = bloom_cascade(known.where("verdict = 'block'").select("key"), known.select("key"))
    fitting = F.transform(F.filter("keys", lambda k: member(listed, k)), lambda k: F.struct(F.length(k).alias("n"), k.alias("rule")))
    judged = keyed.withColumn("rule", F.array_max(fitting)["rule"])
    verdict = F.when(F.col("rule").isNull(), otherwise).when(member(blocked, F.col("rule")), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
