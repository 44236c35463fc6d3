"""Judging urls by long lists of blocked and allowed sites, with compact filters instead of joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.storage import stored


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """A url's host, A-Z in lower case, and its path; both empty for null and for a url without `://`."""
    parts = [F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group), F.lit("")) for group in (1, 2)]
    return F.translate(parts[0], "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), parts[1]


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter as words of 64 bits; `salt` sets its hashes apart from those of other filters."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    def bits(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(i)), F.lit(64 * len(self.words))) for i in range(self.hashes)]

    def holds(self, key: Column) -> Column:
        # parsed once by the optimiser, which turns it into an array
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in self.bits(key):
            found = found & (F.getbit(F.get(words, (bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return found


def bloom_of(keys: DataFrame, count: int, rate: float, salt: int) -> Bloom:
    """The filter of the `count` distinct values in `keys.key` that takes other keys at `rate`."""
    hashes = max(1, round(-math.log2(rate)))
    empty = Bloom((0,) * max(1, math.ceil(count * hashes / math.log(2) / 64)), hashes, salt)
    bits = keys.select(F.explode(F.array(*empty.bits(F.col("key")))).alias("bit"))
    word, mask = F.floor(F.col("bit") / 64), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))
    words = dict(bits.groupBy(word.alias("word")).agg(F.bit_or(mask)).collect())
    return Bloom(tuple(words.get(i, 0) for i in range(len(empty.words))), hashes, salt)


def cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that together tell exactly which keys of `universe` are in `listed` (a column `key` each).

    The first filter encodes the listed keys. Each further one encodes the keys that the ones before
    it get wrong: unlisted keys that pass, then listed keys that pass again, and so on until none is
    left. The first filter's rate follows the size of the universe, so the false positives of all its
    keys are about as many as the listed keys, and the filters take a few bits for each listed key
    and each doubling of the universe. That is all that travels through the driver.
    """
    listed = stored(listed.where("key is not null").distinct(), "listed-urls")
    count, others = listed.count(), universe.agg(F.approx_count_distinct("key")).first()[0]
    filters: list[Bloom] = []
    inside, outside = listed, universe
    while count:
        rate = 0.5 if filters else min(0.5, 0.7 * count / max(others, 1))
        filters.append(bloom_of(inside, count, rate, len(filters)))
        passed = outside.where(filters[-1].holds(F.col("key"))).distinct()
        if len(filters) == 1:
            passed = passed.join(listed, "key", "left_anti")
        inside, outside = stored(passed, "wrong-urls"), inside
        count = inside.count()
    return filters


def is_listed(filters: list[Bloom], key: Column) -> Column:
    """Whether `key`, of the universe, is listed: the first filter without it decides."""
    answer = F.lit(len(filters) % 2 == 1)
    for level in reversed(range(len(filters))):
        answer = F.when(~filters[level].holds(key), F.lit(level % 2 == 1)).otherwise(answer)
    return answer


def judge_urls(pages: DataFrame, blocked: DataFrame, allowed: DataFrame) -> DataFrame:
    """The verdict on every url of `pages` (page_id, url) under two lists of rules.

    `blocked` and `allowed` have a column `key`, a host and a path that ends in `/`, as in
    `example.com/de/`. A rule fits its host and all its subdomains, if the url's path starts with the
    rule's. The longest that fits decides (of equal length, the one with the longer host; if it is
    on both lists, it blocks); without one the verdict is allow. Two cascades over all keys that the
    pages can match replace joins with the lists.

    Columns: page_id, host, path, rule, verdict. Null urls and urls without `://` have an empty host
    and path, which no rule fits. Repeated rows are judged each.
    """
    rules = blocked.select("key").union(allowed.select("key"))
    host, slash = F.substring_index("key", "/", 1), F.lit("/")
    depths = rules.agg(F.max(F.size(F.split(host, r"\."))), F.max(F.size(F.split("key", slash)) - 1)).first()
    labels, folders = (depth or 0 for depth in depths)  # no rule is deeper

    host, path = host_and_path()
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    hosts = F.array_distinct(F.array(*(F.substring_index("host", ".", -n) for n in range(1, labels + 1)))) if labels else F.array()
    begins = F.filter(
        F.array_distinct(F.array(*(F.concat(F.substring_index("path", "/", n), slash) for n in range(1, folders + 1)))) if folders else F.array(),
        lambda begin: F.startswith(F.col("path"), begin),
    )
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(begins, lambda begin: F.concat(h, begin))))
    universe = split.select(F.explode(keys).alias("key"))
    block, allow = cascade(blocked, universe), cascade(allowed, universe)

    fits = F.filter(keys, lambda key: is_listed(block, key) | is_listed(allow, key))
    longest = F.array_max(
        F.transform(fits, lambda key: F.struct(F.char_length(key), F.char_length(F.substring_index(key, "/", 1)), key.alias("key")))
    )
    return split.withColumn("rule", longest["key"]).withColumn(
        "verdict", F.when(F.col("rule").isNotNull() & is_listed(block, F.col("rule")), "block").otherwise("allow")
    )
