"""URL rules looked up in a sorted array of 64-bit digests.

A rule is a host with a path prefix.  The digests of all rules lie sorted in
one file, which every worker maps into memory, so that workers of one machine
share its pages.  A URL's candidates (its host and every parent domain, each
with every path length that some rule has) are probed by binary search, many
at a time.  A digest that is found counts only if the stored rule equals the
candidate, so collisions cannot decide.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.texts import kept_in_worker, read_documents, unused_name
from tallyframe.session import shared_path

#: (verdict, rule) of the crawl's list of hosts and language folders.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def digest(rule: str) -> int:
    return xxhash.xxh64_intdigest(rule.encode("utf-8", "surrogatepass"))


def rule_file(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rules as one file: their number and that of path lengths, the path
    lengths, the sorted digests, where each rule's text ends, and the texts
    with their verdicts.  Of a rule given twice, the last verdict holds."""
    verdicts = {}
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        verdicts[host.translate(LOWER) + slash + path] = verdict
    ordered = sorted(verdicts, key=lambda rule: (digest(rule), rule))
    lengths = sorted({len(rule.partition("/")[1] + rule.partition("/")[2]) for rule in ordered})
    texts = [json.dumps([rule, verdicts[rule]]).encode() for rule in ordered]
    ends = np.cumsum([0] + [len(text) for text in texts])
    head = np.array([len(ordered), len(lengths), *lengths], "<u8")
    digests = np.array([digest(rule) for rule in ordered], "<u8")
    return head.tobytes() + digests.tobytes() + ends.astype("<u8").tobytes() + b"".join(texts)


LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


class RuleArray:
    """A mapped rule file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, mode="r")
        size, kinds = raw[:16].view("<u8").tolist()
        words = raw[:8 * (3 + kinds + 2 * size)].view("<u8")
        self.lengths = words[2:2 + kinds].tolist()
        self.digests = words[2 + kinds:2 + kinds + size]
        self.ends = words[2 + kinds + size:]
        self.texts = raw[len(words) * 8:]

    def entry(self, place: int) -> tuple[str, str]:
        rule, verdict = json.loads(self.texts[int(self.ends[place]):int(self.ends[place + 1])].tobytes())
        return rule, verdict

    def longest(self, addresses: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """The longest rule that fits each (host, path), with its verdict."""
        owners, candidates = [], []
        for row, (host, path) in enumerate(addresses):
            while host:
                for length in self.lengths:
                    if length <= len(path):
                        owners.append(row)
                        candidates.append(host + path[:length])
                host = host.partition(".")[2]
        best: list[tuple[str, str] | None] = [None] * len(addresses)
        wanted = np.array(list(map(digest, candidates)), np.uint64)
        places = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(self.digests[np.minimum(places, len(self.digests) - 1)] == wanted) if len(
            self.digests) else []
        for hit in hits:
            place = int(places[hit])
            while place < len(self.digests) and self.digests[place] == wanted[hit]:
                rule, verdict = self.entry(place)
                known = best[owners[hit]]
                if rule == candidates[hit] and (known is None or len(rule) > len(known[0])):
                    best[owners[hit]] = rule, verdict
                place += 1
        return best


def url_host(url: str) -> Column:
    """What follows the first "://", up to a slash, question mark or hash,
    with A-Z in lower case; empty without "://" or for null."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict.

    A rule like ``example.com/en/`` fits its host and all subdomains, for
    paths that start with the rule's; the longest that fits gives the
    verdict.  Without one, rule is null and the verdict ``otherwise``: a URL
    that no list names is kept.  Null URLs and text without "://" have empty
    host and path.  Columns of these names are replaced."""
    spark = pages.sparkSession
    name = f"rules-{uuid.uuid4().hex}.bin"
    path = shared_path(spark, "rules", name)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(rule_file(rules))
    stream.close()
    spark.sparkContext.addFile(path)

    def look_up(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        known = kept_in_worker(name, lambda: RuleArray(os.path.join(SparkFiles.getRootDirectory(), name)))
        found = known.longest(list(zip(hosts.to_pylist(), paths.to_pylist())))
        return pa.StructArray.from_arrays(
            [pa.array([hit and hit[0] for hit in found], pa.string()),
             pa.array([hit[1] if hit else otherwise for hit in found], pa.string())], ["rule", "verdict"])

    parts = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    found = F.arrow_udf(look_up, "struct<rule:string,verdict:string>")("host", "path")
    judged = unused_name(parts, "_found")
    return parts.withColumn(judged, found).withColumns(
        {"rule": F.col(f"{judged}.rule"), "verdict": F.col(f"{judged}.verdict")}).drop(judged)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawl's rules applied to every page: page_id, host, path, rule,
    verdict."""
    pages = read_documents(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_RULES).select("page_id", "host", "path", "rule", "verdict")
