"""Apply URL allow and block rules with a sort-merge range join.

Reversing the labels of ``www.example.com`` gives the key ``com.example.www.``, so a host and all
its subdomains cover one key interval, and any two such intervals are nested or disjoint. Rules and
URLs are sorted together, and a single scan keeps the rules covering the current key on a stack.

Neither side is broadcast. Keys are salted and range-partitioned into roughly equal row counts, even
within a hot host, and each rule is replicated to every range its interval overlaps. A task holds
only the rules of the current host and its parent domains. Hosts with too many rules are joined in
an earlier pass with the path appended to the key, so the stack holds only the prefixes of one path.
"""

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    substring_index,
    translate,
    xxhash64,
)

from tillhouse.llm.columns import range_index, sanitize_text
from tillhouse.llm.groups import Batches
from tillhouse.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of rules per host that a task keeps in memory.
RULES_PER_HOST = 100_000

_SAMPLES_PER_RANGE = 20
_RANGE_KEY_TYPE = "struct<key: string, salt: bigint>"
_URL_COLUMNS = ["id", "host", "path", "salt"]
_BEST_MATCH_SCHEMA = pa.schema(
    {"rule": pa.string(), "host_length": pa.int32(), "verdict": pa.string()}
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a rule table from a small list of pairs like ``("block", "example.com/private/")``."""
    rows = [
        (rule.partition("/")[0], "".join(rule.partition("/")[1:]), v)
        for v, rule in rules
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.table(list(zip(*rows)) or [[]] * 3, schema=schema))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    key: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
    literal_hosts: bool = False,
    rules_per_host: int = RULES_PER_HOST,
) -> DataFrame:
    """Return each row's ``key``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, then the longer host, then
    ``block``. If none matches, the rule is null and the verdict is ``default``. Hosts are compared
    in ASCII lowercase and, unless ``literal_hosts`` is set, without user info, port or trailing
    dot. ``rules_per_host`` bounds a task's memory and never changes a verdict.

    A URL that is null or lacks ``://`` has an empty host and path. Rules without a host or verdict
    are ignored, and a rule without a path matches all paths. Every row is evaluated, including
    duplicates. Other columns are ignored, and either table may be empty.
    """

    def build_host_key(host: Column) -> Column:
        if not literal_hosts:
            host = regexp_replace(
                substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
            )
        return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))

    host, path = (
        regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    )
    # The partition ID spreads out even duplicate rows, and is stable across task retries.
    salt = xxhash64(key, url_col, spark_partition_id())
    urls = pages.select(
        col(key).alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        salt.alias("salt"),
    )
    host_key = build_host_key(col("host"))
    rules = (
        rules.where("host != '' AND verdict IS NOT NULL")
        .select(_ascii_lower(sanitize_text("host")), sanitize_text("path"), "verdict")
        .toDF("host", "path", "verdict")
        .distinct()
        .withColumns({"rule": concat("host", "path"), "host_length": F.length("host")})
        .withColumn("key", host_key)
    )
    rule_counts = rules.groupBy("key").count()
    skewed_keys = [
        row.key for row in rule_counts.where(col("count") > rules_per_host).collect()
    ]

    # A URL matches at most one host per domain depth, so one join handles all hosts at that depth.
    for depth in sorted({k.count(".") for k in skewed_keys}):
        depth_keys = [k for k in skewed_keys if k.count(".") == depth]
        domain = concat(substring_index(host_key, ".", depth), lit("."))
        in_skewed_domain = domain.isin(depth_keys) & host_key.startswith(domain)
        keyed_urls = urls.where(in_skewed_domain).withColumn(
            "key", concat(domain, "path")
        )
        path_key_cols = {"key": concat("key", "path"), "path": lit("")}
        joined = _range_join(
            keyed_urls,
            rules.where(col("key").isin(depth_keys)).withColumns(path_key_cols),
        )
        urls = urls.where(~in_skewed_domain).unionByName(
            materialize(joined), allowMissingColumns=True
        )

    result = _range_join(
        urls.withColumn("key", host_key), rules.where(~col("key").isin(skewed_keys))
    )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return result.select(col("id").alias(key), "host", "path", "rule", verdict)


def _range_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Select each URL's best rule from its existing match and the rules prefixing its key and path."""
    salted_keys = urls.select("key", "salt").union(
        rules.select("key", lit(0).cast("long"))
    )
    bounds = _sample_range_bounds(salted_keys)

    def get_range_id(key: Column, salt: Column) -> Column:
        return range_index(
            struct(key, salt).cast(_RANGE_KEY_TYPE), bounds, _RANGE_KEY_TYPE
        )

    # UTF-8 never contains the byte 0xFF, so this sorts after every key prefixed by the rule's key.
    end_key = concat("key", lit(b"\xff").cast("string"))
    min_salt = lit(None).cast("long")
    rule_ranges = sequence(
        get_range_id(col("key"), min_salt), get_range_id(end_key, min_salt)
    )
    urls_with_range = urls.withColumn("range", get_range_id(col("key"), col("salt")))
    merged = (
        urls_with_range.unionByName(
            rules.withColumn("range", explode(rule_ranges)), allowMissingColumns=True
        )
        .repartitionById(len(bounds) + 1, "range")
        .withColumn("is_url", col("salt").isNotNull())
        .sortWithinPartitions("key", "is_url", "path")
    )
    return merged.mapInArrow(
        _match_url_rules, merged.select(*_URL_COLUMNS, *_BEST_MATCH_SCHEMA.names).schema
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _sample_range_bounds(salted_keys: DataFrame) -> list[dict]:
    """Estimate bounds for one range per shuffle partition from a bounded sample of the keys."""
    num_ranges = int(salted_keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(salted_keys.count(), 1))
    sampled = sorted(set(salted_keys.sample(fraction, seed=0).collect()))
    return [row.asDict() for row in sampled[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]]


class _Rule(NamedTuple):
    """A rule, with its fields in order of precedence."""

    length: int
    host_length: int
    blocks: bool
    name: str | None
    verdict: str | None

    @classmethod
    def of(cls, name: str, host_length: int, verdict: str) -> "_Rule":
        return cls(len(name), host_length, verdict == BLOCK, name, verdict)


_NO_MATCH_RULE = _Rule(-1, -1, False, None, None)


@dataclass
class _HostRules:
    """Longest-prefix index of one host's rules. Paths must be added in ascending order."""

    key: str
    paths: list[str] = field(default_factory=list)
    rules: list[_Rule] = field(default_factory=list)
    enclosing: list[int] = field(default_factory=list)

    def add(self, path: str, rule: _Rule) -> None:
        if self.paths and self.paths[-1] == path:
            self.rules[-1] = max(self.rules[-1], rule)
        else:
            self.enclosing.append(self._innermost(path))
            self.paths.append(path)
            self.rules.append(rule)

    def best_for(self, path: str) -> _Rule:
        index = self._innermost(path)
        return self.rules[index] if index >= 0 else _NO_MATCH_RULE

    def _innermost(self, path: str) -> int:
        index = bisect_right(self.paths, path) - 1
        while index >= 0 and not path.startswith(self.paths[index]):
            index = self.enclosing[index]
        return index


def _match_url_rules(batches: Batches) -> Batches:
    host_stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        columns = (
            batch[name].to_pylist()
            for name in ("key", "path", "is_url", *_BEST_MATCH_SCHEMA.names)
        )
        for key, path, is_url, name, host_length, verdict in zip(*columns):
            row_rule = (
                _NO_MATCH_RULE if name is None else _Rule.of(name, host_length, verdict)
            )
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if is_url:
                best_matches.append(
                    max([row_rule, *(rules.best_for(path) for rules in host_stack)])
                )
                continue
            if not host_stack or host_stack[-1].key != key:
                host_stack.append(_HostRules(key))
            host_stack[-1].add(path, row_rule)
        urls = batch.filter(batch["is_url"]).select(_URL_COLUMNS)
        for column, attr in zip(_BEST_MATCH_SCHEMA, ("name", "host_length", "verdict")):
            values = [getattr(rule, attr) for rule in best_matches]
            urls = urls.append_column(column, pa.array(values, column.type))
        yield urls
