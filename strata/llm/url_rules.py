"""URL filter by association rules: token combinations that predict a label.

Labelled URLs are turned into baskets of tokens, one per part of the URL. FP-growth mines the
combinations that occur often enough, and those that imply a label with enough confidence become
rules. A URL is judged by the most confident rule whose tokens it all has, found through an
inverted index of the rules by token.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.7

#: Labels that a valid host name can have at most.
HOST_LABELS = 127

_LABEL = "label="


@dataclass(frozen=True)
class HostRule:
    """An explicit rule for a host, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and where ``://`` is missing."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def explicit_rule(host: Column, path: Column, rules: Sequence[HostRule]) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.concat(F.lit("."), host).endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """One token for each part of a URL that it has, however many domains, folders and query fields those are."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(HOST_LABELS))), lambda n: F.concat_ws(".", F.slice(labels, -n, n)))
    parts = F.split(F.regexp_extract(path, r"(?s)^/(.*)$", 1), "/")
    fields = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "[&;]")
    several = {
        "domain": domains,
        "query": F.transform(fields, lambda f: F.substring_index(f, "=", 1)),
        "value": F.filter(fields, lambda f: f.contains("=")),
    }
    single = {
        "scheme": F.lower(F.regexp_extract(url, r"^([^:]*)://", 1)),
        "first": F.when(F.size(labels) > 2, labels[0]),
        "ending": F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        "digits": F.when(host.rlike("[0-9]"), "yes"),
    }
    tokens = F.array_compact(F.array(*(F.when(F.length(value) > 0, F.concat(F.lit(f"{name}="), value)) for name, value in single.items())))
    for name, values in several.items():
        tokens = F.concat(tokens, F.transform(F.filter(values, lambda v: v != ""), lambda v, name=name: F.concat(F.lit(f"{name}="), v)))
    placed = F.transform(parts, lambda part, at: F.when(part != "", F.concat(F.lit("path"), at + 1, F.lit("="), part)))
    return F.array_distinct(F.concat(tokens, F.array_compact(placed)))


@dataclass(frozen=True)
class LearnedRule:
    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def _telling_tokens(known: DataFrame, tokens_col: str, least: float) -> list[str]:
    """Tokens of at least ``least`` URLs; of those that occur in the same URLs, only the first by name.

    Tokens that always come together say the same, but would double the combinations each time. Equal counts and
    equal sums of their URLs' hashes show them. The list has at most the URLs' tokens over ``least`` entries.
    """
    urls = known.select(F.xxhash64(tokens_col).cast("decimal(20,0)").alias("url"), F.explode(F.array_distinct(tokens_col)).alias("token"))
    places = urls.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.sum("url").alias("urls")).where(F.col("n") >= least)
    return sorted(r[0] for r in places.groupBy("n", "urls").agg(F.min("token")).select("min(token)").collect())


def mine_rules(labelled: DataFrame, tokens_col: str = "tokens", label_col: str = "label", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[LearnedRule]:
    """Rules from token combinations to a label, the most confident first.

    Each rule needs ``min_support`` of all URLs. So there are at most 2 ** t / ``min_support`` rules, where t is
    the largest number of tokens of one URL that are as frequent and do not just accompany others. The last rule
    has no tokens and gives the most frequent label. Rows without a label teach nothing.
    """
    known = labelled.where(F.col(label_col).isNotNull())
    shares = Counter({r[0]: r[1] for r in known.groupBy(label_col).count().collect()})
    if not shares:
        return []
    telling = _telling_tokens(known, tokens_col, min_support * sum(shares.values()))
    label = F.array(F.concat(F.lit(_LABEL), label_col))
    baskets = known.select(F.concat(F.array_intersect(tokens_col, F.lit(telling).cast("array<string>")), label).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    implied = model.associationRules.where(F.col("consequent")[0].startswith(_LABEL))
    rules = [
        LearnedRule(tuple(sorted(r["antecedent"])), r["consequent"][0][len(_LABEL) :], r["confidence"], r["support"])
        for r in implied.select("antecedent", "consequent", "confidence", "support").collect()
    ]
    common = min(shares, key=lambda k: (-shares[k], k))
    rules.sort(key=lambda r: (-r.confidence, -r.support, len(r.tokens), r.tokens, r.verdict))
    return [*rules, LearnedRule((), common, shares[common] / sum(shares.values()), 1.0)]


def apply_rules(urls: DataFrame, rules: list[LearnedRule], tokens_col: str = "tokens") -> DataFrame:
    """Adds ``learned_verdict``, ``learned_rule`` and ``confidence`` of the first rule that matches.

    All three are null where there are no rules.
    """
    index: dict[str, list[int]] = defaultdict(list)
    for i, rule in enumerate(rules):
        for token in rule.tokens:
            index[token].append(i)
    shared = urls.sparkSession.sparkContext.broadcast((rules, dict(index)))

    def judge(tokens: tuple[str, ...]):
        known, postings = shared.value
        if not known:
            return None, None, None
        met = Counter(i for token in tokens for i in postings.get(token, ()))
        best = known[min((i for i, n in met.items() if n == len(known[i].tokens)), default=len(known) - 1)]
        return best.verdict, " ".join(best.tokens), best.confidence

    def match(batches):
        for batch in batches:
            at = batch.schema.get_field_index(tokens_col)
            seen: dict[tuple[str, ...], tuple] = {}
            found = []
            for tokens in batch.column(at).to_pylist():
                key = tuple(sorted(set(tokens or ())))
                if key not in seen:
                    seen[key] = judge(key)
                found.append(seen[key])
            added = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "learned_verdict", "learned_rule", "confidence"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.mapInArrow(match, f"{fields}, learned_verdict string, learned_rule string, confidence double")


def filter_urls(pages: DataFrame, rules: Sequence[HostRule], id_col: str = "page_id", url_col: str = "url", min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Judge every URL: by the longest explicit rule that fits, else by rules learned from those URLs.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null without an explicit rule), ``verdict``,
    ``learned_rule`` and ``confidence``. Where no explicit rule fits any URL, nothing can be learned
    and every verdict is ``allow``. Null URLs have neither host nor tokens and get the default.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rule, label = explicit_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("*", rule.alias("rule"), label.alias("label"), url_tokens(F.coalesce("url", F.lit("")), F.col("host"), F.col("path")).alias("tokens")).drop("url")
    learned = apply_rules(judged, mine_rules(judged, min_support=min_support, min_confidence=min_confidence))
    verdict = F.coalesce("label", "learned_verdict", F.lit("allow"))
    return learned.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "learned_rule", "confidence")
