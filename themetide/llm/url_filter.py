"""Classify pages by URL, using hand-written rules first and falling back to a learned tree of path templates per host.

The tree is built one level at a time, for all hosts at once, from counts per distinct path pattern. A host's pages are
therefore never collected into one partition, however many there are. At each level

* a segment that looks like an id or a date, or that occurs in few pages, becomes the wildcard ``*``;
* sibling branches with statistically indistinguishable labels are merged, and named ``{first,...}``, so that their
  subtrees pool their counts.

A template is blocked if its fraction of bad pages, smoothed towards that of its host, reaches a threshold.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    translate,
    when,
)

from themetide.llm.corpus import sanitise_text, require
from themetide.operators.skew import salted_join
from themetide.sources.scratch import materialize_iteration

# Id-like segments: those that start with a digit, or contain four consecutive digits or a long hex string.
_VARIABLE_SEGMENT_PATTERN = r"^\d|\d{4}|[0-9a-fA-F-]{16}"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


@dataclass(frozen=True)
class Rule:
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self):
        require(
            self.verdict in ("allow", "block"),
            "A rule's verdict must be 'allow' or 'block'.",
        )
        require(
            self.host != "" and self.host == self.host.lower(),
            "A rule needs a host in lower case.",
        )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Segments beyond ``max_depth`` collapse into one ``**``. ``smoothing`` is the weight of the prior, in pages."""

    max_depth: int = 6
    min_pages: int = 5
    min_labelled: int = 20
    max_z: float = 3.0
    smoothing: float = 5.0
    reject_purity: float = 0.8

    def __post_init__(self):
        require(
            min(self.max_depth, self.min_pages, self.min_labelled) >= 1,
            "All counts must be at least 1.",
        )
        require(
            self.smoothing > 0 and 0.5 < self.reject_purity <= 1,
            "Need smoothing > 0 and a purity above a half.",
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if missing."""
    host = regexp_extract(sanitise_text(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(sanitise_text(url), "://[^/?#]*([^?#]*)", 1)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule, breaking ties in favour of block rules."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    fields = {
        field: lit([getattr(rule, field) for rule in sorted_rules]).cast(
            "array<string>"
        )
        for field in ("host", "path", "name", "verdict")
    }
    rule_structs = arrays_zip(
        *(values.alias(field) for field, values in fields.items())
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    return get(F.filter(rule_structs, matches_url), 0)


def _path_pattern(max_depth: int) -> Column:
    segments = array_remove(split("path", "/"), "")
    masked = transform(
        segments,
        lambda part: when(part.rlike(_VARIABLE_SEGMENT_PATTERN), "*").otherwise(part),
    )
    prefix = F.slice(masked, 1, max_depth)
    return when(size(segments) > max_depth, array_append(prefix, "**")).otherwise(
        prefix
    )


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _assign_branch_names(branches: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Assign a tree node ``name`` to each ``segment`` under a ``host`` and ``template``.

    Siblings with enough labels are split into two groups (``camp``), mostly good and mostly bad. Those within ``max_z``
    standard errors of their group's pooled bad-page rate are merged.
    """
    is_wildcard = col("segment").isin("*", "**") | (col("n_pages") < settings.min_pages)
    is_testable = ~is_wildcard & (col("n_labelled") >= settings.min_labelled)
    branches = branches.withColumn(
        "camp", when(is_testable, 2 * col("n_bad") > col("n_labelled"))
    )
    group_keys = ["host", "template", "camp"]
    pooled_rate = (F.sum("n_bad") / F.sum("n_labelled")).alias("pooled")
    first_segment = F.min("segment").alias("first")
    group_size = count("*").alias("size")
    group_stats = (
        branches.where(is_testable)
        .groupBy(*group_keys)
        .agg(pooled_rate, first_segment, group_size)
    )

    expected = col("n_labelled") * col("pooled")
    is_mergeable = (col("n_bad") - expected) ** 2 <= settings.max_z**2 * expected * (
        1 - col("pooled")
    )
    name = (
        when(is_wildcard & (col("segment") != "**"), "*")
        .when(is_mergeable, concat(lit("{"), "first", lit(",...}")))
        .otherwise(col("segment"))
    )
    joined = salted_join(
        branches, group_stats.where("size > 1"), group_keys, "segment", "left"
    )
    return joined.select("host", "template", "segment", name.alias("name"))


def _build_templates(patterns: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add the ``template`` for each ``host`` and path pattern (``shape``)."""
    tree = materialize_iteration(patterns.withColumn("template", lit("")))
    (depth,) = tree.agg(F.max(size("shape"))).first()
    for level in range(depth or 0):
        join_keys = ["host", "template", "segment"]
        with_segment = tree.withColumn("segment", get("shape", level))
        names = _assign_branch_names(
            _summed(with_segment.where(col("segment").isNotNull()), *join_keys),
            settings,
        )
        joined = salted_join(with_segment, names, join_keys, "shape", "left")
        tree = materialize_iteration(
            joined.withColumn("template", concat_ws("/", "template", "name")).select(
                *tree.columns
            )
        )
    return tree


def _with_purity(patterns: DataFrame, smoothing: float) -> DataFrame:
    """Add ``purity``, the smoothed bad-page rate of each pattern's template. It is 0.5 if the host has no labels."""

    def smoothed_rate(prior: Column) -> Column:
        return (col("n_bad") + smoothing * prior) / (col("n_labelled") + smoothing)

    hosts = _summed(patterns, "host").select(
        "host", smoothed_rate(lit(0.5)).alias("host_purity")
    )
    templates = salted_join(
        _summed(patterns, "host", "template"), hosts, ["host"], "template"
    )
    purities = materialize_iteration(
        templates.select(
            "host", "template", smoothed_rate(col("host_purity")).alias("purity")
        )
    )
    return materialize_iteration(
        salted_join(
            patterns.drop(*_COUNT_COLUMNS), purities, ["host", "template"], "shape"
        )
    )


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per (``page_id``, ``url``) row.

    ``labels`` (``page_id``, ``bad``) may cover any subset of the pages. Null labels are ignored, and a page with
    conflicting labels counts as bad. The verdict, ``allow`` or ``block``, comes from the longest matching rule, or from
    the template if none matches. ``rules`` is a manually maintained list: every rule is evaluated against every URL.

    A URL that is null or has no ``://`` has an empty host and path. Without labels, only rules block. Duplicate rows
    are each counted and classified. Rows with a null ``page_id`` are dropped, and other columns are ignored.
    """
    parsed = pages.where(col("page_id").isNotNull())
    parsed = parsed.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    parsed = parsed.withColumn("shape", _path_pattern(settings.max_depth))
    page_labels = labels.groupBy("page_id").agg(
        F.max(col("bad").cast("boolean")).alias("bad")
    )
    counts = count("*"), count("bad"), count_if("bad")
    labelled = parsed.join(page_labels, "page_id", "left")
    patterns = (
        labelled.groupBy("host", "shape")
        .agg(*counts)
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )

    templates = _with_purity(_build_templates(patterns, settings), settings.smoothing)
    template_verdict = when(col("purity") >= settings.reject_purity, "block").otherwise(
        "allow"
    )
    matched = salted_join(parsed, templates, ["host", "shape"], "page_id").withColumn(
        "rule", _longest_matching_rule(rules)
    )
    return matched.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", template_verdict).alias("verdict"),
        when(col("template") == "", "/").otherwise(col("template")).alias("template"),
        "purity",
    )
