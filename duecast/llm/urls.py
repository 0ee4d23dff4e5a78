"""URL filtering: allow or block web pages by the longest matching rule, falling back to host reputation.

Reputation is computed from the host link graph by `link_graph.propagate_trust`. No Python runs on the executors, and
building the graph reads the pages' HTML once without shuffling it.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecast.functions.sql import as_column
from duecast.llm.link_graph import propagate_trust
from duecast.llm.texts import temp_column_name, with_struct_fields
from duecast.operators.joins import join_group_summary
from duecast.sources.scratch import checkpoint_df

ALLOW = "allow"
BLOCK = "block"

_INVALID_RULE_MESSAGE = (
    f"Every rule needs a host and the verdict {ALLOW!r} or {BLOCK!r}"
)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Comments, scripts and styles are matched only to be skipped. No branch backtracks, so matching takes linear time.
_ANCHOR_PATTERN = r"""(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|a(\s(?:[^<>"']++|"[^"]*+"|'[^']*+')*+))"""
_HREF_HOST_PATTERN = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"']++)"""
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*+=\s*+(?:["'][\w\s-]*?)?\b(?:nofollow|ugc|sponsored)\b"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""


# A small in-memory sequence, or a DataFrame of any size with the columns of `Rule` (a null path is treated as empty).
Rules = Sequence[Rule] | DataFrame


@dataclass(frozen=True)
class ReputationThresholds:
    """A host is blocked if its distrust is at least `distrust` and exceeds its trust, or if its trust is below `trust`.

    Both are in units of one seed host's weight. With the default `trust` of 0, unknown hosts are allowed.
    """

    distrust: float = 0.05
    trust: float = 0.0

    def verdict(self, trust: Column, distrust: Column) -> Column:
        """Return the verdict for a host with the given scores."""
        is_blocked = (distrust >= self.distrust) & (distrust > trust) | (
            trust < self.trust
        )
        return F.when(is_blocked, BLOCK).otherwise(ALLOW)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(
        F.regexp_extract(as_column(url).cast("string"), _HOST_AND_PATH_PATTERN, group),
        F.lit(""),
    )


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if there is none."""
    return _extract_url_part(url, 2)


def longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `text` and `verdict` of the longest matching rule, or null. Block rules win ties."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ValueError(_INVALID_RULE_MESSAGE)
    rules = [rule._replace(host=rule.host.encode().lower().decode()) for rule in rules]
    rules.sort(
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW, rule)
    )
    rule_array = F.from_json(
        F.lit(
            json.dumps(
                [
                    {"text": r.host + r.path, "suffix": f".{r.host}", **r._asdict()}
                    for r in rules
                ]
            )
        ),
        "array<struct<text: string, verdict: string, suffix: string, path: string>>",
    )
    dotted_host = F.concat(F.lit("."), host)
    return F.get(
        F.filter(
            rule_array,
            lambda rule: dotted_host.endswith(rule["suffix"])
            & path.startswith(rule["path"]),
        ),
        0,
    )


def _count_host_labels(host: Column | str) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` for each distinct `host` and `path` with a match, as in `longest_matching_rule`.

    The join keys are each host suffix paired with each path prefix whose length occurs among that suffix's rules. A URL
    therefore joins only to the rules that match it, even if its host has a million rules.
    """
    is_valid = F.coalesce(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""), F.lit(False)
    )
    n_invalid, max_depth = rules.agg(
        F.count_if(~is_valid), F.max(_count_host_labels("host"))
    ).first()
    if n_invalid:
        raise ValueError(_INVALID_RULE_MESSAGE)
    rule_keys = _ascii_lower(F.col("host")).alias("suffix"), F.coalesce(
        "path", F.lit("")
    ).alias("prefix")
    deduped_rules = checkpoint_df(
        rules.groupBy(*rule_keys).agg(
            F.bool_and(F.col("verdict") == ALLOW).alias("allows")
        )
    )
    prefix_lengths = deduped_rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    suffix_depth = F.explode(
        F.sequence(F.lit(1), F.least(_count_host_labels("host"), F.lit(max_depth or 1)))
    )
    host_suffixes = urls.withColumn("n", suffix_depth).selectExpr(
        "host", "path", "substring_index(host, '.', -n) AS suffix"
    )
    with_lengths = (
        join_group_summary(host_suffixes, prefix_lengths, ["suffix"])
        .withColumn("n", F.explode("lengths"))
        .filter("n <= length(path)")
    )
    candidates = checkpoint_df(
        with_lengths.selectExpr("host", "path", "suffix", "left(path, n) AS prefix")
    )
    text = F.concat("suffix", "prefix")
    verdict = F.when(F.col("allows"), ALLOW).otherwise(BLOCK)
    rule = F.struct(text.alias("text"), verdict.alias("verdict"))
    precedence = [-F.length(text), "allows", "suffix"]
    matches = join_group_summary(
        candidates, deduped_rules, ["suffix", "prefix"]
    ).filter("allows IS NOT NULL")
    return matches.groupBy("host", "path").agg(
        F.min_by(rule, F.struct(*precedence)).alias("rule")
    )


def extract_host_links(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return the `source` and `target` host of every anchor, anywhere in a page, that links to a different host.

    Anchors inside comments, scripts and styles are ignored, as are those marked `nofollow`, `ugc` or `sponsored`, which
    are not endorsements. Pages without a host or without HTML produce no links.
    """
    anchors = F.regexp_extract_all(
        as_column(html).cast("string"), F.lit(_ANCHOR_PATTERN), 2
    )
    return (
        pages.select(extract_host(url).alias("source"), anchors.alias("anchors"))
        .select("source", F.explode_outer("anchors").alias("anchor"))
        .filter(~F.col("anchor").rlike(_NOFOLLOW_PATTERN))
        .select(
            "source",
            _ascii_lower(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1)).alias(
                "target"
            ),
        )
        .filter("source != '' AND target != '' AND source != target")
    )


def _with_matching_rule(
    pages: DataFrame,
    rules: Rules,
    url: str,
    host_col: str,
    path_col: str,
    rule_col: str,
) -> DataFrame:
    parsed = pages.withColumns(
        {host_col: extract_host(url), path_col: extract_path(url)}
    )
    if isinstance(rules, DataFrame):
        best_matches = _match_rule_table(
            parsed.select(host_col, path_col).toDF("host", "path"), rules
        )
        return join_group_summary(
            parsed,
            best_matches.toDF(host_col, path_col, rule_col),
            [host_col, path_col],
        )
    return parsed.withColumn(
        rule_col, longest_matching_rule(F.col(host_col), F.col(path_col), rules)
    )


def compute_host_reputations(
    pages: DataFrame,
    rules: Rules = (),
    *,
    trusted: DataFrame | None = None,
    blocked: DataFrame | None = None,
    damping: float = 0.85,
    rounds: int = 20,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` by propagating seed scores over the link graph of all pages.

    A host is a trusted seed if the rules allow more than half of its pages, and a blocked seed if they block more than
    half. `trusted` and `blocked` supply additional seeds, as DataFrames of any size with a `host` column.
    """
    with_rules = _with_matching_rule(
        pages.select(as_column(url).alias("url")), rules, "url", "host", "path", "rule"
    )
    majority_flags = [
        F.expr(f"2 * count_if(rule.verdict = '{verdict}') > count(*) AS {verdict}")
        for verdict in (ALLOW, BLOCK)
    ]
    seed_hosts = checkpoint_df(
        with_rules.groupBy("host")
        .agg(*majority_flags)
        .filter(F.col(ALLOW) | F.col(BLOCK))
    )

    def get_seeds(verdict: str, extra_seeds: DataFrame | None) -> DataFrame:
        rule_seeds = seed_hosts.filter(F.col(verdict)).select("host")
        return (
            rule_seeds
            if extra_seeds is None
            else rule_seeds.union(
                extra_seeds.filter("host != ''").select(_ascii_lower(F.col("host")))
            )
        )

    links = extract_host_links(pages, url=url, html=html)
    return propagate_trust(
        links,
        get_seeds(ALLOW, trusted),
        get_seeds(BLOCK, blocked),
        damping=damping,
        rounds=rounds,
    )


def _with_verdict_struct(
    pages: DataFrame,
    rules: Rules,
    reputations: DataFrame,
    thresholds: ReputationThresholds,
    url: str,
    result_col: str,
) -> DataFrame:
    """Add each page's classification as a struct in `result_col`, which must not be an existing column."""
    host_col, path_col, rule_col, scores_col = (temp_column_name() for _ in range(4))
    host_scores = reputations.select(
        F.col("host").alias(host_col), F.struct("trust", "distrust").alias(scores_col)
    )
    trust, distrust = (
        F.coalesce(F.col(scores_col)[name], F.lit(0.0)).alias(name)
        for name in ("trust", "distrust")
    )
    verdict_struct = F.struct(
        F.col(host_col).alias("host"),
        F.col(path_col).alias("path"),
        F.col(rule_col)["text"].alias("rule"),
        F.coalesce(
            F.col(rule_col)["verdict"], thresholds.verdict(trust, distrust)
        ).alias("verdict"),
        trust,
        distrust,
    )
    joined = join_group_summary(
        _with_matching_rule(pages, rules, url, host_col, path_col, rule_col),
        host_scores,
        [host_col],
    )
    return joined.withColumn(result_col, verdict_struct).drop(
        host_col, path_col, rule_col, scores_col
    )


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    reputations: DataFrame,
    thresholds: ReputationThresholds = ReputationThresholds(),
    *,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` if any, `verdict`, and the host's `trust` and `distrust`.

    The verdict comes from the matching rule, or else from applying `thresholds` to `reputations` (see
    `compute_host_reputations`). A null URL or one without `://` gets an empty host and path and, like any unknown host,
    zero trust and distrust. All rows are preserved, including duplicates, and the new columns overwrite existing
    columns with the same names. The joins are skew-safe: a very large host's pages are never shuffled into one task.
    """
    result_col = temp_column_name()
    return with_struct_fields(
        _with_verdict_struct(pages, rules, reputations, thresholds, url, result_col),
        F.col(result_col),
    ).drop(result_col)


def filter_allowed_urls(
    pages: DataFrame,
    rules: Rules,
    reputations: DataFrame,
    thresholds: ReputationThresholds = ReputationThresholds(),
    *,
    url: str = "url",
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with their columns unchanged."""
    result_col = temp_column_name()
    return (
        _with_verdict_struct(pages, rules, reputations, thresholds, url, result_col)
        .filter(F.col(result_col)["verdict"] == ALLOW)
        .drop(result_col)
    )
