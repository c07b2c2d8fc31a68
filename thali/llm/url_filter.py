"""URL filtering by rules and by a tree of path templates learnt per host.

Paths of a host form a tree of segments. Digits in segments are generalised at
once; a segment that few of its parent's URLs share becomes a wildcard. Sibling
branches that go on alike and whose labels do not disagree are merged. The
templates left are rejected when their labelled URLs are mostly bad, smoothed
towards the share of bad URLs among all labelled ones.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thali.session import cut_lineage

#: Segments of a path that are told apart; what follows is one more segment, ``**``.
DEPTH = 8
#: A segment stays as it is if at least two URLs and this share of its parent's URLs have it.
COMMON = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or NULL. ``host/start`` fits that host and its subdomains where the path starts so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """Segments of the path with digits generalised to ``#``, at most DEPTH and ``**`` for more."""
    segments = F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "#"), "/")
    return F.when(F.size(segments) > DEPTH, F.concat(F.slice(segments, 1, DEPTH), F.array(F.lit("**")))).otherwise(segments)


def merge_branches(templates: dict[tuple[str, ...], tuple[int, int, int]], alike: float = 0.75) -> dict[tuple[str, ...], tuple[str, ...]]:
    """The merged template of each template of one host.

    ``templates`` has (URLs, bad, good) by template. Siblings are merged if what
    follows them is distributed alike (shares that overlap by ``alike``) and
    they do not lean to different labels.
    """
    merged: dict[tuple[str, ...], tuple[str, ...]] = {}

    def walk(items: list[tuple[str, ...]], depth: int, name: tuple[str, ...]) -> None:
        children = defaultdict(list)
        for t in items:
            if len(t) == depth:
                merged[t] = name
            else:
                children[t[depth]].append(t)
        groups: list[tuple[list[str], dict[str, float], int]] = []
        for segment, below in sorted(children.items(), key=lambda x: (-sum(templates[t][0] for t in x[1]), x[0])):
            follow, bad, good = Counter(), 0, 0
            for t in below:
                follow[t[depth + 1] if len(t) > depth + 1 else ""] += templates[t][0]
                bad, good = bad + templates[t][1], good + templates[t][2]
            total = sum(follow.values())
            shares, lean = {k: n / total for k, n in follow.items()}, (bad > good) - (good > bad)
            for i, (names, others, side) in enumerate(groups):
                if sum(min(p, others.get(k, 0)) for k, p in shares.items()) >= alike and side * lean >= 0:
                    names.append(segment)
                    groups[i] = names, others, side or lean
                    break
            else:
                groups.append(([segment], shares, lean))
        for names, _, _ in groups:
            walk([t for s in names for t in children[s]], depth + 1, (*name, "|".join(sorted(names))))

    walk(list(templates), 0, ())
    return merged


def template_purity(urls: DataFrame, weight: float = 5.0) -> DataFrame:
    """The learnt tree: ``host``, ``shape``, its merged ``template`` and ``badness``.

    ``urls`` has ``host``, ``shape`` and ``bad`` (true, false, or NULL without
    label). ``badness`` is the template's share of bad URLs among labelled ones,
    with ``weight`` URLs added that have the overall share.
    """
    shapes = cut_lineage(urls.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good")
    ))
    # From the root down: a node is the hash of the segments that lead to it, as generalised so far.
    general = shapes.withColumn("template", F.array().cast("array<string>")).withColumn("node", F.lit(0).cast("long"))
    for depth in range(shapes.agg(F.coalesce(F.max(F.size("shape")), F.lit(0))).first()[0]):  # at most DEPTH + 1
        open_ = F.size("shape") > depth
        general = general.withColumn("segment", F.when(open_, F.col("shape")[depth]))
        children = cut_lineage(general.where(open_).groupBy("host", "node", "segment").agg(F.sum("n").alias("times")))
        parents = cut_lineage(children.groupBy("host", "node").agg(F.sum("times").alias("total")))
        common = cut_lineage(
            children.where("times >= 2").join(parents, ["host", "node"]).where(F.col("times") >= COMMON * F.col("total")).select("host", "node", "segment", F.lit(True).alias("common"))
        )
        kept = F.when(F.col("common"), F.col("segment")).otherwise("*")
        general = cut_lineage(general.join(common, ["host", "node", "segment"], "left").select(
            *shapes.columns, F.when(open_, F.concat("template", F.array(kept))).otherwise(F.col("template")).alias("template"),
            F.when(open_, F.xxhash64("node", kept)).otherwise(F.col("node")).alias("node"),
        ))
    with_template = general.drop("node")

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        templates = {tuple(t): (n, b, g) for t, n, b, g in zip(rows["template"], rows["n"], rows["n_bad"], rows["n_good"])}
        merged = merge_branches(templates)
        return pd.DataFrame({"host": rows["host"], "template": rows["template"], "merged": ["/" + "/".join(merged[tuple(t)]) for t in rows["template"]]})

    # A parent has at most 1 / COMMON segments besides the wildcard, so a host's templates fit a task.
    per_host = with_template.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "n_bad", "n_good")])
    merged = cut_lineage(per_host.groupBy("host").applyInPandas(merge, "host string, template array<string>, merged string"))
    labelled = shapes.agg(F.sum("n_bad"), F.sum("n_good")).first()
    overall = (labelled[0] or 0) / max(1, (labelled[0] or 0) + (labelled[1] or 0))
    purity = cut_lineage(
        per_host.join(merged, ["host", "template"]).groupBy("host", "merged")
        .agg(((F.sum("n_bad") + weight * overall) / (F.sum("n_bad") + F.sum("n_good") + weight)).alias("badness"))
    )
    return with_template.select("host", "shape", "template").join(merged, ["host", "template"]).join(purity, ["host", "merged"]).select(
        "host", "shape", F.col("merged").alias("template"), "badness"
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], threshold: float = 0.5, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``badness``.

    ``rules`` maps ``host/start`` to ``allow`` or ``block``. URLs that a rule
    decides keep its verdict and are the labelled examples from which the
    templates learn; the others are blocked where their template's ``badness``
    is above ``threshold``. NULL and malformed URLs have an empty host and path.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else F.lit(None)
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    parsed = (
        pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        .withColumn("rule", rule).withColumn("shape", path_shape(F.col("path")))
        .withColumn("decided", F.element_at(verdicts, F.col("rule")) if rules else F.lit(None).cast("string"))
    )
    tree = cut_lineage(template_purity(parsed.select("host", "shape", (F.col("decided") == "block").alias("bad"))))
    learnt = F.when(F.col("badness") > threshold, "block").otherwise("allow")
    return parsed.join(tree, ["host", "shape"], "left").select(id_col, "host", "path", "rule", F.coalesce("decided", learnt).alias("verdict"), "template", "badness")
