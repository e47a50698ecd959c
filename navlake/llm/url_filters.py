"""URL filtering by a rule list and by learned path templates.

Rules decide the addresses they fit.  The others are judged by the templates of
their host.  A host's paths form a tree of segments; segments that vary (numbers,
identifiers, or a place with many different values) become wildcards, and
branches whose labelled pages do not differ statistically are merged.  A template
is rejected when enough of its labelled pages are blocked, smoothed so that few
labels never suffice.  Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navlake.llm.joining import join_facts

#: (host, path, verdict): fits the host and its subdomains where the address's path starts with the rule's.
Rule = tuple[str, str, str]

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_VARYING = r"^([0-9]+|[0-9a-fA-F-]{16,}|.*[0-9]{4,}.*)$"
_LITERALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case (A to Z) and path of an address; both empty without ``://`` or for null."""
    part = [F.coalesce(F.regexp_extract(url, _ADDRESS, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], *_LITERALS), part[1]


def fitting_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits the columns ``host`` and ``path``, as text, and its verdict; else null."""
    name = verdict = F.lit(None).cast("string")
    for host, path, say in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, say).otherwise(verdict)
    return name, verdict


def judged_pages(
    pages: DataFrame, rules: list[Rule], most_kinds: int = 50, purity: float = 0.9, prior: float = 4.0, levels: int = 4
) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    Pages that a rule decides are the labelled ones.  A place in a host's tree
    with more than ``most_kinds`` different values becomes a wildcard, in the
    first ``levels`` segments; deeper segments are wildcards throughout.  A template
    is blocked when (blocked + prior / 2) / (labelled + prior) reaches ``purity``;
    one without labels is allowed, whatever its siblings are.  Null and malformed addresses have an empty
    host and path and form a template of their own.  Repeated rows stay; other
    columns are ignored.
    """
    host, path = address_parts("url")
    rule, ruled = fitting_rule(rules)
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": rule, "ruled": ruled})
    tree = _general_tree(rows, most_kinds, levels)
    known = F.count("ruled").alias("labelled"), F.count_if(F.col("ruled") == "block").alias("blocked")
    branches = tree.groupBy("host", "template").agg(*known).withColumn("family", _family()).checkpoint()
    rejected = _rejected(branches, purity, prior)
    judged = join_facts(tree, rejected, ["host", "template"], "left", 40 + F.length("host") + 20 * F.size("template"))
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"))


def _general_tree(rows: DataFrame, most_kinds: int, levels: int) -> DataFrame:
    """Add ``template``: the path's segments with a wildcard wherever the host's tree varies."""
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    plain = F.transform(parts, lambda s, k: F.when(s.rlike(_VARYING) | (k >= levels), "*").otherwise(s))
    tree = rows.withColumn("template", plain)
    for level in range(levels):
        place = F.slice("template", 1, level).alias("above")
        here = tree.where(F.size("template") > level).select("host", place, F.get("template", F.lit(level)).alias("kind"))
        wide = (
            here.distinct().groupBy("host", "above").agg(F.count("*").alias("kinds")).where(F.col("kinds") > most_kinds)
        ).checkpoint()
        tree = join_facts(tree.withColumn("above", place), wide, ["host", "above"], "left", 100)
        general = F.transform("template", lambda s, k: F.when(k == level, "*").otherwise(s))
        tree = tree.withColumn("template", F.when(F.col("kinds").isNull(), F.col("template")).otherwise(general))
        tree = tree.drop("above", "kinds")
    return tree


def _family() -> Column:
    """The branches a template may be merged with: those that differ from it in the last fixed segment."""
    fixed = F.size("template") - F.array_position(F.reverse(F.transform("template", lambda s: s != "*")), True)
    return F.transform("template", lambda s, k: F.when(k == fixed, "*").otherwise(s))


def _rejected(branches: DataFrame, purity: float, prior: float) -> DataFrame:
    """(host, template, rejected) of templates to block.

    A branch with labelled pages joins its family unless its blocked share lies more than two standard errors from the family's.
    """
    branches = branches.where("labelled > 0")
    pooled = branches.groupBy("host", "family").agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
    rate = (F.col("b") + 1) / (F.col("n") + 2)
    error = F.sqrt(rate * (1 - rate) / F.col("labelled"))
    differs = F.abs(F.col("blocked") / F.col("labelled") - rate) > 2 * error
    # Branches alone in their family equal it, up to the smoothing of its rate.
    placed = branches.join(pooled, ["host", "family"]).withColumn("group", F.when(differs, F.col("template")))
    merged = placed.groupBy("host", "family", "group").agg(F.sum("labelled").alias("all"), F.sum("blocked").alias("bad"))
    score = (F.col("bad") + prior / 2) / (F.col("all") + prior)
    bad = merged.where(score >= purity).select(
        F.col("host").alias("h"), F.col("family").alias("f"), F.col("group").alias("g")
    )
    same = (F.col("host") == F.col("h")) & (F.col("family") == F.col("f")) & F.col("group").eqNullSafe(F.col("g"))
    return placed.join(bad, same, "left_semi").select("host", "template", F.lit(True).alias("rejected")).checkpoint()
