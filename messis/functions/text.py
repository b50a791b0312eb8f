"""Text rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crop commodities named in product descriptions: (substrings, label), tried in
# this order on the lower-cased text; the first rule that matches wins.
COMMODITY_RULES = [
    (("soja",), "soja"),
    (("milho",), "milho"),
    (("feij",), "feijao"),
    (("trigo",), "trigo"),
    (("laranj", "suco"), "laranja"),
]


def commodity_of(text, rules=COMMODITY_RULES) -> Column:
    """The commodity a description names, by the first matching substring rule; else null."""
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = None
    for keys, label in rules:
        cond = None
        for k in keys:
            c = lowered.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def commodity_rank(text, rules=COMMODITY_RULES) -> Column:
    """Position (1-based) of the first rule matching the text, null when none matches."""
    lowered = F.lower(F.col(text) if isinstance(text, str) else text)
    expr = None
    for i, (keys, _label) in enumerate(rules, start=1):
        cond = None
        for k in keys:
            c = lowered.contains(k)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def significance_label(p) -> Column:
    """Stars for a p-value: three below 0.01, two below 0.05, one below 0.1."""
    pc = F.col(p) if isinstance(p, str) else p
    return (
        F.when(pc < 0.01, F.lit("***"))
        .when(pc < 0.05, F.lit("**"))
        .when(pc < 0.1, F.lit("*"))
        .otherwise(F.lit(""))
    )
