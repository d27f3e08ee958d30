"""Rule-based classifiers for page views, devices and mail domains.

Each classifier is a single ``CASE WHEN`` expression evaluated inside whole-stage codegen; the
rules are parameters whose defaults live in :mod:`propensity.config`. Matching is exact and
case-sensitive unless a rule says otherwise, and the first matching rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from propensity import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def page_category(
    page_type="page_type",
    url="url",
    pass_through=config.PASS_THROUGH_PAGE_TYPES,
    split_rules=(("edit", config.EDIT_URL_RULES), ("mypage", config.MYPAGE_URL_RULES)),
    other=config.OTHER_PAGE_CATEGORY,
) -> Column:
    """One of the 18 page categories of a raw page view.

    Page types in ``pass_through`` are their own category; a split page type takes the category
    of the first URL substring found in the URL; everything else, NULLs included, is ``other``.
    """
    pt, u = _col(page_type), _col(url)
    expr = F.when(pt.isin(*pass_through), pt)
    for raw_type, rules in split_rules:
        for needle, category in rules:
            expr = expr.when((pt == F.lit(raw_type)) & u.contains(needle), F.lit(category))
    return expr.otherwise(F.lit(other))


def device(user_agent="user_agent", os="os") -> Column:
    """Device of a page view from its user agent and reported operating system.

    smartphone: agent matches ``Android.*Mobile`` or os is ``iPhone``; AndroidTablet: agent
    contains ``Android``; windows: os contains "windows" in any letter case; otherwise the os as
    reported (possibly NULL).
    """
    ua, o = _col(user_agent), _col(os)
    return (
        F.when(ua.rlike("Android.*Mobile") | (o == F.lit("iPhone")), F.lit("smartphone"))
        .when(ua.rlike("Android"), F.lit("AndroidTablet"))
        .when(o.rlike("(?i)windows"), F.lit("windows"))
        .otherwise(o)
    )


def mail_domain_type(mail_domain="mail_domain", families=config.MAIL_FAMILIES,
                     other=config.OTHER_MAIL_FAMILY) -> Column:
    """First provider family whose name occurs in the domain (case-sensitive), else ``other``."""
    d = _col(mail_domain)
    expr = None
    for fam in families:
        cond = d.contains(fam)
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr.otherwise(F.lit(other))
