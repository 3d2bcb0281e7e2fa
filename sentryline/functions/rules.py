"""Labels the dashboard and the alert job attach to reports and windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentryline import model


def threat_level(count: Column,
                 critical_above: int = model.CRITICAL_ABOVE,
                 moderate_above: int = model.MODERATE_ABOVE,
                 labels: tuple[str, str, str] = (model.CRITICAL, model.MODERATE, model.LOW)
                 ) -> Column:
    """Grade a window's report count: above 3 critical, above 0 moderate, else low."""
    critical, moderate, low = labels
    return (F.when(count > critical_above, F.lit(critical))
            .when(count > moderate_above, F.lit(moderate))
            .otherwise(F.lit(low)))


def weapon_mentions(weapon: Column, word: str) -> Column:
    """True when the weapon text contains ``word``, case folded per character."""
    return F.coalesce(F.lower(weapon).contains(word), F.lit(False))


def is_critical_weapon(weapon: Column,
                       words: list[str] | None = None) -> Column:
    """The dashboard's critical-incident test; a missing weapon is never critical."""
    words = words or model.CRITICAL_WEAPON_WORDS
    folded = F.lower(weapon)
    hit = folded.contains(words[0])
    for w in words[1:]:
        hit = hit | folded.contains(w)
    return F.coalesce(hit, F.lit(False))


def _first_rule(source_id: Column, pick: int) -> Column:
    expr = None
    for rule in model.SOURCE_RULES:
        cond = F.coalesce(source_id.contains(rule[0]), F.lit(False))
        expr = F.when(cond, F.lit(rule[pick])) if expr is None else expr.when(cond, F.lit(rule[pick]))
    return expr.otherwise(F.lit(model.SOURCE_FALLBACK[pick - 1]))


def source_class(source_id: Column) -> Column:
    """cctv, police, drone, sos or other, by the first matching substring rule."""
    return _first_rule(source_id, 1)


def marker_color(source_id: Column) -> Column:
    return _first_rule(source_id, 2)


def marker_icon(source_id: Column) -> Column:
    return _first_rule(source_id, 3)


def shown(value: Column) -> Column:
    """Text of a value as the dashboard prints it: NULL shows as ``nan``."""
    return F.coalesce(value.cast("string"), F.lit("nan"))


def tooltip(city: Column, description: Column) -> Column:
    return F.concat(F.lit("City: "), shown(city), F.lit(" | Crime: "), shown(description))


def log_line(source_id: Column, city: Column, description: Column) -> Column:
    return F.concat(F.lit("[SOURCE: "), shown(source_id), F.lit("] "), shown(city),
                    F.lit(" | "), shown(description))
