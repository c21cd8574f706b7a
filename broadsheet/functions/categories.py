"""Keyword-based news categorisation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from broadsheet.functions.text import fold_case

CategoryRules = Mapping[str, Sequence[str]]

GENERAL = "general"

# Headline keywords by category. The first matching category takes precedence.
TITLE_RULES: CategoryRules = {
    "politics": ("pilpres", "pemilihan", "pemerintah", "dpr", "presiden", "menteri"),
    "economy": ("ekonomi", "bisnis", "pasar", "saham", "rupiah", "inflasi", "bank"),
    "sports": ("olahraga", "sepak bola", "bulu tangkis", "tenis", "balap"),
    "technology": ("teknologi", "aplikasi", "startup", "ai", "gadget", "digital"),
    "entertainment": ("hiburan", "film", "musik", "selebriti", "artis"),
    "health": ("kesehatan", "medis", "dokter", "rumah sakit", "virus", "vaksin"),
    "education": ("pendidikan", "sekolah", "universitas", "mahasiswa", "kampus"),
}

# Site sections by category, as they appear in article URLs. The first matching category takes precedence.
URL_RULES: CategoryRules = {
    "politics": ("nasional", "politik"),
    "economy": ("bisnis", "ekonomi", "money"),
    "sports": ("olahraga",),
    "technology": ("teknologi", "digital"),
    "entertainment": ("hiburan", "entertainment"),
    "health": ("kesehatan", "health"),
}


def categorise(text: Column | str, rules: CategoryRules) -> Column:
    """Return the first category with a keyword that is a substring of the lowercased text.

    Keywords also match inside words. Null or unmatched text defaults to ``general``.
    """
    lowercased = fold_case(text)
    matches = [
        when(reduce(or_, map(lowercased.contains, keywords)), category)
        for category, keywords in rules.items()
        if keywords
    ]
    return coalesce(*matches, lit(GENERAL))
