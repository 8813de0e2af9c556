"""Column expressions that classify industries by name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, lit, when

from compsmith.functions.predicates import any_of

Keywords = Mapping[str, Sequence[str]]

# Industry groups and their keywords, in order of precedence.
GROUP_KEYWORDS: Keywords = {
    "Technology": (
        "saas",
        "software",
        "digital-media",
        "gaming",
        "ecommerce",
        "-it",
        "healthtech",
        "it-services",
    ),
    "Healthcare": (
        "health",
        "medical",
        "dental",
        "pharmacy",
        "therapy",
        "veterinary",
        "mental",
        "surgery",
        "hospice",
        "laboratory",
    ),
    "Energy": ("oil-gas", "electrical-utility", "energy"),
    "Industrial": (
        "aerospace",
        "industrial",
        "metal-fabrication",
        "packaging",
        "plastics",
        "auto-parts",
        "specialty-contractor",
        "freight",
        "trucking",
        "wholesale-distribution",
        "electronics",
    ),
    "Consumer": (
        "apparel",
        "consumer-products",
        "food",
        "beverage",
        "restaurant",
        "specialty-retail",
        "auto-dealership",
    ),
    "Professional Services": ("consulting", "advertising-agency", "radio-television"),
    "Financial": ("financial", "bank", "insurance"),
}
FALLBACK_GROUP = "Other"


def is_catch_all(name: Column) -> Column:
    """Check whether the name is a publisher's catch-all category: ``other`` or ``other-...``."""
    return (name == "other") | name.startswith("other-")


def first_matching_group(name: Column, keywords: Keywords = GROUP_KEYWORDS) -> Column:
    """Return the first group with a case-sensitive substring match, or ``FALLBACK_GROUP``."""
    return coalesce(*_group_match_columns(name, keywords), lit(FALLBACK_GROUP))


def matching_groups(name: Column, keywords: Keywords = GROUP_KEYWORDS) -> Column:
    """Return an array of all groups with a keyword in the name, in order of precedence."""
    return array_compact(array(*_group_match_columns(name, keywords)))


def _group_match_columns(name: Column, keywords: Keywords) -> list[Column]:
    return [
        when(any_of(name.contains(keyword) for keyword in group_keywords), group)
        for group, group_keywords in keywords.items()
    ]
