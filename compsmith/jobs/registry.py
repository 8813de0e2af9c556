"""Source registry maintenance, so that sources can be onboarded without code changes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, current_timestamp, lit, when

from compsmith.domain import BRACKET_LAYOUT, FULL, INCREMENTAL, YEARLY_LAYOUT
from compsmith.operators.dimensions import Dimension
from compsmith.operators.rows import literal_rows
from compsmith.sources.lake import Lake
from compsmith.sources.tables import SOURCE_REGISTRY

_REGISTRY_DIMENSION = Dimension("metadata_id", "source_name")


def register_sources(
    lake: Lake,
    names: Iterable[str] = (BRACKET_LAYOUT, YEARLY_LAYOUT),
    *,
    incremental: bool = False,
    active: bool = True,
    url: str | None = None,
    target_path: str | None = None,
) -> DataFrame:
    """Upsert the named sources into the registry; defaults to one source per layout.

    A source's file name is the last segment of its ``url``, and the file is stored in dated folders
    under its ``target_path``. New sources default to ``<name>.json`` under ``feeds``.
    Returns the full registry.
    """
    names = sorted(set(names))
    settings = {
        "load_type": lit(INCREMENTAL if incremental else FULL),
        "is_active": lit(active),
        "modified_date": current_timestamp(),
    }
    location = {"source_url": url, "target_path": target_path}
    settings |= {
        name: lit(value) for name, value in location.items() if value is not None
    }
    staged_df = literal_rows(
        lake.spark, {"source_name": "string"}, zip(names)
    ).withColumns(
        {
            "source_url": concat("source_name", lit(".json")),
            "target_path": lit("feeds"),
            "file_type": lit("JSON"),
            "created_date": current_timestamp(),
            **settings,
        }
    )
    should_update = col("source_name").isin(names)
    updated_df = lake.read_or_empty(SOURCE_REGISTRY).withColumns(
        {
            name: when(should_update, value).otherwise(col(name))
            for name, value in settings.items()
        }
    )
    return lake.replace(
        SOURCE_REGISTRY, _REGISTRY_DIMENSION.insert_missing(updated_df, staged_df)
    )
