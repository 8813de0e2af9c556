"""Flatten a stream of documents into cells."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from compsmith.plans.documents import flatten, extract_industry_names, with_parse_status
from compsmith.sources.lake import Lake
from compsmith.sources.table import StorageMode, Table
from compsmith.sources.tables import DELIVERIES, KEY_COLUMNS, MEASURE_COLUMNS
from compsmith.streaming.runner import start

STREAMED_CELLS = Table(
    "streamed_cells",
    {
        "file_id": "bigint",
        **KEY_COLUMNS,
        **MEASURE_COLUMNS,
        "source_file": "string",
        "ingestion_date": "date",
    },
    StorageMode.LOG,
    partition_by=("ingestion_date",),
)
UNREADABLE_DOCUMENTS = Table(
    "unreadable_documents",
    {**DELIVERIES.columns, "parse_status": "string"},
    StorageMode.LOG,
    partition_by=("ingestion_date",),
)


def flatten_continuously(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> list[StreamingQuery]:
    """Append the cells of each parseable delivery to one table and quarantine the rest in another.

    Both queries are stateless and shuffle-free; Spark's file sink guarantees exactly-once writes.
    """
    outputs = {
        STREAMED_CELLS: flatten(deliveries, carry=["file_id"]),
        UNREADABLE_DOCUMENTS: with_parse_status(
            deliveries.filter(extract_industry_names().isNull())
        ),
    }
    queries = []
    for table, df in outputs.items():
        writer = (
            table.conform(df)
            .writeStream.format("parquet")
            .partitionBy(*table.partition_by)
        )
        queries.append(
            start(writer.option("path", lake.folder(table)), lake, table, every)
        )
    return queries
